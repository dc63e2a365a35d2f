"""In-place migration of legacy daily tables, which predate the manifest and encode their metadata in folder names."""

from __future__ import annotations

from datetime import date
from typing import Any

from snaplake.lake.loads import Load
from snaplake.sources.files import FileSystem

_SCHEMA_FILE = "_schema.json"
_NOTES_FILE = "_notes.json"


def lies_in(files: FileSystem, location: str) -> bool:
    return files.exists(f"{location}/{_SCHEMA_FILE}")


def build_manifest_from_folders(
    files: FileSystem, location: str, day_column: str
) -> dict[str, Any]:
    """Build manifest entries from folders named `<day column>=<day>/load_id=<number>-<mode>-<name>`."""
    entries: dict[str, Any] = {}
    for day_folder in files.names(location):
        day_column, _, day = day_folder.partition("=")
        folders = [
            f"{day_folder}/{name}" for name in files.names(f"{location}/{day_folder}")
        ]
        entries[day] = [
            _read_load_metadata(
                files, location, date.fromisoformat(day), folder
            ).as_json()
            for folder in folders
        ]
    return entries | {
        "table": {
            "schema": files.read_json(f"{location}/{_SCHEMA_FILE}"),
            "day_column": day_column,
        }
    }


def _read_load_metadata(
    files: FileSystem, location: str, day: date, folder: str
) -> Load:
    number, mode, name = folder.rpartition("=")[2].split("-", 2)
    metadata = files.read_json(f"{location}/{folder}/{_NOTES_FILE}", {})
    origins_path = f"{folder}/{_NOTES_FILE}" if metadata.pop("origins", None) else None
    return Load(
        day,
        int(number),
        mode,
        name,
        folder,
        folder,
        len(files.names(f"{location}/{folder}")),
        origins_path,
        metadata,
    )
