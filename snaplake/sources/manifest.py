"""A small commit log of a directory's contents, updated atomically without renaming or overwriting files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from snaplake.sources.files import FileSystem

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

MANIFEST_DIR = "_manifest"

_MAX_ATTEMPTS = 4

# Write a full snapshot after this many incremental records, to bound how many a reader has to replay.
_MAX_CHAIN_LENGTH = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another application has committed since the manifest was last read."""


def again_if_overtaken(
    step: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Retry a read-modify-write step on `ConcurrentWriteError`, for up to `_MAX_ATTEMPTS` attempts in total."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        for _ in range(_MAX_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError):
                return step(*args, **kwargs)
        return step(*args, **kwargs)

    return wrapper


class Manifest(Mapping[str, Any]):
    """A mapping of names to JSON values, stored as sequentially numbered records in `<folder>/_manifest`.

    A commit creates the next record, as creating a file is the only atomic operation on an object store. On other
    file systems a killed writer may leave a partial record, which is invalid JSON and is skipped. Each record
    references its parent version. The latest is found by binary search, so the directory is never listed.
    """

    def __init__(self, files: FileSystem, folder: str) -> None:
        self.version = 0
        self._files = files
        self._folder = f"{folder}/{MANIFEST_DIR}"
        self._entries: dict[str, tuple[int, Any]] = {}
        self._last_taken = self._chain = 0
        self.refresh()

    def __getitem__(self, name: str) -> Any:
        return self._entries[name][1]

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def changed_since(self, version: int) -> list[str]:
        """Return the names of the entries committed after `version`."""
        return [
            name
            for name, (commit_version, _) in self._entries.items()
            if commit_version > version
        ]

    def refresh(self) -> Manifest:
        """Apply commits from other writers. Costs a single existence check if there are none."""
        self._last_taken = latest_version = self._find_last_taken()
        while (
            latest_version > self.version
            and (record := self._files.read_json(self._path(latest_version))) is None
        ):
            latest_version -= 1
        if latest_version > self.version:
            records = [record]
            while (parent := records[-1]["parent"]) not in (0, self.version):
                records.append(self._files.read_json(self._path(parent)))
                if records[-1] is None:
                    raise OSError(f"{self._path(parent)} is missing or damaged")
            for record in reversed(records):
                self._apply(record)
            self.version = latest_version
        return self

    def commit(self, changes: Mapping[str, Any]) -> None:
        """Commit `changes` atomically. Raises `ConcurrentWriteError`, changing nothing, if this instance is stale."""
        next_version = self._last_taken + 1
        entries = {name: (next_version, value) for name, value in changes.items()}
        if self._chain < _MAX_CHAIN_LENGTH:
            record = {"parent": self.version, "entries": entries}
        else:
            record = {"parent": 0, "entries": self._entries | entries}
        try:
            self._files.write_json(self._path(next_version), record)
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another application has just written {self._path(next_version)}"
            ) from None
        self._apply(record)
        self.version = self._last_taken = next_version

    def _apply(self, record: dict) -> None:
        self._entries = (self._entries if record["parent"] else {}) | record["entries"]
        self._chain = self._chain + 1 if record["parent"] else 0

    def _find_last_taken(self) -> int:
        version, step = self._last_taken, 1
        while self._files.exists(self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._files.exists(self._path(version + step)):
                version += step
        return version

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
