"""Reference DuckDB SQL queries that define each job's expected output. Tests compare the Spark results to them.

Each query is named after its job and stored in the `sql` folder next to it. The queries favour readability over
performance, and read an archive's tables through views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent


def find_sql(name: str, base_dir: Path = _PACKAGE_DIR) -> str | None:
    """Return the named query with the shared definitions prepended, or None if it does not exist."""
    path = next(base_dir.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        return None
    shared_sql = (_PACKAGE_DIR / "sql" / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
