"""Expected-result SQL, one file per query, written independently for DuckDB.

Each file states what its query returns over the same tables registered as
views under their own names; tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
