"""End-to-end jobs and reports.

Each job has a DataFrame-level form (inputs are DataFrames or table names)
and a form taking ``(spark, folder)`` that reads the Parquet tables of a
folder through the catalog. Where a job's result can be stated in SQL, the
statement is kept next to it in ``plans/sql/<job>.sql``; it is written for
DuckDB over the same tables and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement describing job ``name``'s result, or None if it has none."""
    path = resources.files("linkledger.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def result_sql_names() -> list[str]:
    folder = resources.files("linkledger.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
