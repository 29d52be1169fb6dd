"""Catalog sources.

Jobs read their inputs through the session catalog (``spark.table``), so the
same code runs against metastore tables on a cluster and against Parquet
folders registered as views. ``register_parquet_tables`` does the latter:
each ``<folder>/<name>.parquet`` becomes a view called ``<name>``. A view is
resolved when a job reads it, so a job that was already built keeps the data
it was built on even if the view is later pointed elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def parquet_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def register_parquet_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Expose ``<folder>/<name>.parquet`` as catalog view ``name`` for each name."""
    for name in names:
        spark.read.parquet(parquet_path(folder, name)).createOrReplaceTempView(name)


def catalog_table_scan(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Read a table through the catalog; a database name qualifies it without ``USE``."""
    return spark.table(f"{database}.{table}" if database else table)


def catalog_tables(spark: SparkSession, names: Iterable[str], database: str | None = None) -> dict[str, DataFrame]:
    """Catalog tables by name, which every job takes in place of its folder."""
    return {name: catalog_table_scan(spark, name, database) for name in names}


def table_from_folder(spark: SparkSession, folder: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """One table of a job's input: a folder of Parquet tables, or DataFrames by table name.

    A folder's table is registered as a view and read back through the
    catalog; given DataFrames are used as they are and no view is touched.
    """
    if isinstance(folder, Mapping):
        return folder[name]
    register_parquet_tables(spark, folder, [name])
    return spark.table(name)
