"""Operators for the date/hour partitioned edge table.

The edge table has string columns ``object_key, object_from, object_to,
ctime`` and is partitioned by ``p_date`` then ``p_hour`` (both text; the hour
unpadded, so it sorts ``0, 1, 10, ..., 19, 2, 20``). Writes go through the
catalog (``insertInto`` / ``saveAsTable``) to an external Parquet table whose
files live under a folder the caller chooses.

Writes are rebalanced on the partition columns (the ``REBALANCE`` hint):
rows of one partition go to the same writer tasks, so each partition gets few
files, while adaptive execution splits an oversized (hot) partition across
several tasks instead of letting one task write it alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.hashing import md5_prefix_int

EDGE_COLUMNS = ["object_key", "object_from", "object_to", "ctime"]
PARTITION_COLUMNS = ["p_date", "p_hour"]
# The four load days that synthetic partitions spread edges over.
SYNTHETIC_DATES = ["2018-04-05", "2018-04-06", "2018-04-07", "2018-04-08"]
# Text shape of an event time: yyyy-MM-dd, a space, then H:mm:ss with a one- or two-digit hour.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"


def edge_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns: ``mapping`` is ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def synthetic_time_partition(
    df: DataFrame, key_col: str = "row_key", dates: Sequence[str] = SYNTHETIC_DATES
) -> DataFrame:
    """Add ``ctime, p_date, p_hour`` derived from the row key alone.

    The day is ``dates[h('d:' || key) mod len(dates)]`` and the hour
    ``h('h:' || key) mod 24``, where ``h`` reads the first 8 hex digits of the
    MD5 as an integer. Rows spread evenly over ``len(dates) * 24`` partitions,
    and a rerun or a retried task puts each row in the same place.
    """
    key = F.col(key_col)
    day_idx = md5_prefix_int(F.concat(F.lit("d:"), key)) % len(dates)
    hour = (md5_prefix_int(F.concat(F.lit("h:"), key)) % 24).cast("string")
    p_date = F.element_at(F.array(*[F.lit(d) for d in dates]), (day_idx + 1).cast("int"))
    return df.withColumns(
        {
            "p_date": p_date,
            "p_hour": hour,
            "ctime": F.concat(p_date, F.lit(" "), hour, F.lit(":00:00")),
        }
    )


def event_time(c: str | Column) -> Column:
    """An edge time ``yyyy-MM-dd H:mm:ss`` as a zone-free timestamp, null when malformed or impossible.

    The time is a wall-clock value with no zone, so it is built as
    ``timestamp_ntz``: the session time zone (and its daylight-saving gaps)
    cannot move an edge to another hour.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_make_timestamp_ntz(*_time_parts(c)))


def event_instant(c: str | Column) -> Column:
    """The edge time read as a UTC instant (a zone-aware timestamp), null when unusable.

    For event-time operators that need a zone-aware timestamp (watermarks);
    UTC has no daylight-saving gaps, so every wall-clock time has one instant.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_make_timestamp(*_time_parts(c), timezone=F.lit("UTC")))


def _time_parts(c: Column) -> list[Column]:
    return [F.regexp_extract(c, EVENT_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]


def event_time_partition(df: DataFrame, time_col: str = "ctime", as_text: bool = False) -> DataFrame:
    """Add ``p_date`` and ``p_hour`` from each row's own event time (null when unusable).

    Typed (``date``, ``int``) by default; with ``as_text`` the partition
    values are ``yyyy-MM-dd`` and the unpadded hour as text, as the edge table stores them.
    """
    ts = event_time(time_col)
    if as_text:
        return df.withColumns(
            {"p_date": F.date_format(ts, "yyyy-MM-dd"), "p_hour": F.hour(ts).cast("string")}
        )
    return df.withColumns({"p_date": F.to_date(ts), "p_hour": F.hour(ts)})


def create_edge_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the partitioned edge table when it is missing (an external Parquet table)."""
    cols = ", ".join(f"{c} STRING" for c in EDGE_COLUMNS + PARTITION_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )


def partitioned_append(df: DataFrame, table: str, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Append rows to a partitioned catalog table, each row to the partition its values name.

    ``insertInto`` matches columns by position, so the rows are first put in
    the table's column order.
    """
    target = df.sparkSession.table(table).columns
    rows = df.select(*target).hint("rebalance", *partition_cols)
    rows.write.insertInto(table)


def partitioned_overwrite(
    df: DataFrame,
    table: str,
    location: str,
    partition_cols: Sequence[str] = PARTITION_COLUMNS,
    fmt: str = "parquet",
) -> str:
    """Create or replace a table partitioned by ``partition_cols`` with exactly these rows.

    The rows go to a new folder under ``location``, made by this call; an
    existing (external) table of that name is dropped from the catalog only once
    they are all written, and created again on the new folder. Earlier contents leave the table
    but no file is deleted. Returns the new folder.
    """
    folder = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    spark = df.sparkSession
    rows = df.hint("rebalance", *partition_cols)
    rows.write.format(fmt).partitionBy(*partition_cols).save(folder)
    staging_table_drop(spark, table)
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    ordered = [*(c for c in df.columns if c not in partition_cols), *partition_cols]
    columns = ", ".join(f"`{c}` {kinds[c]}" for c in ordered)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING {fmt} PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{folder}'"
    )
    spark.catalog.recoverPartitions(table)
    return folder


def partition_counts(df: DataFrame, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows per partition as ``[cnt, *partition_cols]``; null values form their own groups."""
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("cnt")).select("cnt", *partition_cols)


def sort_by_partition(df: DataFrame, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Global ascending sort on the partition columns (as stored: text), nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in partition_cols])


def staging_table_drop(spark: SparkSession, table: str) -> None:
    """Drop a loaded table from the catalog; its files stay where they are.

    Only external tables (the kind this module creates) are dropped, since
    dropping a managed table would delete its files.
    """
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{table} is a {kind} table; only external tables are dropped")
    spark.sql(f"DROP TABLE {table}")
