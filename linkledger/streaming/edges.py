"""Merge edges arriving as a stream: partitioned appends and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.json import field_text
from linkledger.operators.partitions import (
    EDGE_COLUMNS,
    PARTITION_COLUMNS,
    event_instant,
    event_time,
    partition_counts,
)
from linkledger.plans.edges import merge_edge_objects, merge_edge_rows
from linkledger.session import new_work_dir
from linkledger.streaming.sinks import KeyedResultTable
from linkledger.streaming.sources import table_stream

EDGE_SCHEMA = ", ".join(f"{c} string" for c in EDGE_COLUMNS + PARTITION_COLUMNS)


def append_edge_stream(lines: DataFrame, path: str, checkpoint: str, spread: int = 4):
    """Start appending merge edges to a date/hour partitioned Parquet folder.

    The file sink records every committed batch in its metadata log, so a
    restarted query neither loses nor duplicates files, and readers of the
    folder see only committed batches. Each batch is distributed by partition
    and a hash of the edge into ``spread`` groups: a batch writes at most
    ``spread`` files per partition, and a hot partition is written by
    ``spread`` tasks (adaptive execution does not run in streaming queries).
    """
    edges = merge_edge_rows(lines).select(*EDGE_COLUMNS, *PARTITION_COLUMNS)
    spread_key = F.pmod(F.xxhash64(*EDGE_COLUMNS), F.lit(spread))
    return (
        edges.repartition(*PARTITION_COLUMNS, spread_key)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_edge_folder(spark: SparkSession, path: str) -> DataFrame:
    """The edge folder with partition values as text (null for null partitions)."""
    return spark.read.schema(EDGE_SCHEMA).parquet(path)


def edge_partition_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the merge edge lines into the partitioned folder; rows per partition afterwards."""
    work_dir = work_dir or new_work_dir(spark, "edge-stream")
    lines = table_stream(spark, folder, "merge_edge_lines")
    append_edge_stream(lines, f"{work_dir}/edges", f"{work_dir}/checkpoint").awaitTermination()
    return partition_counts(read_edge_folder(spark, f"{work_dir}/edges"))


def hourly_edge_counts(lines: DataFrame, work_dir: str, watermark: str = "1 day"):
    """Start counting merge edges per event hour, dropping edges later than the watermark.

    Returns (query, result table). The result holds one row per event hour:
    ``hour_start`` (``yyyy-MM-dd HH:00:00``, the edge's own wall-clock hour)
    and ``edges``; the watermark runs on the time read as a UTC instant, so
    the session time zone changes nothing. An edge whose
    time is more than ``watermark`` behind the newest time seen in earlier
    batches is dropped, and state for hours behind the watermark is released.
    """
    objs = merge_edge_objects(lines)
    ctime = field_text("v", "ctime")
    timed = objs.select(
        event_instant(ctime).alias("event_time"), F.date_trunc("hour", event_time(ctime)).alias("hour")
    ).where(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "hour")
        .agg(F.count(F.lit(1)).alias("edges"))
        .select(F.date_format("hour", "yyyy-MM-dd HH:mm:ss").alias("hour_start"), "edges")
    )
    table = KeyedResultTable(lines.sparkSession, f"{work_dir}/result", ["hour_start"], "hour_start string, edges long")
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return query, table


def late_edge_drop_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Hourly merge-edge counts by event time over the line stream, one-day watermark."""
    work_dir = work_dir or new_work_dir(spark, "late-edges")
    query, table = hourly_edge_counts(table_stream(spark, folder, "merge_edge_lines"), work_dir)
    query.awaitTermination()
    return table.read()
