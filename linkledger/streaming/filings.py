"""Filings per company per day, and bursts of filings, maintained over filing streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators import filings as ops
from linkledger.operators.litigation import bursts, distinct_filings, pooled_filings
from linkledger.plans.filings import REPORT_DAY, ROLES, WINDOW_DAYS
from linkledger.session import new_work_dir
from linkledger.streaming.sinks import KeyedResultTable
from linkledger.streaming.sources import table_stream


def daily_activity_query(
    streams: list[DataFrame], work_dir: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
):
    """Start the streaming count; returns (query, result table).

    The count is a stateful aggregate keyed by ``(name, stat_date)`` with no
    watermark, so filings that land late still count. It is partially
    aggregated before the state store, so a company holding many of the rows
    is combined within each task first.
    """
    kept = ops.union_all(
        *[ops.filing_days(ops.trailing_days_filter(s, "filing_date", days, as_of)) for s in streams]
    )
    counts = kept.groupBy("name", "stat_date").agg(F.count(F.lit(1)).alias("cnt"))
    table = KeyedResultTable(
        kept.sparkSession, f"{work_dir}/result", ["name", "stat_date"], "name string, stat_date date, cnt long"
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return query, table


def filing_activity_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream both filing lists through the daily count and return the result table."""
    work_dir = work_dir or new_work_dir(spark, "filing-stream")
    streams = [table_stream(spark, folder, table) for table in ROLES.values()]
    query, table = daily_activity_query(streams, work_dir)
    query.awaitTermination()
    return table.read()


def filing_days_query(streams: dict[str, DataFrame], work_dir: str):
    """Start counting distinct filings per company and day; returns (query, result table).

    ``streams`` are the filing lists by role. There is no watermark: the state keeps each filing's id, so copies are known
    and late filings count however late they are.
    """
    filings = distinct_filings(pooled_filings(streams, F.col("company_name").alias("name")))
    daily = filings.where("name IS NOT NULL AND day IS NOT NULL").groupBy("name", "day").agg(F.count(F.lit(1)).alias("filings"))
    table = KeyedResultTable(daily.sparkSession, f"{work_dir}/result", ["name", "day"], "name string, day date, filings long")
    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return query, table


def filing_bursts(spark: SparkSession, folder: str, work_dir: str | None = None, gap_days: int = 7) -> DataFrame:
    """Bursts of each company's filings, without a pause of more than ``gap_days``, from both lists as streams.

    The stream keeps the filings of each company and day; a burst is read from these, so a late filing lengthens
    or joins bursts as if it had come in time.
    """
    work_dir = work_dir or new_work_dir(spark, "filing-bursts")
    query, table = filing_days_query({role: table_stream(spark, folder, name) for role, name in ROLES.items()}, work_dir)
    query.awaitTermination()
    return bursts(table.read(), gap_days)
