"""Operators over single filings: who meets whom in court, bursts of filings, most named parties."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.dates import to_day
from linkledger.operators.filings import tagged_union

#: A summary of n counters is off by at most this many n-ths of all mentions.
COUNTER_ERROR = 3.5


def pooled_filings(tables: dict[str, DataFrame], *columns: str | Column) -> DataFrame:
    """``[role, case_id, day, *columns]`` of all lists; ``day`` is null where the date has none. Copies are kept."""
    return tagged_union(tables, "role", ["case_id", to_day("filing_date").alias("day"), *columns])


def distinct_filings(filings: DataFrame) -> DataFrame:
    """Filings of one list with equal ``case_id`` are copies: one of them stays. Works on streams too."""
    return filings.dropDuplicates(["role", "case_id"])


def listed_names(parties: str | Column, sep: str = ";") -> Column:
    """The names in a ``parties`` text, in order, without spaces around them; null gives none."""
    parties = F.col(parties) if isinstance(parties, str) else parties
    names = F.transform(F.split(F.coalesce(parties, F.lit("")), sep), lambda name: F.trim(name))
    return F.filter(names, lambda name: name != "")


def litigation_links(filings: DataFrame) -> DataFrame:
    """Who litigates with whom: ``[company, party, as_plaintiff, as_defendant, claim_total, first_day, last_day]``.

    ``filings`` are distinct and hold ``company_name``, ``parties`` and ``claim_amount``. A filing links its company to
    each other name it lists. Counts are combined within tasks, so a company with many filings loads none.
    """
    company = F.trim("company_name").alias("company")
    links = filings.select("role", "day", "claim_amount", company, F.explode(F.array_distinct(listed_names("parties"))).alias("party"))
    return links.where("company <> '' AND company <> party").groupBy("company", "party").agg(
        F.count_if(F.col("role") == "plaintiff").alias("as_plaintiff"),
        F.count_if(F.col("role") == "defendant").alias("as_defendant"),
        F.sum("claim_amount").alias("claim_total"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def bursts(daily: DataFrame, gap_days: int = 7) -> DataFrame:
    """Runs of days at most ``gap_days`` apart: ``[name, first_day, last_day, filings]``.

    ``daily`` is ``[name, day, filings]``, one row per name and day, so a name's window holds at most one row per calendar day.
    """
    by_day = Window.partitionBy("name").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True))
    runs = daily.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_day))
    return runs.groupBy("name", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("filings").alias("filings")
    ).drop("run")


def party_summaries(filings: DataFrame, error: float = 0.00004) -> DataFrame:
    """One summary per filing day of the names that distinct ``filings`` mention: ``[day, names, mentions]``.

    ``names`` is a frequent-items sketch whose counts exceed the true ones by at most ``error`` of all mentions, also after
    summaries are combined. Its size depends on ``error`` only. A name counts once per filing.
    """
    company = F.filter(F.array(F.trim("company_name")), lambda name: name != "")
    named = F.array_distinct(F.concat(company, listed_names("parties")))
    mentions = filings.where("day IS NOT NULL").select("day", F.explode(named).alias("name"))
    counters = math.ceil(COUNTER_ERROR / error)
    return mentions.groupBy("day").agg(
        F.expr(f"approx_top_k_accumulate(name, {counters})").alias("names"), F.count("name").alias("mentions")
    )


def frequent_names(
    summaries: DataFrame, first: str | _dt.date, last: str | _dt.date, share: float = 0.0005, error: float = 0.00004
) -> DataFrame:
    """Names with ``share`` or more of a period's mentions, from its summaries alone: ``[name, mentions]``.

    Both days are included; ``error`` is that of the summaries. No such name is missing, and none has less than ``share - error``.
    """
    counters = math.ceil(COUNTER_ERROR / error)
    period = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    # A group has no rows from tasks without summaries, which the combination cannot take.
    whole = period.groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_combine(names, {counters})").alias("names"), F.sum("mentions").alias("total"))
    most = math.ceil(1 / (share - error))
    counted = whole.select("total", F.expr(f"inline(approx_top_k_estimate(names, {most}))"))
    return counted.where(F.col("count") >= share * F.col("total")).select(
        F.col("item").alias("name"), F.col("count").cast("double").alias("mentions")
    )
