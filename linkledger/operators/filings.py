"""Operators for filing lists: day extraction, the trailing window and counts.

All operators are DataFrame -> DataFrame functions made of built-in
expressions, so Catalyst can push the window filter towards the scan and plan
the counts as partial/final aggregates (a company that holds a large share
of all rows is collapsed on the map side before any shuffle).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.dates import cutoff_date, cutoff_text, to_day


def trailing_days_filter(
    df: DataFrame,
    date_col: str,
    days: int = 90,
    as_of: str | _dt.date | None = None,
    include_cutoff_day: bool = False,
) -> DataFrame:
    """Keep rows whose day is strictly after ``as_of - days``; later days are kept too.

    Rows without a usable day are dropped. With ``include_cutoff_day`` a value
    on the cutoff day that carries a time part is kept as well, which is what
    a plain text comparison of ``'<cutoff> hh:mm'`` with the cutoff gives.

    When the cutoff is known at plan time the filter also carries the text
    bound ``date_col >= cutoff``. Every value with a day at or after the cutoff
    starts with that day, so the bound never drops a wanted row, and it is a
    plain string predicate that the Parquet reader can use to skip row groups.
    """
    day = to_day(date_col)
    cut = cutoff_date(days, as_of)
    keep = day > cut
    if include_cutoff_day:
        keep = keep | ((day == cut) & (F.length(F.col(date_col)) > 10))
    text_bound = cutoff_text(days, as_of)
    if text_bound is not None:
        keep = (F.col(date_col) >= F.lit(text_bound)) & keep
    return df.where(keep)


def filing_days(df: DataFrame, name_col: str = "company_name", date_col: str = "filing_date") -> DataFrame:
    """Project ``[name, stat_date]`` and drop rows without a day."""
    return df.select(F.col(name_col).alias("name"), to_day(date_col).alias("stat_date")).where(
        F.col("stat_date").isNotNull()
    )


def daily_entity_count(df: DataFrame, name_col: str = "name", day_col: str = "stat_date") -> DataFrame:
    """Rows per ``(name, day)`` as ``[name, stat_date, cnt]``; null names form one group."""
    return (
        df.groupBy(F.col(name_col).alias("name"), F.col(day_col).alias("stat_date"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def sum_partial_counts(df: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Sum per-source counts held in a derived table: ``[*keys, cnt]``."""
    return df.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias("cnt"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name (duplicates kept)."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def tagged_union(sources: dict[str, DataFrame], tag_col: str, columns: Sequence[str | Column]) -> DataFrame:
    """Stack several tables with the same columns, tagging each row with its source name."""
    parts = [df.select(F.lit(tag).alias(tag_col), *columns) for tag, df in sources.items()]
    return union_all(*parts)


def entity_daily_activity(
    sources: Sequence[DataFrame],
    name_col: str = "company_name",
    date_col: str = "filing_date",
    days: int = 90,
    as_of: str | _dt.date | None = None,
    include_cutoff_day: bool = False,
) -> DataFrame:
    """Filings per company per day over all sources, in the trailing window.

    Each source is filtered to the window and projected to ``(name, day)``;
    the sources are stacked and counted once. Stacking before the count gives
    one shuffle in place of one per source plus one for the sum, and the
    partial aggregate on each side keeps hot companies from skewing it.
    """
    parts = [
        filing_days(
            trailing_days_filter(df, date_col, days, as_of, include_cutoff_day), name_col, date_col
        )
        for df in sources
    ]
    return daily_entity_count(union_all(*parts))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a given order, so that a preview is repeatable.

    With an order this plans as a top-k (each partition keeps its best ``n``);
    without one it is a plain limit.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
