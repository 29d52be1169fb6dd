"""Date expressions for filing reports.

Filing dates arrive as free text. A value has a *day* only when it starts
with a real calendar date written ``yyyy-MM-dd`` followed by nothing or by a
space and a clock time. Everything else (``yyyy/MM/dd``, ``20180412``,
``2018-02-30``, ``N/A``, blanks, null) has no day, and reports drop it
instead of failing. The parse uses ``try_to_date`` so it never throws under
ANSI mode, and it stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shape of a usable filing date: a yyyy-MM-dd day, optionally a space and
# a clock time h:mm, h:mm:ss or h:mm:ss.fraction.
DAY_ONLY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: str | Column) -> Column:
    """The calendar day of a text value, or null when it has none (see module doc)."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def day_form(c: str | Column) -> Column:
    """Classify a text date: ``null``, ``day``, ``day_time`` or ``other``."""
    c = _col(c)
    real = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(DAY_ONLY_PATTERN) & real, F.lit("day"))
        .when(c.rlike(DAY_TIME_PATTERN) & real, F.lit("day_time"))
        .otherwise(F.lit("other"))
    )


def as_date(value: str | _dt.date | None) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def cutoff_date(days: int, as_of: str | _dt.date | None = None) -> Column:
    """The report cutoff ``as_of - days``; ``as_of`` defaults to the session's current date."""
    as_of = as_date(as_of)
    if as_of is None:
        return F.date_sub(F.current_date(), days)
    return F.lit(as_of - _dt.timedelta(days=days))


def cutoff_text(days: int, as_of: str | _dt.date | None) -> str | None:
    """The cutoff as ``yyyy-MM-dd`` text when it is known when the plan is built."""
    as_of = as_date(as_of)
    return None if as_of is None else (as_of - _dt.timedelta(days=days)).isoformat()
