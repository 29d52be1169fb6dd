"""Deterministic hashing used to spread rows over synthetic partitions.

``md5_prefix_int(s)`` reads the first 8 hex digits of MD5(s) as an unsigned
integer. Because it depends only on the row's own key, reruns and task
retries put every row in the same partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(c: Column) -> Column:
    """First 8 hex digits of MD5 of the text, as a non-negative bigint."""
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")
