"""Wide-column cell operators.

A wide-column export arrives as a *cell table*, one row per stored cell
version: ``row_key, family, qualifier, ts, value`` (``value`` raw bytes). An
absent cell is an absent row. The operators below read such a table the way a
wide-column scan would, but as DataFrame plans:

* the newest version of a cell is ``max_by(value, ts)`` in a ``groupBy`` over
  the cell's coordinates, which Spark aggregates partially on the map side;
* a scan of named columns is one ``groupBy(row_key)`` with one conditional
  ``max_by`` per column, so a row becomes one output row in a single shuffle;
* decoding to text happens after the aggregation, on surviving values only.

Nothing here depends on how many versions a cell has or how many columns a
row has; every group is a cell or a row, never a value shared by many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.text import decode_utf8

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def cell_scan_latest(cells: DataFrame) -> DataFrame:
    """Newest version of every cell, over all families: one row per (row_key, family, qualifier)."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    )


def cell_scan_family(cells: DataFrame, family: str, qualifier: str | None = None) -> DataFrame:
    """Newest version of each cell of one family (or one column of it).

    The family and qualifier tests are plain equality filters, so they reach
    the Parquet reader before any shuffle.
    """
    cond = F.col("family") == family
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == qualifier)
    return cell_scan_latest(cells.where(cond))


def cell_scan_versions(cells: DataFrame, max_versions: int | None = None) -> DataFrame:
    """The newest ``max_versions`` versions of every cell (all when None), with ``version`` 1 = newest.

    The window is partitioned by the full cell coordinates, so a window group is
    one cell's version history, which the store itself bounds.
    """
    by_cell = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.desc("ts"))
    ranked = cells.select(*CELL_COLUMNS, F.row_number().over(by_cell).alias("version"))
    if max_versions is not None:
        ranked = ranked.where(F.col("version") <= max_versions)
    return ranked


def cell_explode(cell_rows: DataFrame, cells_col: str = "cells") -> DataFrame:
    """Rows holding an array of cells to one row per cell (empty arrays give nothing)."""
    return cell_rows.select("row_key", F.inline(cells_col))


def nest_cells(cells: DataFrame) -> DataFrame:
    """Inverse of ``cell_explode``: one row per row_key with the array of its cells."""
    return cells.groupBy("row_key").agg(
        F.collect_list(F.struct("family", "qualifier", "ts", "value")).alias("cells")
    )


def cells_decode(cells: DataFrame) -> DataFrame:
    """Every cell with its value decoded as UTF-8 (invalid sequences become U+FFFD)."""
    return cells.withColumn("value", decode_utf8("value"))


def _latest_of(family: str, qualifier: str, value: Column | None = None) -> Column:
    """Newest value of one column within a row group (null when the row lacks it)."""
    here = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max_by(value if value is not None else F.col("value"), F.when(here, F.col("ts")))


def cell_scan_columns(
    cells: DataFrame,
    columns: Sequence[tuple[str, str, str]],
    decode: bool = True,
    updated_ts: str | None = None,
) -> DataFrame:
    """Listed columns of each row as one output column each: ``[row_key, *aliases]``.

    ``columns`` holds ``(family, qualifier, alias)``. Rows without any of the
    listed columns are omitted, like a scan that asks only for those columns.
    Values are the newest versions, decoded to text when ``decode``.
    ``updated_ts`` names an optional column with the newest ts among them.
    """
    wanted = None
    for family, qualifier, _ in columns:
        cond = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        wanted = cond if wanted is None else wanted | cond
    picked = cells.where(wanted)
    aggs = [_latest_of(f, q).alias(alias) for f, q, alias in columns]
    if updated_ts:
        aggs.append(F.max("ts").alias(updated_ts))
    rows = picked.groupBy("row_key").agg(*aggs)
    if decode:
        rows = rows.select(
            "row_key",
            *[decode_utf8(alias).alias(alias) for _, _, alias in columns],
            *([updated_ts] if updated_ts else []),
        )
    return rows


def pair_project(
    cells: DataFrame,
    family: str = "objects",
    key_qualifier: str = "object_key",
    value_qualifier: str = "from_key",
) -> DataFrame:
    """One ``(row_key, key, value)`` per row of the table, from two columns of one family.

    Unlike ``cell_scan_columns`` this is a full scan: a row lacking both
    columns still yields ``(null, null)``. The family test sits inside the
    conditional aggregate, so no row is filtered away before grouping.
    """
    return cells.groupBy("row_key").agg(
        decode_utf8(_latest_of(family, key_qualifier)).alias("key"),
        decode_utf8(_latest_of(family, value_qualifier)).alias("value"),
    )


def self_union(df: DataFrame, tag_col: str = "src") -> DataFrame:
    """The rows twice, tagged 0 and 1 so that later ordering is well defined."""
    return df.withColumn(tag_col, F.lit(0)).unionByName(df.withColumn(tag_col, F.lit(1)))


def concat_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    sep: str = "",
    null_text: str = "null",
    repeat: int = 1,
    bucket_chars: int | None = None,
) -> DataFrame:
    """Concatenate each key's values in ``order_by`` order: ``[key, value]``.

    A null value is written as ``null_text``; a null key is one group. With
    ``repeat`` > 1 the whole ordered sequence is written that many times, which
    is what concatenating a table unioned with itself gives when the copies are
    ordered one after the other, without shuffling the copy.

    With ``bucket_chars`` the work runs in two levels. The first groups by key
    and the first ``bucket_chars`` characters of the first order column, a
    bucket that preserves the order (every value of a smaller prefix sorts
    first), and concatenates each bucket. The second joins the buckets of a key
    in prefix order. A hot key is thus sorted and concatenated piecewise by
    many tasks, and the last step handles at most one piece per prefix.
    """
    item = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                    F.coalesce(F.col(value), F.lit(null_text)).alias("v"))

    def ordered_join(items: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(items)), lambda x: x["v"]), sep)

    if bucket_chars:
        bucket = F.substring(F.col(order_by[0]), 1, bucket_chars).alias("bucket")
        pieces = df.groupBy(F.col(key).alias("key"), bucket).agg(ordered_join(item).alias("piece"))
        out = pieces.groupBy("key").agg(
            ordered_join(F.struct("bucket", F.col("piece").alias("v"))).alias("value")
        )
    else:
        out = df.groupBy(F.col(key).alias("key")).agg(ordered_join(item).alias("value"))
    if repeat > 1:
        out = out.withColumn("value", F.concat_ws(sep, *([F.col("value")] * repeat)))
    return out
