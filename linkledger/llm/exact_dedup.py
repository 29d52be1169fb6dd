"""Exact deduplication of texts by skew-safe combining.

Equal texts are combined in three steps, each of which groups by the whole
text next to its digest, so two texts are only ever merged when every byte
agrees:

1. **locally**: the partial aggregate of the first grouping collapses the
   copies that one task reads, so a group holding a third of all rows
   leaves each task as one row;
2. **by salted digest**: the tasks' survivors of a digest are merged in
   ``salts`` separate groups;
3. **globally**: the winners of the salts are combined, at most ``salts``
   rows for any digest.

The rows of the input are then matched with the groups that have copies, by
digest and a second, unrelated hash of the text. That table is written
to the shared folder first, so that Spark can split the join on a hot digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.session import materialize


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """Texts that occur more than once: ``[digest, check, keep_id, group_size]``.

    ``keep_id`` is the largest id among the copies (null when all are null).
    Null texts count as empty ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("body"),
        _digest(text).alias("digest"),
        (F.spark_partition_id() % salts).alias("salt"),
    )
    salted = rows.groupBy("digest", "salt", "body").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    combined = salted.groupBy("digest", "body").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    return combined.where("group_size > 1").select(
        "digest", F.xxhash64("body").alias("check"), "keep_id", "group_size"
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Returns ``[<id_col>, keep_id, group_size, kept, text_sha256]``, one row per
    input row. Of equal texts the row with the largest id stays. Defined cases:
    a null text equals the empty text; a null id loses to any other id; of
    repeated rows that share both id and text exactly one is ``kept``; an empty
    table gives an empty result; other columns of ``docs`` are ignored.
    """
    groups = materialize(copy_groups(docs, id_col, text_col, salts), "copy-groups")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), _digest(text).alias("digest"), F.xxhash64(text).alias("check"))
    matched = rows.join(groups, ["digest", "check"], "left").select(
        "id",
        "digest",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )
    # Rows that repeat an id and its text: the first of them stands for all.
    turn = F.row_number().over(Window.partitionBy("id", "digest").orderBy("group_size"))
    return matched.repartition("id", "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (turn == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """``docs`` with one row left of every text, all columns kept.

    The row with the largest id stays; rows that tie on id and text keep one of
    them. A null text counts as an empty one and only goes when another row
    has none either.
    """
    groups = materialize(copy_groups(docs, id_col, text_col, salts), "copy-groups")
    groups = groups.select(F.struct("digest", "check").alias("key"), F.struct("keep_id").alias("keep"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        F.struct(_digest(text).alias("digest"), F.xxhash64(text).alias("check")).alias("key"),
    )
    winners = rows.join(groups, "key", "left").where(F.col("keep").isNull() | F.col("id").eqNullSafe(F.col("keep.keep_id")))
    turn = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(1)))
    return winners.withColumn("turn", turn).where("turn = 1").select("row.*")
