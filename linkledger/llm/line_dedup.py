"""Removal of lines that repeat across documents.

Lines are exploded, brought to a common key and hashed; the distinct documents
of every hash are told apart by their smallest and largest id, which is a
partial aggregate, so a line found in every document costs one row per task.
Hashes found in too many documents then go back to the documents as lists of
line positions, and each text is put together again from the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.session import materialize

#: White space cut from both ends of a line, and the letters that are lower-cased.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text, split at each line feed; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() also changes letters beyond A-Z, so it only serves pure ASCII lines.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line keys of two or more documents: ``[key, keeper]`` from ``[id, position, key]``."""
    return (
        lines.groupBy("key")
        .agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
        .where("keeper < last")
        .select("key", "keeper")
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """Drop lines that other documents hold too, except in the first of them.

    Returns ``[<id_col>, n_lines, n_dropped, kept_text]``, one row per input row.
    A key of at least ``min_chars`` code points found under two or more ids
    loses all its lines except in the smallest id holding it, which keeps every
    one of its own. Defined cases: a null or empty text is one empty line; rows
    with a null id are left whole and don't count as holders; rows that repeat
    an id count as one document; other columns of ``docs`` are ignored.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(body).alias("check"), lines_of(body).alias("lines"))
    keys = (
        rows.where("id IS NOT NULL")
        .select("id", "check", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", line_key(F.col("line")))
        .where(F.length("line") >= min_chars)
        .select(
            "id", "check", "position", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("key")
        )
    )
    repeated = materialize(repeated_lines(keys), "repeated-lines")
    # Positions are kept per id and text, so that rows repeating an id with another text stay apart.
    losses = (
        keys.join(repeated, "key")
        .where("id > keeper")
        .groupBy("id", "check")
        .agg(F.collect_set("position").alias("gone"))
    )
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    return (
        rows.join(losses, ["id", "check"], "left")
        .withColumn("stay", F.when(F.col("gone").isNull(), positions).otherwise(F.array_except(positions, "gone")))
        .select(
            F.col("id").alias(id_col),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"),
            F.when(F.col("gone").isNull(), F.array_join("lines", "\n"))
            .otherwise(F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
            .alias("kept_text"),
        )
    )
