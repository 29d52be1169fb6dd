"""Line sources: text files and line tables, each line with a sequence number.

Document loads are order-sensitive: a later line for the same key wins. The
sequence is fixed at the scan, before any shuffle, so repartitioning for a
load cannot reorder writes.

* ``text_lines_scan`` reads text files (``spark.read.text``). The sequence is
  ``(file path, split start, row id)``: within a split the row id follows file
  order, and splits of one file start at increasing offsets.
* ``line_table_scan`` reads a table that already numbers its lines (the
  ``line_id`` column of an exported line table), which is the usual form for
  lines landed by an ingestion job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``[seq struct<file, start, pos>, src_file, line]``."""
    df = spark.read.text(path)
    return df.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("seq"),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("value").alias("line"),
    )


def line_table_scan(
    df: DataFrame, seq_col: str = "line_id", line_col: str = "line", file_col: str | None = "src_file"
) -> DataFrame:
    """A numbered line table as ``[seq, src_file, line]``."""
    src = F.col(file_col) if file_col else F.lit(None).cast("string")
    return df.select(F.col(seq_col).alias("seq"), src.alias("src_file"), F.col(line_col).alias("line"))
