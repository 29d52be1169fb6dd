"""The corpus operators applied to the tables of a folder.

Each function reads its table whole and returns the operator's full result,
with long texts and token ids given by their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm import (
    exact_dedup,
    html_text,
    infilling,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    pieces,
    quality,
    resampling,
    sharding,
    substring_dedup,
    vector_packing,
)
from linkledger.sources.tables import parquet_path

SHARDS = 24


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(parquet_path(folder, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, one row each, with their wording."""
    return licenses.license_notices(_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, by chunk; ``exact`` tells whether they decode to the chunk's text."""
    path = model or _tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_documents(pieces.encode_documents(_documents(spark, folder), path), path)
    return decoded.select(
        "doc_id",
        "chunk",
        (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
        "ids",
        (F.crc32(F.col("text").cast("binary")) == F.col("text_crc32")).alias("exact"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90% of their three-word shingles: ``[doc_id, n_shingles, component_id]``."""
    return ngram_join.similar_components(_documents(spark, folder), words=3, percent=90)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too, by place and source."""
    return substring_dedup.shared_passages(_documents(spark, folder))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: ``[page_id, url, text, n_chars]``."""
    texts = html_text.page_texts(spark.read.parquet(parquet_path(folder, "pages")))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that other documents hold too, dropped: ``[doc_id, n_lines, n_dropped, kept_sha256]``."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts and the one that stays: ``[doc_id, keep_id, group_size, kept, text_sha256]``."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules, one row per document."""
    judged = quality.quality_verdicts(_documents(spark, folder).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 24 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = sharding.ring_shards(sized, F.col("doc_id"), SHARDS)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents packed into sequences of 2048 tokens, with checksums of their ids."""
    path = tokenizer or _tokenizer("word_bpe_49k.json")
    return packing.with_checksum(packing.pack_documents(_documents(spark, folder), path))


def densely_packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Documents of up to 2048 tokens whole, longer ones in pieces, in as few sequences as they fill."""
    path = tokenizer or _tokenizer("byte_bpe_50k.tiktoken")
    return packing.with_checksum(vector_packing.pack_under_limits(_documents(spark, folder), path))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words are those of the benchmark."""
    benchmark = spark.read.parquet(parquet_path(folder, "benchmark"))
    drawn = resampling.sample_like(_documents(spark, folder), benchmark, ngrams=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a run of its lines moved to the end, as digests of the result and of the text restored from it."""
    moved = infilling.fill_in_middle(_documents(spark, folder), unit="line", percent=100)
    restored = infilling.original_text(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
