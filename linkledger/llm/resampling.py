"""Draw documents whose wording is like that of a target corpus.

Runs of words are hashed into buckets, whose shares in the corpus and in the target
give each bucket a gain: the logarithm of the ratio. A document's weight is the mean
gain of its runs. Adding Gumbel noise, fixed by the document's id, and keeping the
highest scores draws documents without replacement in proportion to their weights.

The texts of a batch are joined and searched for words in one pass; the places where
documents begin then tell which runs of words lie inside one document. Only one count for
each bucket reaches the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.session import materialize

#: Letters a-z, digits and every character beyond ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = np.array([WORD.match(bytes([b])) is not None for b in range(256)])


def _blocks(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts in groups of a few megabytes; a null text is empty."""
    block: list[bytes] = []
    held = 0
    for text in texts.cast(pa.large_binary()):
        block.append(text.as_py() or b"")
        held += len(block[-1])
        if held >= most_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def features(texts: list[bytes], ngrams: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, doc, bucket)``: the word count of each text; for each run of 1 to ``ngrams`` words its text and bucket."""
    joined = b"\0".join(texts).lower()
    words = WORD.findall(joined)
    inside = _IN_WORD[np.frombuffer(joined, np.uint8)]
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    doc_of = np.searchsorted(starts, begins, "right") - 1
    docs, hashes = [doc_of], [np.fromiter(map(crc32, words), np.uint32, len(words))]
    after = [b" " + w for w in words] if ngrams > 1 else []
    for n in range(1, min(ngrams, len(words))):
        # The run that begins one word earlier, grown by a word, unless that lies in the next document.
        grown = np.fromiter(map(crc32, after[n:], hashes[-1].tolist()), np.uint32, len(words) - n)
        docs.append(doc_of[:-n])
        hashes.append(grown)
    whole = [doc_of[n:] == d for n, d in enumerate(docs)]
    doc = np.concatenate([d[w] for d, w in zip(docs, whole)])
    bucket = np.concatenate([h[w] for h, w in zip(hashes, whole)]) % buckets
    return np.bincount(doc_of, minlength=len(texts)), doc, bucket


def bucket_counts(texts: DataFrame, text: Column, ngrams: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0)):
                total += np.bincount(features(block, ngrams, buckets)[2], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counted = texts.select(text.cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row for each bucket at most
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, floored."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (((t + 1) * (all_corpus + n)) / ((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank`` for the drawn rows. One sort over all tasks; a row's rank is its place in its part
    plus the rows of earlier parts, so no task holds all rows."""
    ordered = scored.repartitionByRange(F.desc("eligible"), F.desc("score"), "doc_id").sortWithinPartitions(
        F.desc("eligible"), F.desc("score"), "doc_id"
    )
    # The upper bits of this number are the part, the lower 33 the place in it.
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "scored-documents")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible"))
    rows, before = [], 0
    parts = sorted(parts.collect())  # one row for each part
    for number, n, _ in parts:
        rows.append((number, before))
        before += n
    drawn = percent * sum(p[2] for p in parts) // 100
    offsets = scored.sparkSession.createDataFrame(rows, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    placed = ordered.withColumn("part", part).join(offsets, "part", "left")
    return placed.withColumn("rank", F.when(rank <= drawn, rank)).drop("part", "before", "place", "eligible")


def sample_like(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 10,
    min_words: int = 20,
    ngrams: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those worded like ``target`` most often.

    Words are lower-case runs of ASCII letters, digits and characters beyond ASCII.
    Returns one row per document: ``doc_id, n_words, n_features`` (runs of 1 to ``ngrams`` words),
    ``weight`` (thousandths of the mean logarithmic gain, 0 without words), ``score`` (with noise) and
    ``rank`` (1 for the highest score; null if not drawn). Equal scores go by id.

    Defined cases: a null text has no words; a null id has noise of its own and comes first among equal
    scores; repeated rows are drawn apart; an empty target gives all words nearly equal gains; an empty
    table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    gains = bucket_gains(
        bucket_counts(texts, F.col("text"), ngrams, buckets),
        bucket_counts(target, F.col(f"`{target_text_col}`"), ngrams, buckets),
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column(1)):
                words, doc, bucket = features(block, ngrams, buckets)
                n = np.bincount(doc, minlength=len(block))
                total = np.bincount(doc, gains[bucket], minlength=len(block)).astype(np.int64)
                ids = batch.column(0)[done : done + len(block)]
                done += len(block)
                columns = [ids, *map(pa.array, (words, n, total // np.maximum(n, 1)))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words)
    return _ranked(scored, percent)
