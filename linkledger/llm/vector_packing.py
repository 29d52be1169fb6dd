"""Packing of tokenised documents into sequences under several limits at once.

A sequence has room for so many tokens, so many documents and so much attention
cost, the sum of the squares of its pieces' lengths. Pieces go from the longest to
the shortest, each into the open sequence that has room under every limit and
would be left with the least: the weighted norm of what remains. A limit weighs as
much as the pieces together use of it, and nothing where it can't bind.

Every task packs the documents of its own partition, ``block_tokens`` at a time,
so nothing is shuffled and memory is bounded. A block leaves only its last few
sequences unfilled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoder(path: str):
    """The tokenizer of a rank file, kept by the worker from one task to the next."""
    import tiktoken

    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(Path(path).stem, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def vector_best_fit(lengths: np.ndarray, size: int, documents: int, attention: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece of a block.

    A piece of ``n`` tokens needs ``n`` of ``size``, one of ``documents`` and
    ``n * n`` of ``attention``. One that no sequence can hold gets a sequence of its own.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    if not len(lengths):
        return sequence, offset
    limits = np.array([size, documents, attention], float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / limits[:, None]
    # Sequences of at most ``size`` tokens keep these limits by themselves.
    weight = np.where([False, documents >= size, attention >= size * size], 0, needs.sum(axis=1))
    weight = (weight / weight.max())[:, None]
    least = needs.min(axis=1)[:, None]
    order = np.argsort(-lengths, kind="stable")
    left = np.empty((3, len(lengths)))
    number = np.empty(len(lengths), np.int64)
    n_open = made = 0
    for piece in order.tolist():
        need = needs[:, piece, None]
        after = left[:, :n_open] - need
        norm = np.where((after > -1e-9).all(axis=0), (weight * after * after).sum(axis=0), np.inf)
        at = int(norm.argmin()) if n_open else 0
        if not n_open or norm[at] == np.inf:
            at, n_open = n_open, n_open + 1
            left[:, at], number[at] = 1, made
            made += 1
        sequence[piece], offset[piece] = number[at], round((1 - left[0, at]) * size)
        left[:, at] -= need[:, 0]
        if (left[:, at, None] < least - 1e-9).any():  # no piece fits any more
            n_open -= 1
            left[:, at], number[at] = left[:, n_open], number[n_open]
    return sequence, offset


def _packed(ids: pa.Array, tokens: list[np.ndarray], limits: tuple[int, int, int], first: int) -> pa.RecordBatch:
    """One block of documents, cut and packed. first: the number of its first sequence."""
    size = limits[0]
    total = np.array([len(t) for t in tokens], np.int64)
    cuts = -(-total // size)
    doc = np.repeat(np.arange(len(tokens)), cuts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    # The first piece takes what whole sequences leave over.
    stop = total[doc] - (cuts[doc] - 1 - piece) * size
    start = np.maximum(stop - size, 0)
    sequence, offset = vector_best_fit(stop - start, *limits)
    cut = [tokens[d][i:j].tobytes() for d, i, j in zip(doc.tolist(), start.tolist(), stop.tolist())]
    columns = [
        ids.take(pa.array(doc)),
        pa.array(piece.astype(np.int32)),
        pa.array(start),
        pa.array(stop - start),
        pa.array(cut, pa.binary()),
        pa.array(sequence + first),
        pa.array(offset),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])


def pack_under_limits(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    end_id: int = 0,
    block_tokens: int = 8_000_000,
) -> DataFrame:
    """Pack every document into as few sequences as the limits allow.

    ``tokenizer`` is the path of a byte-level rank file; Spark sends it to the
    executors. A document is its token ids, then ``end_id``. One longer than ``size``
    is cut into pieces of ``size`` tokens, of which the first may be shorter; others stay
    whole. ``documents`` and ``attention`` limit the pieces in a sequence and the
    sum of their squared lengths; by default only ``size`` binds. Returns one row per piece:
    ``doc_id, piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` in the sequence.

    Defined cases: a null or empty text is the single ``end_id``; null ids stay null;
    repeated rows are packed once each; a piece whose cost alone is above ``attention``
    has a sequence of its own; an empty table gives an empty result; other columns are ignored.
    """
    name = Path(tokenizer).name
    docs.sparkSession.sparkContext.addFile(tokenizer)
    limits = (size, documents or size, attention or size * size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        # Numbers of a task's sequences stay apart from those of other tasks.
        first = TaskContext.get().partitionId() << 36
        ids: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            begun = 0
            for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
                plain = (text.as_py() or b"").decode("utf-8", "replace")
                tokens.append(np.array([*encoder.encode_ordinary(plain), end_id], "<u4"))
                held += len(tokens[-1])
                if held >= block_tokens:
                    packed = _packed(pa.concat_arrays([*ids, batch.column(0)[begun : row + 1]]), tokens, limits, first)
                    yield packed
                    first += packed.num_rows
                    ids, tokens, held, begun = [], [], 0, row + 1
            ids.append(batch.column(0)[begun:])
        if tokens:
            yield _packed(pa.concat_arrays(ids), tokens, limits, first)

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema)
