"""Exact Jaccard join of texts on word shingles, by parity sketches.

A text is the set of its distinct shingles. Each shingle flips one bit of a very
long sketch, so the Hamming distance of two sketches never exceeds the number
of shingles in which the sets differ. For a band of set sizes and a wanted
similarity that number has a bound ``d``. Sketches are cut into more than ``d``
pieces; two linked sets must agree on one of them at least (pigeonhole), and
pieces are joined by a 64-bit fingerprint. What the join proposes is tested on
sketches folded to 2,048 bits and then verified on the texts themselves.

Large groups never meet pair by pair:

* texts with equal sets are one node from the start;
* the nodes that agree on a piece are first compared with a few leaders among
  them, and the links found are joined to components;
* a second comparison is needed only where a piece is shared by several
  components, and leaves out pairs inside the largest of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.words import mixed, shingle_hashes, word_hashes
from linkledger.operators.graph import connected_components
from linkledger.session import materialize, materialize_alone

#: Longs in a folded sketch, and in the short one folded from it again.
FOLDED, SHORT = 32, 8
#: Leaders of a piece at most: one for each remainder of the nodes' numbers.
LEADERS = 16


@lru_cache(maxsize=None)
def _band_starts(above: int) -> tuple[int, ...]:
    """First sizes of the bands up to ``above``, each about 1.4 times the one before."""
    starts = [1]
    while starts[-1] <= above:
        starts.append(max(starts[-1] + 1, starts[-1] * 7 // 5))
    return tuple(starts)


@lru_cache(maxsize=100_000)
def bands_of(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """Bands in which a set of ``size`` can meet partners: ``(band, pieces, spare)``.

    A band is that of the smaller set of a pair. Linked sets agree on ``spare + 1``
    of its pieces at least. Bands in which only equal sets link are left out.
    """
    starts = _band_starts(size)
    smallest = -(-size * percent // 100)
    found = []
    for band in range(len(starts) - 1):
        top = starts[band + 1] - 1
        if top < smallest or starts[band] > size:
            continue
        apart = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        if apart:
            spare = 1 + apart // 5
            found.append((band, apart + 1 + spare, spare))
    return tuple(found)


@lru_cache(maxsize=10_000)
def _edges(pieces: int) -> np.ndarray:
    return np.array([-(-(k << 64) // pieces) for k in range(1, pieces)], np.uint64)


def fingerprints(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Fingerprints of the sketch pieces of a set, given as sorted distinct hashes.

    A piece holds the bits of one range of hashes; its fingerprint is the XOR of its
    bits' own hashes. Pieces with hardly any bits agree by chance, so they are left
    out where the spare pieces allow it.
    """
    if not len(shingles):
        return np.zeros(0, np.uint64)
    parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mixed(shingles))])
    found = []
    for band, pieces, spare in bands_of(len(shingles), percent):
        bounds = np.concatenate([[0], np.searchsorted(shingles, _edges(pieces)), [len(shingles)]])
        prints = parity[bounds[1:]] ^ parity[bounds[:-1]]
        prints = mixed(prints ^ mixed(np.arange(pieces, dtype=np.uint64) + np.uint64(band << 40)))
        weak = np.diff(bounds) < max(1, len(shingles) // (3 * pieces))
        found.append(prints[~weak] if weak.sum() <= spare else prints)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def folded_sketch(shingles: np.ndarray) -> np.ndarray:
    bits = np.bincount((shingles & np.uint64(64 * FOLDED - 1)).astype(np.int64), minlength=64 * FOLDED) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, as sorted hashes."""
    for _, hashes, bounds in word_hashes(texts):
        cuts = bounds.tolist()
        for i, j in zip(cuts, cuts[1:]):
            yield np.unique(shingle_hashes(hashes[i:j], words))


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    both = np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + np.add.reduce(shingles, keepdims=True)
    return int(mixed(both).view(np.int64)[0])


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.zeros(0, np.int64), *[a.view(np.int64) for a in arrays]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def sketched(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """One row per document: ``[id, size, node, prints, sketch]``.

    ``node`` stands for the shingle set and is null for an empty one. Only the first
    document of a node in each task has ``prints`` and ``sketch``.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0)
            sizes, nodes, prints, folded = [], [], [], []
            none = np.zeros(0, np.int64)
            for shingles in _sets(batch.column(1), words):
                node = _node(shingles) if len(shingles) else None
                fresh = node is not None and node not in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                prints.append(fingerprints(shingles, percent) if fresh else none)
                folded.append(folded_sketch(shingles) if fresh else none)
                if len(sizes) == 2000:
                    yield _batch(ids[: len(sizes)], sizes, nodes, prints, folded)
                    ids = ids[len(sizes) :]
                    sizes, nodes, prints, folded = [], [], [], []
            yield _batch(ids, sizes, nodes, prints, folded)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(sketch, "id long, size long, node long, prints array<long>, sketch array<long>")


def _batch(ids: pa.Array, sizes: list, nodes: list, prints: list, folded: list) -> pa.RecordBatch:
    columns = [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _longs(prints), _longs(folded)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "size", "node", "prints", "sketch"])


def _node_texts(docs: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """``[node, text]`` of the nodes in ``wanted [node, id]``; only texts of those ids are read into Python."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_node(s) if len(s) else None for s in _sets(batch.column(0), words)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column(0)], names=["node", "text"])

    # Null ids share a number with one document at most; texts are told apart by their nodes.
    ids = wanted.select(F.coalesce("id", F.lit(0)).alias("_id"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("_id"), F.col(text_col).cast("string").alias("text"))
    labelled = rows.join(ids, "_id", "left_semi").select("text").mapInArrow(label, "node long, text string")
    return labelled.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _may_link(percent: int, sketch: str = "sketch") -> Column:
    """Whether sizes and folded sketches of ``x`` and ``y`` allow a link."""
    low, high = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    bits = F.zip_with(f"x.{sketch}", f"y.{sketch}", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differ = F.aggregate(bits, F.lit(0), lambda n, k: n + k)
    return (100 * low >= percent * high) & ((100 + percent) * differ <= (100 - percent) * (low + high))


def _refolded(sketch: str) -> Column:
    """A sketch folded to ``SHORT`` longs: the parity of bits that fall together."""
    parts = [F.slice(sketch, 1 + at, SHORT) for at in range(0, FOLDED, SHORT)]
    return reduce(lambda p, q: F.zip_with(p, q, lambda i, j: i.bitwiseXOR(j)), parts)


def _linked(pairs: DataFrame, nodes: DataFrame, texts_of: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """The pairs ``[a, b]`` of nodes whose texts are as similar as wanted; ``texts_of`` looks up texts of nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(_sets(batch.column(2), words), _sets(batch.column(3), words)):
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    x, y = nodes.alias("x"), nodes.alias("y")
    likely = materialize(
        pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(_may_link(percent)).select("a", "b"),
        "likely-pairs",
    )
    ends = likely.select(F.col("a").alias("node")).unionByName(likely.select(F.col("b").alias("node")))
    texts = materialize(texts_of(materialize(nodes.select("node", "id").join(ends, "node", "left_semi"), "wanted-nodes")), "texts")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return likely.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _near_leaders(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``[a, b]`` of a node and a leader of one of its pieces that their sketches allow to link."""
    firsts = members.groupBy("print", F.pmod("node", F.lit(LEADERS)).alias("slot")).agg(F.min("node").alias("node"))
    leaders = materialize(members.join(firsts.select("print", "node"), ["print", "node"], "left_semi"), "leaders")
    x, y = members.alias("x"), leaders.alias("y")
    met = x.join(
        y,
        (F.col("x.print") == F.col("y.print")) & (F.col("x.node") != F.col("y.node")) & _may_link(percent, "short"),
    )
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _across(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``[a, b]`` of nodes that share a piece but not a component, and that their sketches allow to link.

    Of each piece's largest component no two nodes are looked at together.
    """
    placed = materialize(
        members.join(components.select("node", "component"), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "placed-nodes",
    )
    sizes = placed.groupBy("print", "component").count()
    mixed_prints = materialize(
        sizes.groupBy("print")
        .agg(F.max_by("component", "count").alias("largest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("print", "largest"),
        "mixed-pieces",
    )
    open_nodes = materialize(placed.join(mixed_prints, "print"), "open-nodes")
    x, y = open_nodes.alias("x"), open_nodes.where("component != largest").alias("y")
    met = x.join(
        y,
        (F.col("x.print") == F.col("y.print"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("x.component") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node")))
        & _may_link(percent, "short"),
    )
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more.

    Texts are lower-cased (A-Z), split at ASCII white space and taken as sets of
    shingles of ``words`` words; a shorter text is one shingle. Returns
    ``[<id_col>, n_shingles, component_id]``, one row per input row;
    ``component_id`` is the smallest id that links lead to. No link is lost.

    Defined cases: a text without words has no shingles and links with nothing;
    rows with a null id take part, but name a component only if it has no other
    id (then null); repeated rows each get their row; an empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    rows = materialize(sketched(docs, id_col, text_col, words, percent), "sketches")
    pieces = rows.select("node", F.explode("prints").alias("print"))
    shared = materialize(
        pieces.groupBy("print")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .where("first < last")
        .select("print"),
        "shared-pieces",
    )
    sharing = materialize(pieces.join(shared, "print").distinct(), "piece-members")
    known = sharing.select("node").distinct()
    nodes = materialize(
        rows.where("size(sketch) > 0").join(known, "node", "left_semi").select("node", "id", "size", "sketch").dropDuplicates(["node"]),
        "candidate-nodes",
    )
    texts_of = partial(_node_texts, docs, id_col, text_col, words)
    members = materialize(sharing.join(nodes.select("node", "size", _refolded("sketch").alias("short")), "node"), "members")
    led = materialize(_near_leaders(members, percent), "leader-pairs")
    links = materialize(_linked(led, nodes, texts_of, words, percent), "leader-links")
    rest = _across(members, connected_components(links), percent).join(led, ["a", "b"], "left_anti")
    more = materialize(_linked(rest, nodes, texts_of, words, percent), "cross-links")
    components = connected_components(links.unionByName(more)).select("node", "component")

    placed = rows.select("id", "size", "node").join(materialize(components, "components"), "node", "left")
    placed = placed.select("id", "size", F.coalesce("component", "node").alias("component"))
    names = materialize(placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("name")), "names")
    return placed.join(names, "component", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("name")).alias("component_id"),
    )


def drop_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document left of every group of linked texts, columns as before.

    The document with the smallest id of a group stays. Texts without words and rows
    with a null id all stay.
    """

    def similar_rows() -> DataFrame:
        found = similar_components(docs, id_col, text_col, words, percent)
        return found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_lost")).distinct()

    lost = materialize_alone(docs.sparkSession, similar_rows, "similar-rows")
    return docs.join(lost, docs[id_col] == lost["_lost"], "left_anti")
