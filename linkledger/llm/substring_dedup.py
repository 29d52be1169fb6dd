"""Passages that documents share, also with small edits, by collinear chaining.

1. Of every window of ``WINDOW`` word k-mers the one with the smallest hash is a
   seed, so any shared stretch of ``WINDOW + SEED - 1`` words has a common seed.
2. A seed found in several documents points from each of them to the first one
   that holds it. A passage that thousands of documents share thus makes one
   match per document and seed, never one per pair.
3. The matches of a document with a source are chained: in order in both texts,
   with a cost for the gaps, by a Fenwick tree over the source positions.
4. The words around each chain are cut from both texts and aligned: matches are
   extended while the words agree, and runs with few words between them are
   one passage if it is long enough.
5. The first holder of each seed may hold too little of a passage that a later one
   holds whole. Where shared seeds lie outside the passages found, pairs of neighbouring
   seeds and all runs of the least length are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.words import mixed, shingle_hashes, word_hashes
from linkledger.session import materialize, materialize_alone, materialize_observed

#: Words in a seed, and seeds' places compared to choose one.
SEED, WINDOW = 8, 14
#: Words that the ends of a passage may lie beyond its outermost seeds.
MARGIN = SEED + WINDOW
#: Cost of each word between two chained matches, in matched words.
GAP_COST = 0.1
#: Words that may differ between two runs of one passage.
EDIT = 5
#: Words between the starts of neighbouring seeds of a passage, at most, with an edit between them.
REACH = SEED + 2 * WINDOW + EDIT
#: Words between the starts of two seeds that are looked up together; chains don't bridge more.
APART = 40


def _lowest(hashes: np.ndarray) -> np.ndarray:
    """Where the first smallest of the ``WINDOW`` hashes from each place on is."""
    best, at, width = hashes, np.arange(len(hashes)), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        left = best[:-step] <= best[step:]
        at = np.where(left, at[:-step], at[step:])
        best = np.where(left, best[:-step], best[step:])
        width += step
    return at


def seed_places(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every seed of some texts the number of its text, its place there and its hash, in order.

    Text ``i`` has the word hashes ``words[bounds[i]:bounds[i + 1]]``.
    """
    counts = np.maximum(np.diff(bounds) - SEED + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return text, text, np.zeros(0, np.uint64)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Texts lie a window apart, so that no window holds hashes of two.
    spread = np.arange(len(text)) + text * WINDOW
    hashes = np.full(spread[-1] + 1 + WINDOW, np.iinfo(np.uint64).max)
    hashes[spread] = shingle_hashes(words, SEED)[bounds[text] + place]
    begins = place <= np.maximum(counts - WINDOW, 0)[text]
    chosen = np.zeros(len(hashes), bool)
    chosen[_lowest(hashes)[spread[begins]]] = True
    seeds = np.flatnonzero(chosen[spread])
    return text[seeds], place[seeds], hashes[spread[seeds]]


def _turns(texts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value how often it came before in its text; ``texts`` are in rising order."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[1:] = (np.diff(values[order]) != 0) | (np.diff(texts[order]) != 0)
    turns = np.empty(len(values), np.int64)
    turns[order] = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    return turns


def _seeds(docs: DataFrame) -> DataFrame:
    """``[seed, id, place, first]``; ``first`` marks a seed's first place in its document.

    A seed that comes again in its document is also given as a seed of its own, known by
    how often it came before, so that repetitive texts match from start to end.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, words, bounds in word_hashes(batch.column(1)):
                text, place, seed = seed_places(words, bounds)
                turn = _turns(text, seed)
                again = np.flatnonzero(turn)
                columns = [
                    np.concatenate([seed, mixed(seed[again] + turn[again].astype(np.uint64))]).view(np.int64),
                    ids[start + np.concatenate([text, text[again]])],
                    np.concatenate([place, place[again]]).astype(np.int32),
                    np.concatenate([turn == 0, np.ones(len(again), bool)]),
                ]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["seed", "id", "place", "first"])

    return docs.mapInArrow(find, "seed long, id long, place int, first boolean")


class BestBefore:
    """Fenwick tree of the best score, and whose it is, among places up to a given one."""

    def __init__(self, size: int) -> None:
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, score: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            if score > self.best[place][0]:
                self.best[place] = (score, owner)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        """Best of the places before ``place``."""
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(here: np.ndarray, there: np.ndarray, length: np.ndarray) -> list[list[int]]:
    """Collinear chains of matched segments, best first; each segment is in one chain.

    Segment ``i`` matches ``length[i]`` words from ``here[i]`` with those from ``there[i]``.
    ``here`` is in rising order. A chain scores its matched words less ``GAP_COST``
    for every word between its segments, in both texts.
    """
    n = len(here)
    if n == 1:
        return [[0]]
    ranks = np.searchsorted(np.unique(there), there).tolist()
    x, y, w = here.tolist(), there.tolist(), length.tolist()
    tree, score, before = BestBefore(n), [0.0] * n, [-1] * n
    at = 0
    for i in range(n):
        while x[at] < x[i]:  # only segments that start earlier in both texts come before
            tree.put(ranks[at], score[at] + GAP_COST * (x[at] + y[at] + 2 * w[at]), at)
            at += 1
        best, owner = tree.up_to(ranks[i])
        gain = best - GAP_COST * (x[i] + y[i])
        score[i] = w[i] + max(0.0, gain)
        before[i] = owner if gain > 0 else -1
    found, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _chain_matches(matches: DataFrame, min_words: int) -> DataFrame:
    """Chains of ``[id, source, place, there]``, rows of a document and source being together and in order."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Rows as an array of four lines, cut only between groups."""
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows], axis=1)
            cut = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0))
            if len(cut):
                yield held[:, : cut[-1] + 1]
                held = held[:, cut[-1] + 1 :]
        if held.shape[1]:
            yield held

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, source, here, there in groups(batches):
            pair = np.diff(doc, prepend=doc[0] - 1).astype(bool) | np.diff(source, prepend=source[0]).astype(bool)
            # Neighbouring matches with the same shift are one segment.
            shifted = np.diff(here - there, prepend=0) != 0
            begins = np.flatnonzero(pair | shifted | (np.diff(here, prepend=0) > MARGIN))
            ends = np.append(begins[1:], len(doc)) - 1
            length = here[ends] + SEED - here[begins]
            heads = np.append(np.flatnonzero(pair[begins]), len(begins))
            out = []
            for i, j in zip(heads.tolist(), heads[1:].tolist()):
                some = begins[i:j]
                for links in chains(here[some], there[some], length[i:j]):
                    seeds = np.concatenate([np.arange(begins[i + k], ends[i + k] + 1) for k in links])
                    if here[seeds[-1]] + SEED - here[seeds[0]] >= min_words - 2 * WINDOW:
                        out.append((int(doc[seeds[0]]), int(source[seeds[0]]), here[seeds], there[seeds]))
            columns = [pa.array([c[k] for c in out], pa.int64()) for k in (0, 1)]
            columns += [pa.array([c[k].astype(np.int32) for c in out], pa.list_(pa.int32())) for k in (2, 3)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "source", "here", "there"])

    kinds = "id long, source long, here array<int>, there array<int>"
    return matches.select("id", "source", "place", "there").mapInArrow(chain, kinds)


def _cut_words(spans: DataFrame) -> DataFrame:
    """``[id, start, stop, text]`` to ``[id, start, stop, words]``: the words from ``start`` to before ``stop``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, []
        for batch in batches:
            found = []
            for doc, start, stop, text in zip(*[c for c in batch.columns]):
                if doc != last:
                    last, words = doc, text.as_py().encode().split()
                found.append(b" ".join(words[start.as_py() : stop.as_py()]))
            columns = [*batch.columns[:3], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "stop", "words"])

    return spans.select("id", "start", "stop", "text").mapInArrow(cut, "id long, start int, stop int, words binary")


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common from their start."""
    n = min(len(a), len(b))
    step = 32
    done = 0
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + step)] != b[done : min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done += step
        step *= 4
    return n


def aligned_runs(a: np.ndarray, b: np.ndarray, here: list[int], there: list[int]) -> list[tuple[int, int, int]]:
    """Passages of ``a`` that ``b`` holds too: ``(start, stop, matched words)``.

    ``here`` and ``there`` are matching places in rising order. Each is extended both
    ways while the words agree; runs at most ``EDIT`` words apart are joined.
    """
    runs: list[tuple[int, int, int]] = []
    end_a = end_b = 0
    for i, j in zip(here, there):
        if i < end_a or j < end_b:
            continue
        back = _agreeing(a[end_a:i][::-1], b[end_b:j][::-1])
        forth = _agreeing(a[i:], b[j:])
        start, stop, skipped = i - back, i + forth, j - back - end_b
        if runs and start - end_a <= EDIT and skipped <= EDIT:
            runs[-1] = (runs[-1][0], stop, runs[-1][2] + stop - start)
        elif stop > start:
            runs.append((start, stop, stop - start))
        end_a, end_b = stop, j + forth
    return runs


def _align(chained: DataFrame) -> DataFrame:
    """``[id, source, here, there, start, start_there, left, right]`` to ``[id, source, start, stop, matched]``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            pairs = zip(_texts(batch.column(6)), _texts(batch.column(7)))
            for row, (left, right) in zip(zip(*batch.columns[:6]), pairs):
                doc, source, here, there, at, at_there = (x.as_py() for x in row)
                for start, stop, same in aligned_runs(
                    left, right, [i - at for i in here], [j - at_there for j in there]
                ):
                    out.append((doc, source, start + at, stop + at, same))
            columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "source", "start", "stop", "matched"]
            )

    order = ["id", "source", "here", "there", "start", "start_there", "left", "right"]
    return chained.select(*order).mapInArrow(align, "id long, source long, start int, stop int, matched int")


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for _, words, bounds in word_hashes(column):
        cuts = bounds.tolist()
        for i, j in zip(cuts, cuts[1:]):
            yield words[i:j]


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    Returns ``[<id_col>, source_id, start, stop, matched]``: words ``start`` to before
    ``stop`` of the document (counted from 0 at ASCII white space) are a passage of
    other documents, each of which holds at least ``min_words`` of them in a row but for
    small edits; ``source_id`` is the one that most of it was found in,
    ``matched`` the words that agree. The document with the smallest id
    holding a passage has no row for it.

    Defined cases: null, empty and short texts have no passages; rows with a null
    id are left out; rows repeating an id count as one document (its smallest
    text); letter case A-Z and white space make no difference; an
    empty table gives an empty result; other columns are ignored.
    """
    return _passages(_one_text_each(docs, id_col, text_col, min_words)[0], min_words).withColumnRenamed("id", id_col)


def _one_text_each(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> tuple[DataFrame, DataFrame | None]:
    """``[id, text]`` of texts that can hold ``min_words`` words, the smallest where rows repeat an id.

    The second table has only those of repeated ids, and is None if there are none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where((F.length("text") >= 2 * min_words - 1) & F.col("id").isNotNull())
    several = texts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    several, seen = materialize_observed(several, "repeated-ids", {"ids": F.count(F.lit(1))})
    if not seen["ids"]:
        return texts, None
    smallest = texts.join(several, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    smallest = materialize(smallest, "texts-of-repeated-ids")
    return texts.join(several, "id", "left_anti").unionByName(smallest), smallest


def _passages(texts: DataFrame, min_words: int) -> DataFrame:
    """``[id, source_id, start, stop, matched]`` of ``texts`` ``[id, text]`` with an id each."""
    seeds = materialize(_seeds(texts), "seeds")
    matches = _matches(seeds)
    runs = materialize(_runs(texts, matches, min_words), "runs")
    wider = materialize(_wider_seeds(_open_words(texts, seeds, matches, runs, min_words), min_words), "wider-seeds")
    edited = _runs(texts, _matches(wider.where("NOT whole")), min_words)
    equal = _equal_runs(_matches(wider.where("whole")), min_words)
    return _united(runs.unionByName(edited).unionByName(equal))


def _matches(seeds: DataFrame) -> DataFrame:
    """``[seed, id, source, place, there]``: places of seeds, with the first document that holds each."""
    owner = F.when(F.col("first"), F.col("id"))
    shared = materialize(
        seeds.groupBy("seed")
        .agg(F.min("id").alias("source"), F.min_by("place", owner).alias("there"), F.max("id").alias("last"))
        .where("source < last")
        .select("seed", "source", "there"),
        "shared-seeds",
    )
    return seeds.join(shared, "seed").where("id > source").select("seed", "id", "source", "place", "there")


def _runs(texts: DataFrame, matches: DataFrame, min_words: int) -> DataFrame:
    """``[id, source, start, stop, matched]``: runs of at least ``min_words`` words that one source holds."""
    ordered = matches.repartition("id").sortWithinPartitions("id", "source", "place", "there")
    chained = materialize(_chain_matches(ordered, min_words), "chains")

    def span(places: str) -> list:
        return [F.greatest(F.get(places, F.lit(0)) - MARGIN, F.lit(0)), F.element_at(places, -1) + SEED + MARGIN]

    (start, stop), (start_there, stop_there) = span("here"), span("there")
    chained = chained.select(
        "*",
        start.alias("start"),
        stop.alias("stop"),
        start_there.alias("start_there"),
        stop_there.alias("stop_there"),
    )
    spans = chained.select("id", "start", "stop").unionByName(
        chained.select(F.col("source").alias("id"), F.col("start_there").alias("start"), F.col("stop_there").alias("stop"))
    )
    words = materialize(_words_of(texts, spans.distinct()), "passages")
    left = words.withColumnRenamed("words", "left")
    right = words.select(
        F.col("id").alias("source"),
        F.col("start").alias("start_there"),
        F.col("stop").alias("stop_there"),
        F.col("words").alias("right"),
    )
    aligned = _align(chained.join(left, ["id", "start", "stop"]).join(right, ["source", "start_there", "stop_there"]))
    return aligned.where(F.col("stop") - F.col("start") >= min_words)


def _words_of(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``[id, start, stop]`` with the ``words`` there; ``texts`` have an id each."""
    return _cut_words(texts.join(spans, "id"))


def _stretches(places: DataFrame) -> DataFrame:
    """``places`` with the number of the ``stretch`` of its document that each is in."""
    order = Window.partitionBy("id").orderBy("place")
    new = F.coalesce(F.col("place") - F.lag("place").over(order) > REACH, F.lit(True)).cast("int")
    return places.withColumn("new", new).withColumn(
        "stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def _open_words(texts: DataFrame, seeds: DataFrame, matches: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """``[id, start, stop, words]``: shared seeds that ``runs`` don't cover, and what lies around them, in all holders."""
    none = F.lit(None)
    events = matches.select("id", "seed", "place", none.cast("int").alias("stop")).unionByName(
        runs.select("id", none.cast("long").alias("seed"), F.col("start").alias("place"), "stop")
    )
    before = Window.partitionBy("id").orderBy("place", F.col("seed").asc_nulls_first())
    reach = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, 0))
    marked = events.withColumn("open", F.coalesce(reach < F.col("place") + SEED, F.lit(True))).where("seed IS NOT NULL")
    # A passage that is still to be found holds an open seed, so only what lies near one is looked up.
    open_place = F.when(F.col("open"), F.col("place"))
    order = Window.partitionBy("id").orderBy("place")
    earlier = F.max(open_place).over(order.rangeBetween(Window.unboundedPreceding, 0))
    # Read backwards, since a frame up to the last row would be gone through again for every row.
    back = Window.partitionBy("id").orderBy(F.col("place").desc())
    later = F.min(open_place).over(back.rangeBetween(Window.unboundedPreceding, 0))
    near = F.least(F.col("place") - earlier, later - F.col("place")) <= min_words + MARGIN
    first, last = F.min("place"), F.max("place")
    long_enough = last + SEED - first >= min_words - 2 * WINDOW
    wanted = (
        _stretches(marked.withColumn("near", near).where("near"))
        .groupBy("id", "stretch")
        .agg(F.collect_set("seed").alias("seeds"), (F.max("open") & long_enough).alias("wanted"))
        .where("wanted")
        .select(F.explode("seeds").alias("seed"))
        .distinct()
    )
    held = _stretches(seeds.join(materialize(wanted, "open-seeds"), "seed", "left_semi").select("id", "place"))
    spans = held.groupBy("id", "stretch").agg(
        F.greatest(first - MARGIN, F.lit(0)).alias("start"), (last + SEED + MARGIN).alias("stop"), long_enough.alias("wanted")
    )
    return _words_of(texts, spans.where("wanted").select("id", "start", "stop"))


def seed_pairs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, places and hashes of the pairs of seeds at most ``APART`` words apart, each given at both of its seeds.

    Where words go on repeating, the same seed comes again and again; only the first and the last are paired.
    """
    text, places, seeds = seed_places(words, bounds)
    same = (seeds[1:] == seeds[:-1]) & (text[1:] == text[:-1])
    edge = np.ones(len(seeds), bool)
    edge[1:-1] = ~(same[:-1] & same[1:])
    text, places, seeds = text[edge], places[edge], seeds[edge]
    texts, at, pairs = [text[:0]], [places[:0]], [seeds[:0]]
    for step in range(1, len(places)):
        near = np.flatnonzero((places[step:] - places[:-step] <= APART) & (text[step:] == text[:-step]))
        if not len(near):
            break
        pair = mixed(seeds[near] + mixed(seeds[near + step]))
        texts += [text[near], text[near]]
        at += [places[near], places[near + step]]
        pairs += [pair, mixed(pair)]
    texts = np.concatenate(texts)
    order = np.argsort(texts, kind="stable")
    return texts[order], np.concatenate(at)[order], np.concatenate(pairs)[order]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, put together from those of runs half as long."""
    if len(words) < size:
        return words[:0]
    hashes, width = words, 1
    while width < size:
        step = min(width, size - width)
        hashes = mixed(hashes[:-step] * np.uint64(2 * width + 1) + mixed(hashes[step:]))
        width += step
    return hashes


def _wider_seeds(stretches: DataFrame, min_words: int) -> DataFrame:
    """Pairs of seeds, and all runs of ``min_words`` words as ``whole``: ``[seed, id, place, first, whole]``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:2])
            for at, words, bounds in word_hashes(batch.column(3)):
                text, place, pairs = seed_pairs(words, bounds)
                counts = np.maximum(np.diff(bounds) - min_words + 1, 0)
                owner = np.repeat(np.arange(len(counts)), counts)
                begin = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                runs = run_hashes(words, min_words)[bounds[owner] + begin]
                texts = np.concatenate([text, owner])
                columns = [
                    np.concatenate([pairs, runs]).view(np.int64),
                    ids[at + texts],
                    (np.concatenate([place, begin]) + starts[at + texts]).astype(np.int32),
                    np.concatenate([_turns(text, pairs) == 0, _turns(owner, runs) == 0]),
                    np.arange(len(texts)) >= len(text),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns)], names=["seed", "id", "place", "first", "whole"]
                )

    return stretches.select("id", "start", "stop", "words").mapInArrow(
        find, "seed long, id long, place int, first boolean, whole boolean"
    )


def _equal_runs(matches: DataFrame, min_words: int) -> DataFrame:
    """Matches of ``min_words`` words each as runs; those that follow one another in both texts are one."""
    shift = F.col("place") - F.col("there")
    turn = F.row_number().over(Window.partitionBy("id", "source", shift).orderBy("place"))
    return (
        matches.groupBy("id", "source", shift.alias("shift"), "place")
        .agg(F.min("there").alias("there"))
        .withColumn("run", F.col("place") - turn)
        .groupBy("id", "source", "shift", "run")
        .agg(F.min("place").alias("start"), (F.max("place") + min_words).alias("stop"))
        .select("id", "source", "start", "stop", (F.col("stop") - F.col("start")).alias("matched"))
    )


def _united(runs: DataFrame) -> DataFrame:
    """Runs of a document that touch or overlap, whatever their sources, as one passage."""
    order = Window.partitionBy("id").orderBy("start", "stop", "source")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("new", F.coalesce(F.col("start") > reach + EDIT, F.lit(True)).cast("int"))
    placed = marked.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        placed.groupBy("id", "passage")
        .agg(
            F.max_by("source", F.struct("matched", "source")).alias("source_id"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.max("matched").alias("matched"),
        )
        .select("id", "source_id", "start", "stop", "matched")
    )


def drop_shared_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """``docs`` without the passages that an earlier document holds too, columns as before.

    A passage goes with the white space before each of its words. Documents left without
    any word are dropped; documents without such passages, and rows with a null
    text or id, stay as they are. Of rows that repeat an id, only those with its smallest
    text are compared and cut. An empty table gives an empty result.
    """

    def passage_spans() -> DataFrame:
        texts, smallest = _one_text_each(docs, id_col, text_col, min_words)
        spans = _passages(texts, min_words).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
        own = F.lit(None).cast("long").alias("own")
        if smallest is not None:
            spans, own = spans.join(smallest.select("id", F.xxhash64("text").alias("own")), "id", "left"), F.col("own")
        return spans.select("id", "gone", own)

    spans = materialize_alone(docs.sparkSession, passage_spans, "passage-spans")
    fields = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*fields).alias("row"))
    joined = rows.join(spans, "id", "left")
    cut = F.col("gone").isNotNull() & (F.col("own").isNull() | (F.col("own") == F.xxhash64(F.col("text").cast("string"))))
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    left = F.filter(words, lambda _, i: ~F.exists("gone", lambda g: (g["start"] <= i) & (i < g["stop"])))
    kept = joined.withColumn("text", F.when(cut, F.array_join(left, "")).otherwise(F.col("text"))).where(~cut | (F.col("text") != ""))
    return kept.select(*[(F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
