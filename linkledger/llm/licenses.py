"""Licence notices in texts, found by conditional compression.

A block of text that repeats a licence costs few bytes once the compressor has seen
that licence. Candidate blocks are stretches of licence vocabulary around a telling word.
Each is compressed alone and with every licence's wordings as a raw
Zstandard dictionary; licences are ranked by the bytes this saves. In that order they are
compared word by word, and the one with most agreeing less differing words is reported if the wording agrees
well enough. The best licence comes early, so most others are passed over: the block lacks
too many of their words. The order thus saves time but changes no result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.license_texts import SHARED_WORDS, license_names, license_wordings

#: Words that licence notices have and other texts seldom do.
TELLING = r"(?i)licen[sc]|copyright|public domain|permission|redistribut|\bCC[ 0-]|\b[AL]?GPL|\bMPL"
_WORD = re.compile(r"[^\x20\t-\r]+")
_MARKS = re.compile(r"^[^\w]+|[^\w]+$")
#: Foreign words in a row that end a block.
STRAY = 3
#: Compression level; all sizes that are compared use the same.
LEVEL = 3


def plain_word(word: str) -> str:
    return _MARKS.sub("", word).lower()


class LicenseFinder:
    """Compressors and vocabularies of a set of licence wordings."""

    def __init__(self, wordings: Mapping[str, list[str]], similarity: float) -> None:
        import zstandard

        self.similarity = similarity
        self.wordings = {name: [list(map(plain_word, t.split())) for t in texts] for name, texts in wordings.items()}
        self.counts = {name: [Counter(words) for words in texts] for name, texts in self.wordings.items()}
        self.vocabulary = {word for texts in self.wordings.values() for words in texts for word in words}
        self.reach = int(max(len(words) for texts in self.wordings.values() for words in texts) / similarity)
        self.naming = {
            name: {plain_word(w) for known in license_names().get(name, []) for w in known.split()} - SHARED_WORDS
            for name in self.wordings
        }
        self.foreign = {word for words in self.naming.values() for word in words if re.search("[a-z]", word)}
        self.alone = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.given = {}
        for name, texts in self.wordings.items():
            known = "\n".join(" ".join(words) for words in texts).encode()
            seen = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            seen.precompute_compress(level=LEVEL)
            self.given[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=seen, write_content_size=False)

    def block(self, words: list[str], at: int, floor: int) -> tuple[int, int]:
        """The stretch of licence vocabulary around the word ``at``, from ``floor`` on, no longer than a notice can reach."""
        edges = []
        for step, limit in ((-1, max(floor, at - self.reach) - 1), (1, min(len(words), at + self.reach))):
            edge, i = at, at + step
            while i != limit and abs(i - edge) <= STRAY:
                if words[i] in self.vocabulary:
                    edge = i
                i += step
            edges.append(edge)
        return edges[0], edges[1] + 1

    def ranked(self, block: str) -> list[tuple[float, str]]:
        """Licences by the share of the block's compressed size that they save, best first."""
        raw = block.encode()
        size = len(self.alone.compress(raw))
        return sorted(((1 - len(c.compress(raw)) / size, name) for name, c in self.given.items()), reverse=True)

    def compared(self, name: str, wording: list[str], words: list[str], at: int) -> tuple[int, int, int, int] | None:
        """``(start, stop, differences, agreeing)`` of the wording around the word ``at``, or None if it does not agree well enough.

        Words that name the licence have to agree, and no name of another may stand between them.
        """
        reach = int(len(wording) / self.similarity)
        low = max(0, at - reach)
        near = words[low : at + reach]
        same = [m for m in SequenceMatcher(None, near, wording, False).get_matching_blocks() if m.size]
        # Words at either end that are further from the rest than they are many belong to other text.
        while len(same) > 1 and same[1].a - same[0].a > 2 * same[0].size:
            del same[0]
        while len(same) > 1 and same[-1].a - same[-2].a - same[-2].size > same[-1].size:
            del same[-1]
        if not same:
            return None
        start, stop = same[0].a, same[-1].a + same[-1].size
        longest, matched = max(stop - start, len(wording)), sum(m.size for m in same)
        if not start <= at - low < stop or matched < self.similarity * longest:
            return None
        kept = Counter(w for m in same for w in near[m.a : m.a + m.size])
        if (Counter(wording) - kept).keys() & self.naming[name] or (Counter(near[start:stop]) - kept).keys() & self.foreign:
            return None
        return low + start, low + stop, longest - matched, matched

    def confirmed(self, words: list[str], at: int) -> tuple[str, float, int, int, int] | None:
        """``(licence, saved, start, stop, differences)`` of the notice around the word ``at`` of a block, or None."""
        best, found = (0,), None
        here = Counter(words)
        for saved, name in self.ranked(" ".join(words)):
            for wording, counts in zip(self.wordings[name], self.counts[name]):
                missing = sum(n - here[w] for w, n in counts.items() if n > here[w])
                if missing > (1 - self.similarity) * len(wording) + 1e-9 or 2 * missing - len(wording) > best[0]:
                    continue
                if notice := self.compared(name, wording, words, at):
                    start, stop, differ, agreeing = notice
                    key = (differ - agreeing, name, start, stop)
                    if found is None or key < best:
                        best, found = key, (name, saved, start, stop, differ)
        return found

    def notices(self, text: str) -> Iterator[tuple[str, float, int, int, str]]:
        """``(licence, saved, start, differences, wording)`` of every notice in a text."""
        found = list(_WORD.finditer(text))
        starts = [m.start() for m in found]
        words = [plain_word(m[0]) for m in found]
        end = 0
        for at in sorted({bisect_right(starts, m.start()) - 1 for m in re.finditer(TELLING, text)}):
            if at < end:
                continue
            start, stop = self.block(words, at, end)
            if notice := self.confirmed(words[start:stop], at - start):
                name, saved, first, last, differ = notice
                end = start + last
                yield name, saved, start + first, differ, text[starts[start + first] : found[end - 1].end()]


def license_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    wordings: Mapping[str, list[str]] | None = None,
    similarity: float = 0.8,
) -> DataFrame:
    """Licence notices: ``[<id_col>, license, saved, start, differences, notice]``, one row each.

    ``wordings`` maps a licence to the texts that grant it (by default those of
    ``license_texts``); a notice agrees with one of them in ``similarity`` of the words or more.
    ``saved`` is the share of bytes that the licence saves the compressor, ``start`` the
    notice's first word, ``differences`` the words that differ.

    Defined cases: null, empty and other texts have no rows; repeated rows repeat their
    notices; an empty table gives an empty result; other columns are ignored.
    """
    known = dict(wordings or license_wordings())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(known, similarity)
        for batch in batches:
            rows = [
                (doc, *notice)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for notice in finder.notices(text)
            ]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays(
                columns, names=["id", "license", "saved", "start", "differences", "notice"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.where(F.col("text").rlike(TELLING)).mapInArrow(
        find, "id long, license string, saved double, start int, differences int, notice string"
    )
    return found.withColumnRenamed("id", id_col)
