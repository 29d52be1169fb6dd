"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut in two places into prefix, middle and suffix, and the middle is moved to the
end behind marks. The two cuts, and which documents are rearranged and how, follow
from the document's id, so every run gives the same result.

Cuts fall between code points or lines, but texts are bytes. Only characters of
several bytes are recorded, with the bytes that they have beyond one; a binary search among them
converts between the two, and stretches of ASCII need nothing but arithmetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")


class CharacterPlaces:
    """Code points and bytes of a UTF-8 text, converted by its characters of several bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        extra = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.extra_before = np.concatenate([[0], np.cumsum(extra)])

    def points(self, places: np.ndarray) -> np.ndarray:
        """How many code points lie before each byte."""
        return places - self.extra_before[np.searchsorted(self.at, places)]

    def places(self, points: np.ndarray) -> np.ndarray:
        """The byte at which each code point begins."""
        return points + self.extra_before[np.searchsorted(self.at - self.extra_before[:-1], points)]


class Lines:
    """Lines of the texts that lie between ``bounds`` of ``data``; each ends after its line break."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.ends = np.flatnonzero(data == 10) + 1
        self.bounds = bounds
        self.first = np.searchsorted(self.ends, bounds[:-1], "right")
        self.closed = np.searchsorted(self.ends, bounds[1:], "right") - self.first
        last = data[np.maximum(bounds[1:] - 1, 0)] if len(data) else np.zeros(len(bounds) - 1)
        self.count = self.closed + ((bounds[1:] > bounds[:-1]) & (last != 10))

    def places(self, after: np.ndarray) -> np.ndarray:
        """The byte that follows the first ``after`` lines of each text."""
        ends = np.append(self.ends, 0)[np.minimum(self.first + after - 1, len(self.ends))]
        return np.where(after == 0, self.bounds[:-1], np.where(after > self.closed, self.bounds[1:], ends))


def cut_texts(texts: list[bytes], draws: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Two cuts in each text between its units, drawn from two rows of numbers.

    Returns the units of each text, then the cuts in bytes, then the code points of prefix and middle.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    characters = CharacterPlaces(data)
    if unit == "line":
        lines = Lines(data, bounds)
        units, place = lines.count, lines.places
    else:
        begin = characters.points(bounds)
        units = np.diff(begin)

        def place(after: np.ndarray) -> np.ndarray:
            return characters.places(begin[:-1] + after)

    drawn = np.sort(draws % (units + 1), axis=0)
    cuts = np.stack([bounds[:-1], place(drawn[0]), place(drawn[1])])
    lengths = np.diff(characters.points(cuts), axis=0)
    return units, *(cuts[1:] - bounds[:-1]), *lengths


def _rearranged(texts: list[bytes], draws: np.ndarray, unit: str, percent: int, suffix_first: int, marks: list[bytes]) -> list:
    """Columns ``n, form, prefix_chars, middle_chars, output`` of a group of texts."""
    prefix, suffix, middle = marks
    n, one, two, before, between = cut_texts(texts, draws[:2], unit)
    rearrange, turned = draws[2] % 100 < percent, draws[3] % 100 < suffix_first
    forms, outputs = [], []
    for text, i, j, yes, turn in zip(texts, one.tolist(), two.tolist(), rearrange.tolist(), turned.tolist()):
        if not text or not yes or any(mark in text for mark in marks):
            forms.append("plain")
            outputs.append(text)
        elif turn:
            forms.append("spm")
            outputs.append(b"".join((suffix, text[j:], prefix, text[:i], middle, text[i:j])))
        else:
            forms.append("psm")
            outputs.append(b"".join((prefix, text[:i], suffix, text[j:], middle, text[i:j])))
    plain = np.array([form == "plain" for form in forms])
    output = pa.array(outputs, pa.binary()).view(pa.string())
    return [pa.array(n), pa.array(forms), pa.array(before, mask=plain), pa.array(between, mask=plain), output]


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "character",
    percent: int = 50,
    suffix_first: int = 50,
    seed: int = 7,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Move a middle part of ``percent`` of the documents to their end.

    ``unit`` is ``character`` or ``line``; cuts fall between units. ``marks`` stand before prefix,
    suffix and middle. Returns one row per document: ``doc_id, n`` (its units), ``form, prefix_chars,
    middle_chars`` (code points, null if plain) and ``output``. Forms: ``psm`` is prefix, suffix,
    middle; ``spm``, taken by ``suffix_first`` percent of the others, begins with the suffix; ``plain`` is
    the text itself. ``original_text`` restores the text.

    Defined cases: null and empty texts are plain and empty; a text that holds a mark is plain; parts may be
    empty; repeated rows give equal results; a null id counts as an empty one for the draws and stays null; an
    empty table gives an empty result; other columns are ignored.
    """
    if unit not in ("character", "line"):
        raise ValueError(f"unit must be character or line, not {unit}")
    encoded = [mark.encode() for mark in marks]
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(name, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"), *draws)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            numbers = np.stack([batch.column(k).to_numpy() for k in range(2, 6)])
            texts: list[bytes] = []
            held = done = 0
            for row, text in enumerate(batch.column(1).cast(pa.large_binary()), 1):
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= 4_000_000 or row == batch.num_rows:
                    columns = _rearranged(texts, numbers[:, done:row], unit, percent, suffix_first, encoded)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[done:row], *columns], names=names)
                    texts, held, done = [], 0, row

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(rearrange, schema)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    one, two, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)
    )
