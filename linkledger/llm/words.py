"""Hashes of the words of many texts at once, with numpy over Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), with A-Z lower-cased. Words and runs of words are known by 64-bit
hashes.

``RecentWords`` is the table in which tokenizers look up words that they have met before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20)
#: For each byte a random odd number; 0 marks white space. A-Z have the numbers of a-z.
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that near numbers end up far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array, most_bytes: int = 250_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of ``texts``, a quarter of a megabyte of text at a time.

    Yields ``(first, words, bounds)``: text ``first + i`` has the words
    ``words[bounds[i]:bounds[i + 1]]``. A null text has none.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        ends = offsets[first : last + 1] - offsets[first]
        value = _BYTE[data[offsets[first] : offsets[last]]]
        inside = value != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = ends[:-1][ends[:-1] < len(value)]
        begins[cut] = inside[cut]
        at = np.flatnonzero(begins)
        if len(at):
            # White space counts as zero, so what follows a word doesn't change its sum.
            sizes = np.diff(at, append=len(value))
            place = np.arange(at[0], len(value)) - np.repeat(at, sizes)
            value = value[at[0] :] * _powers(int(sizes.max()))[place]
            words = mixed(np.add.reduceat(value, at - at[0]))
        else:
            words = np.zeros(0, np.uint64)
        yield first, words, np.searchsorted(at, ends)
        first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; with fewer words, the whole sequence as one."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mixed(out + words[k : len(words) - size + 1 + k]) * _BASE
    return mixed(out + np.uint64(size))


class RecentWords:
    """Token ids of the words met lately, in about ``most`` bytes.

    When ``ids`` has grown to half of that, it becomes ``before`` and a new one is begun. A word
    that comes again moves on to the new one, so that frequent words stay and rare ones go.
    A task clears its table at its end, since the worker stays and may go on to other work.
    """

    #: Bytes that a word takes besides its text and ids.
    ENTRY = 200

    def __init__(self, most: int = 150_000_000) -> None:
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.held = 0
        self.ids: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def make_room(self) -> None:
        if self.held > self.most // 2:
            self.before, self.ids, self.held = self.ids, {}, 0

    def unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` that have no ids yet; the others are in ``ids`` from now on."""
        missing = words.difference(self.ids)
        again = {w: self.before[w] for w in missing if w in self.before}
        self.add(again)
        return missing.difference(again)

    def add(self, found: dict[str, bytes]) -> None:
        self.ids.update(found)
        self.held += sum(map(len, found)) + sum(map(len, found.values())) + self.ENTRY * len(found)
