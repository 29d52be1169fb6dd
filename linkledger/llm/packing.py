"""Packing of tokenised documents into training sequences, best fit decreasing.

Every task packs the documents of its own partition, so nothing is shuffled.
Documents longer than a sequence are first cut into full windows; what is left
of them, and every shorter document, is sorted by falling length and put into
the open window with the least room that still holds it. A segment tree over
the possible rooms finds that window in a few steps.

A task packs ``block_tokens`` tokens at a time, which bounds its memory; a
block leaves only its last few windows unfilled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.words import RecentWords

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Texts that are encoded at once, and pieces whose ids are copied into a batch at once.
TEXTS, ROWS = 200, 1000


class RoomTree:
    """Open windows by room left: a segment tree that finds the tightest fit.

    Leaf ``r`` holds the windows with room ``r``; an inner node counts those below it.
    """

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.open[room].append(window)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(window, room)`` with the least room of at least ``need``."""
        count, node = self.count, need + self.leaves
        if not count[node]:
            # Up until a right neighbour has windows, then down to its smallest room.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not count[node]:
                    node += 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; lengths are 1 to ``size``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, windows = RoomTree(size), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = tree.take(need)
        if found is None:
            found = windows, size
            windows += 1
        window[piece], offset[piece] = found[0], size - found[1]
        if found[1] > need:
            tree.put(found[0], found[1] - need)
    return window, offset


#: ASCII punctuation but the apostrophe, which may join what follows it.
MARKS = punctuation.replace("'", "")


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Token ids of texts, looked up word by word.

    It serves byte-pair tokenizers that split at white space, and between letters
    and other characters, before anything else, and that mark ends of words with
    ``</w>``. A text's ids are then those of its words in turn. Words met lately
    are not encoded again; where case makes no difference, A-Z are lower-cased first.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.lowers = normal(ascii_uppercase) == ascii_lowercase
        # Words of a-z need no preparation if the tokenizer leaves these letters as they are.
        self.plain = self.tokenizer
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(ascii_lowercase)
        if normal(ascii_lowercase) == ascii_lowercase and [part for part, _ in split] == [ascii_lowercase]:
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = WhitespaceSplit()
        self.words = RecentWords()

    def _encode_each(self, words: list[str]) -> None:
        coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.words.add({w: np.array(c.ids, "<u4").tobytes() for w, c in zip(words, coded)})

    def _encode_letters(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Words of letters only, encoded as one text and told apart by their last tokens."""
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            last = np.flatnonzero(self.ends[ids]) + 1
            if len(last) != len(some):  # a letter that the tokenizer takes apart
                self._encode_each(some)
                continue
            raw, bounds = ids.tobytes(), [0, *(4 * last).tolist()]
            self.words.add({w: raw[i:j] for w, i, j in zip(some, bounds, bounds[1:])})

    def learn(self, words: Iterable[str]) -> None:
        self.words.make_room()
        fresh = self.words.unknown(set(words))
        letters = {w for w in fresh if w.isalpha()}
        plain = {w for w in letters if w.isascii() and w.islower()}
        self._encode_letters(list(plain), self.plain)
        self._encode_letters(list(letters - plain), self.tokenizer)
        self._encode_each(list(fresh - letters))

    def _ids(self, words: pa.Array) -> list[bytes]:
        """The ids of each word. One that is letters, then punctuation, has those of these two parts."""
        core = pc.utf8_rtrim(words, characters=MARKS)
        # The lower case of this letter ends in an accent, which belongs to punctuation after it.
        letters = pc.and_not(pc.utf8_is_alpha(core), pc.ends_with(core, "İ"))
        core = pc.if_else(letters, core, words)
        marked = pc.not_equal(core, words)
        tails = [w[len(c) :] for w, c in zip(_strings(words.filter(marked)), _strings(core.filter(marked)))]
        cores = core.dictionary_encode()
        known = _strings(cores.dictionary)
        self.learn({*known, *tails})
        ids = self.words.ids
        found = [ids[w] for w in known]
        found = [found[i] for i in cores.indices.to_numpy().tolist()]
        for i, tail in zip(np.flatnonzero(marked.to_numpy(zero_copy_only=False)).tolist(), tails):
            found[i] += ids[tail]
        return found

    def _lower(self, text: bytes) -> bytes:
        """``text`` with A-Z lower-cased, unless a letter may be one with an accent after it (U+0300 to U+037F)."""
        return text if b"\xcc" in text or b"\xcd" in text else text.lower()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        raw = [text.encode() for text in texts]
        if self.lowers:
            raw = list(map(self._lower, raw))
        split = pc.ascii_split_whitespace(pa.array(raw, pa.large_binary()).cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        found = self._ids(words.dictionary)
        ids = np.frombuffer(b"".join(found), "<u4")
        # The ids of all words in turn, copied from where each word's ids begin.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        code = words.indices.to_numpy()
        length = sizes[code]
        ends = np.concatenate([[0], np.cumsum(length)])
        joined = ids[np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [joined[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """The worker's tokenizer of a file, kept from one task to the next; the words go with the task."""
    return WordCache(path)


def _pieces(docs: list[tuple[int | None, bytes]], size: int, first: int) -> Iterator[pa.RecordBatch]:
    """One packed block, some pieces at a time. docs: ids of documents with their token ids; first: number of its first sequence."""
    tokens = np.array([len(ids) // 4 for _, ids in docs], np.int64)
    cuts = -(-tokens // size)
    doc = np.repeat(np.arange(len(docs)), cuts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * size
    length = np.minimum(size, tokens[doc] - start)
    window, offset = best_fit_decreasing(length, size)
    for at in range(0, len(doc), ROWS):
        some = slice(at, at + ROWS)
        owners = doc[some].tolist()
        ids = [docs[d][1][4 * s : 4 * (s + n)] for d, s, n in zip(owners, start[some].tolist(), length[some].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([docs[d][0] for d in owners], pa.int64()),
                pa.array(start[some]),
                pa.array(length[some]),
                pa.array(ids, pa.binary()),
                pa.array(tokens[doc[some]]),
                pa.array(window[some] + first),
                pa.array(offset[some]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    end_id: int = 1,
    block_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file whose pre-tokenizer splits at
    white space; Spark sends it to the executors. A document is its token ids
    without special ones, then ``end_id``. Returns one row per piece: ``doc_id,
    start`` (ids of the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Defined cases: a null or empty text is the single ``end_id``; a null id stays null;
    repeated rows are packed once each; an empty table gives an empty
    result; other columns of ``docs`` are ignored.
    """
    name = Path(tokenizer).name
    docs.sparkSession.sparkContext.addFile(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(cache: WordCache, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                yield from zip(some.column(0).to_pylist(), cache.encode([t or "" for t in some.column(1).to_pylist()]))
        cache.words.clear()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(SparkFiles.get(name))
        # Numbers of a task's sequences stay apart from those of other tasks.
        first = TaskContext.get().partitionId() << 36
        block: list[tuple[int | None, bytes]] = []
        held = 0
        for doc, ids in encoded(cache, batches):
            block.append((doc, ids + end))
            held += len(ids) // 4 + 1
            if held >= block_tokens:
                for part in _pieces(block, size, first):
                    yield part
                    first += part.num_rows
                block, held = [], 0
        if block:
            yield from _pieces(block, size, first)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECES)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the unsigned CRC-32 of their ids, in place of the ids."""
    names = [c if c != "ids" else "ids_crc32" for c in pieces.columns]
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(*names)
