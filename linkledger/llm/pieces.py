"""SentencePiece encoding and decoding by a max-plus parallel scan.

A text is cut into the pieces of a SentencePiece model whose scores have the highest
sum, which is what SentencePiece does for a unigram model. The best sum up to a
place depends on the last ``LONGEST`` places only, so a part of a text is known by a
small matrix: the best score from every state at its start (how many of its characters a
piece from before takes) to every state at its end (how many of the next part its
last piece takes). Such matrices combine associatively, with ``max`` for ``+`` and ``+`` for ``*``.

Documents longer than ``CHUNK`` characters are cut into chunks that different tasks
turn into matrices. Once their states are combined, every chunk is encoded
on its own. No piece spans a space, so each word is solved once and looked up
from then on; words too long for that are scanned in parts in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkledger.llm.words import RecentWords

CHUNK = 1 << 16
#: Characters of a word that is solved whole, and states at an edge (the longest piece has 16 characters).
WHOLE, LONGEST = 64, 16
#: Characters of the words that are solved at once, and rows that are in Python's hands at once.
GROUP, ROWS = 200_000, 500
SPACE = "▁"
NONE = -np.inf


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The states between parts on the best way through all of them, from 0 to 0."""
    scores = [np.where(np.arange(LONGEST) == 0, 0.0, NONE)]
    for matrix in matrices:
        scores.append((scores[-1][:, None] + matrix).max(axis=0))
    states = [0]
    for score, matrix in zip(scores[-2::-1], matrices[::-1]):
        states.append(int((score + matrix[:, states[-1]]).argmax()))
    return states[::-1]


class Pieces:
    """The pieces of a model, and the best way to cut words into them."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.text = [""] * size
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        lowest = min(model.get_score(i) for i in plain)
        #: Score of a character that no piece covers; it becomes its bytes.
        self.unknown = lowest - 10
        by_length: dict[int, list[int]] = {}
        for i in plain:
            self.text[i] = model.id_to_piece(i)
            if SPACE not in self.text[i][1:]:  # runs of spaces are taken one by one
                by_length.setdefault(len(self.text[i]), []).append(i)
        keys = np.concatenate([self._keys(self._codes([self.text[i] for i in some], n))[-1][:, 0] for n, some in by_length.items()])
        kept = np.concatenate(list(by_length.values()))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = kept[order].astype(np.int32)
        self.scores = np.array([model.get_score(int(i)) for i in kept])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True
        self.words = RecentWords()

    @staticmethod
    def _codes(texts: list[str], width: int) -> np.ndarray:
        """Characters of texts as numbers, a text a row, 0 after their ends."""
        joined = "".join(t.ljust(width, "\0") for t in texts)
        return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(texts), width)

    @staticmethod
    def _keys(codes: np.ndarray) -> list[np.ndarray]:
        """For each length up to the longest, hashes of the stretches starting at every place."""
        value = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        found, key = [], np.zeros_like(value)
        for length in range(1, min(LONGEST, codes.shape[1]) + 1):
            tail = codes.shape[1] - length + 1
            key = (key[:, :tail] + value[:, length - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            found.append(key)
        return found

    def _best(self, codes: np.ndarray, starts: int, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best scores up to every place, with the length and the id of the piece that ends there.

        Pieces start in the first ``starts`` places; each row is entered at its place ``entry``.
        An id below 0 is a character that is no piece.
        """
        rows, width = codes.shape
        score = np.full((rows, width + 1), NONE)
        score[np.arange(rows), entry] = 0
        length = np.zeros((rows, width + 1), np.int16)
        last = np.zeros((rows, width + 1), np.int32)
        keys = self._keys(codes)
        for at in range(starts):
            for size in range(1, min(LONGEST, width - at) + 1):
                key = keys[size - 1][:, at]
                hit = np.flatnonzero(self.maybe[key >> np.uint64(42)])
                found = np.minimum(np.searchsorted(self.keys, key[hit]), len(self.keys) - 1)
                true = self.keys[found] == key[hit]
                hit, found = hit[true], found[true]
                if size == 1 and len(hit) < rows:
                    other = np.setdiff1d(np.arange(rows), hit, assume_unique=True)
                    other = other[codes[other, at] > 0]
                    self._offer(score, length, last, other, at, 1, self.unknown, -codes[other, at].astype(np.int32))
                if len(hit):
                    self._offer(score, length, last, hit, at, size, self.scores[found], self.ids[found])
        return score, length, last

    @staticmethod
    def _offer(score, length, last, rows, at, size, gain, ids) -> None:
        offered = score[rows, at] + gain
        better = offered > score[rows, at + size]
        rows = rows[better]
        score[rows, at + size] = offered[better]
        length[rows, at + size] = size
        last[rows, at + size] = ids[better]

    def _solve(self, texts: list[str]) -> list[bytes]:
        """Ids of texts of one length, as little-endian 32-bit integers."""
        width = len(texts[0])
        _, length, last = self._best(self._codes(texts, width), width, np.zeros(len(texts), np.int64))
        at = np.full(len(texts), width)
        row, steps = np.arange(len(texts)), []
        while at.any():
            steps.append(np.where(at > 0, last[row, at], 0))
            at = at - length[row, at]
        ids = np.stack(steps[::-1], axis=1).astype("<i4")
        first = (ids != 0).argmax(axis=1).tolist()  # id 0 is never a piece of a text
        odd = (ids < 0).any(axis=1).tolist()
        return [self._with_bytes(r[i:]) if o else r[i:].tobytes() for r, i, o in zip(ids, first, odd)]

    def _with_bytes(self, ids: np.ndarray) -> bytes:
        spelled = []
        for i in ids.tolist():
            spelled += [i] if i > 0 else [self.byte[b] for b in chr(-i).encode("utf-8", "surrogatepass")]
        return np.array(spelled, "<i4").tobytes()

    def transfer(self, text: str, ahead: str) -> np.ndarray:
        """The matrix of a part of a text that the characters ``ahead`` follow."""
        first, final = text.find(SPACE), text.rfind(SPACE)
        if first > 0 or first == 0 and final > 0:
            # Nothing spans the spaces, so the two ends don't depend on each other.
            begin = self.transfer(text[:first], SPACE)[:, 0] if first else np.where(np.arange(LONGEST) == 0, 0.0, NONE)
            return begin[:, None] + self._matrix(text[final:], ahead)[0][None, :]
        return self._matrix(text, ahead)

    def _matrix(self, text: str, ahead: str) -> np.ndarray:
        result = None
        for matrix in self._matrices(self._parts(text), ahead):
            result = matrix if result is None else combined(result, matrix)
        return result

    @staticmethod
    def _parts(text: str) -> list[str]:
        return [text[i : i + WHOLE] for i in range(0, len(text), WHOLE)]

    def _matrices(self, parts: list[str], ahead: str) -> list[np.ndarray]:
        matrices = []
        for part, after in zip(parts, [*parts[1:], ahead]):
            after = after[: LONGEST - 1].partition(SPACE)[0]
            codes = self._codes([part + after] * LONGEST, len(part) + LONGEST)
            score = self._best(codes, len(part), np.arange(LONGEST))[0]
            matrices.append(score[:, len(part) : len(part) + LONGEST])
        return matrices

    def _long(self, text: str) -> bytes:
        parts = self._parts(text)
        states = best_states(self._matrices(parts, ""))
        ids = []
        for i, part in enumerate(parts):
            after = parts[i + 1][: states[i + 1]] if i + 1 < len(parts) else ""
            piece = (part + after)[states[i] :]
            ids.append(self._solve([piece])[0] if piece else b"")
        return b"".join(ids)

    def learn(self, words: Iterable[str]) -> None:
        self.words.make_room()
        by_length: dict[int, list[str]] = {}
        for word in self.words.unknown(set(words)):
            by_length.setdefault(len(word) + 1, []).append(word)
        for length, some in by_length.items():
            step = max(1, GROUP // length)
            for at in range(0, len(some), step):
                group = some[at : at + step]
                marked = [SPACE + word for word in group]
                solved = self._solve(marked) if length <= WHOLE else list(map(self._long, marked))
                self.words.add(dict(zip(group, solved)))

    def encode(self, text: str, starts_word: bool) -> bytes:
        """Ids of a text; ``starts_word``: a space goes before it."""
        head = b""
        if not starts_word:
            start, space, text = text.partition(" ")
            head = self._long(start) if start else b""
            if not space:
                return head
        words = text.split(" ")
        try:
            return head + b"".join(map(self.words.ids.__getitem__, words))
        except KeyError:
            self.learn(words)
            return head + b"".join(map(self.words.ids.__getitem__, words))

    def decode(self, ids: np.ndarray, starts_text: bool) -> str:
        """The text of ids; ``starts_text``: the space before its first word is left out."""
        if self.byte and np.isin(ids, self.byte_ids).any():
            back = {i: bytes([b]) for b, i in self.byte.items()}
            raw = b"".join(back.get(i) or self.text[i].encode("utf-8", "surrogatepass") for i in ids.tolist())
            text = raw.decode("utf-8", "replace")
        else:
            text = "".join(map(self.text.__getitem__, ids.tolist()))
        text = text.replace(SPACE, " ")
        return text[1:] if starts_text else text

    @property
    def byte_ids(self) -> np.ndarray:
        return np.array(list(self.byte.values()), np.int32)


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    """The worker's pieces of a model file, kept from one task to the next; the words go with the task."""
    return Pieces(path)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at a time, so that no more texts and ids than theirs exist as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``[id, copy, chunk, chunks, text, ahead]``; ``copy`` tells apart rows that repeat an id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    long = F.length(text) > CHUNK
    # All chunks are cut in one pass, and a row carries its own only.
    parts = F.when(long, F.regexp_extract_all(text, F.lit(f"(?s)(.{{1,{CHUNK}}})"), F.lit(1))).otherwise(F.array(text))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.when(long, F.xxhash64(text)).alias("copy"), parts.alias("parts")
    )

    def with_next(part: Column, at: Column) -> Column:
        following = F.coalesce(F.get("parts", at + 1), F.lit(""))
        return F.struct(part.alias("text"), F.substring(following, 1, LONGEST).alias("ahead"))

    cut = rows.select("id", "copy", F.size("parts").alias("chunks"), F.posexplode(F.transform("parts", with_next)).alias("chunk", "part"))
    return cut.select("id", "copy", "chunk", "chunks", "part.text", "part.ahead")


def _edge_states(chunks: DataFrame, name: str) -> DataFrame:
    """``[id, copy, chunk, entry, leave]``: the states at both ends of the chunks of long documents."""

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(SparkFiles.get(name))
        for batch in batches:
            found = []
            for chunk, text, ahead in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                text = (SPACE if chunk == 0 else "") + text.replace(" ", SPACE)
                found.append(pieces.transfer(text, ahead.replace(" ", SPACE)).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.binary())], names=["id", "copy", "chunk", "matrix"]
            )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def solved() -> pa.RecordBatch:
            states = best_states([np.frombuffer(row[3], "<f8").reshape(LONGEST, LONGEST) for row in held])
            rows = [(*row[:3], *edge) for row, edge in zip(held, zip(states, states[1:]))]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["id", "copy", "chunk", "entry", "leave"]
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:2] != held[0][:2]:
                    yield solved()
                    held = []
                held.append(row)
        if held:
            yield solved()

    matrices = (
        chunks.where("chunks > 1")
        .select("id", "copy", "chunk", "text", "ahead")
        .mapInArrow(transfer, "id long, copy long, chunk int, matrix binary")
        .dropDuplicates(["id", "copy", "chunk"])
    )
    ordered = matrices.repartition("id", "copy").sortWithinPartitions("id", "copy", "chunk")
    return ordered.mapInArrow(scan, "id long, copy long, chunk int, entry int, leave int")


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every document: ``[<id_col>, chunk, ids, text_crc32]``, a row for each chunk in turn.

    ``model`` is the path of a SentencePiece model that puts a space before a text; Spark
    sends it to the executors. ``ids`` are little-endian 32-bit integers, ``text_crc32`` is
    the checksum of the text they stand for. The ids of a document are those of its
    chunks joined.

    Defined cases: a null or empty text has one chunk without ids; rows repeating an
    id each get their rows; an empty table gives an empty result; other columns
    are ignored. The character U+2581 can't be told from a space.
    """
    name = Path(model).name
    docs.sparkSession.sparkContext.addFile(model)
    chunks = _chunks(docs, id_col, text_col)
    states = _edge_states(chunks, name)
    same = (
        chunks["id"].eqNullSafe(states["id"]) & (chunks["copy"] == states["copy"]) & (chunks["chunk"] == states["chunk"])
    )
    long = chunks.where("chunks > 1").join(states, same).select(
        chunks["id"], chunks["chunk"], "text", "ahead", "entry", "leave"
    )
    short = chunks.where("chunks = 1").select("id", "chunk", "text", "ahead", F.lit(0).alias("entry"), F.lit(0).alias("leave"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(SparkFiles.get(name))
        for batch in _parts(batches):
            ids, sums = [], []
            rows = list(zip(*(c.to_pylist() for c in batch.columns[1:])))
            pieces.learn(chain.from_iterable(row[1].split(" ") for row in rows))  # words are solved many at a time
            for chunk, text, ahead, entry, leave in rows:
                own = (text + ahead[:leave])[entry:]
                ids.append(pieces.encode(own, chunk == 0) if own else b"")
                sums.append(zlib.crc32(own.encode("utf-8", "surrogatepass")))
            columns = [*batch.columns[:2], pa.array(ids, pa.binary()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "chunk", "ids", "text_crc32"])
        pieces.words.clear()

    both = short.unionByName(long).mapInArrow(encode, "id long, chunk int, ids binary, text_crc32 long")
    return both.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` of each chunk's ids added."""
    name = Path(model).name
    encoded.sparkSession.sparkContext.addFile(model)
    names = encoded.columns
    at, chunk = names.index("ids"), names.index("chunk")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(SparkFiles.get(name))
        for batch in _parts(batches):
            texts = [
                pieces.decode(np.frombuffer(ids, "<i4"), number == 0)
                for ids, number in zip(batch.column(at).to_pylist(), batch.column(chunk).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))
