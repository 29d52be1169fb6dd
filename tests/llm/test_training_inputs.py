"""Packing under limits, sampling by wording and infilling, against plain Python on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkledger.llm import infilling, jobs, packing, resampling, vector_packing

SCHEMA = "doc_id long, text string, output string, part long, score long, sequence_id string"


def _texts():
    """Odd rows: nulls, repeats, ties, marks in the text, characters of every width, a very long text."""
    rng = random.Random(9)
    texts = [None, "", "\n", "\n\n", "a", "one\ntwo", "one\ntwo\n", "é\nüß\n日本\n😀 end\n", "has a <S> mark\nin it", "\r\n tab\t\n"]
    texts += [" ".join(rng.choice(["alpha", "Beta", "gamma9", "été", "日本", "x-y", "it's"]) for _ in range(n)) for n in (19, 20, 21, 60, 60)]
    texts += ["\n".join("line %d é" % i for i in range(500)), "word " * 30_000 + "  \x1c\x85 end", "İstanbul ½² <|endoftext|> ١٢"]
    rows = list(enumerate(texts)) + [(5, "one\ntwo"), (5, "other"), (None, "no id\nat all"), (None, None)]
    return [(*row, "o", 1, 2, "s") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_dense_packing_holds_every_token(docs, none, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = vector_packing.pack_under_limits(docs, ranks).collect()
    want = Counter()
    for doc, text, *_ in _texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want.update((doc, i, a, tuple(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for (seq, at, n), (seq2, at2, _) in zip(places, places[1:]):
        assert at2 == (at + n if seq == seq2 else 0) and at + n <= 2048
    assert vector_packing.pack_under_limits(none, ranks).count() == 0


def test_vector_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(2).integers(1, 101, 2000)
    for documents, attention in ((100, 10_000), (3, 10_000), (100, 5000), (2, 4000)):
        sequence, offset = vector_packing.vector_best_fit(lengths, 100, documents, attention)
        members = defaultdict(list)
        for piece in range(len(lengths)):
            members[sequence[piece]].append((offset[piece], lengths[piece]))
        for pieces in members.values():
            pieces.sort()
            assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
            used = [n for _, n in pieces]
            assert len(used) == 1 or (sum(used) <= 100 and len(used) <= documents and sum(n * n for n in used) <= attention)
        least = max(lengths.sum() / 100, len(lengths) / documents, (lengths.astype(float) ** 2).sum() / attention)
        assert len(members) <= 1.25 * least + 1
        if documents == 100 and attention == 10_000:
            # With room for tokens as the only limit, this is best fit decreasing.
            assert len(members) == 1 + packing.best_fit_decreasing(lengths, 100)[0].max()


def _words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("ngrams", [1, 3])
def test_sampling_matches_plain_python(spark, docs, none, ngrams):
    target = ["alpha beta gamma9", None, "été line 7", ""]

    def buckets(text):
        w = _words(text)
        runs = [" ".join(w[i : i + n]) for n in range(1, ngrams + 1) for i in range(len(w) - n + 1)]
        return [crc32(run.encode()) % 500 for run in runs]

    s, t = Counter(), Counter()
    for _, text, *_ in _texts():
        s.update(buckets(text))
    for text in target:
        t.update(buckets(text))
    S, T = s.total(), t.total()
    rows = []
    for doc, text, *_ in _texts():
        b = buckets(text)
        gains = [math.floor(1000 * math.log((t[x] + 1) * (S + 500) / ((s[x] + 1) * (T + 500)))) for x in b]
        weight = sum(gains) // len(b) if b else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, len(_words(text)), len(b), weight, score))
    eligible = sorted((r for r in rows if r[1] >= 2), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = {r[:5]: i for i, r in enumerate(eligible[: 50 * len(eligible) // 100], 1)}
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.sample_like(docs, wanted, percent=50, min_words=2, ngrams=ngrams, buckets=500).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(rows)
    assert {tuple(r)[:5]: r.rank for r in found if r.rank} == drawn
    assert resampling.sample_like(none, wanted).count() == 0


def test_rank_counts_on_over_parts(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("same words here").alias("text")).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = resampling.sample_like(rows, rows, percent=30, min_words=1).where("rank IS NOT NULL").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.rank for r in sorted(found, key=lambda r: (-r.score, r.doc_id))] == list(range(1, 1501))


@pytest.mark.parametrize("unit", ["line", "character"])
def test_infilling_matches_plain_python(docs, none, unit):
    want = Counter()
    for doc, text, *_ in _texts():
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
        digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        i, j = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = ("".join(part) for part in (units[:i], units[i:j], units[j:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80:
            want[doc, len(units), "plain", None, None, text] += 1
        elif h[3] % 100 < 50:
            want[doc, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"] += 1
        else:
            want[doc, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"] += 1
    found = infilling.fill_in_middle(docs, unit=unit, percent=80)
    assert Counter(map(tuple, found.collect())) == want
    restored = found.select("doc_id", infilling.original_text(F.col("output"), F.col("form")))
    assert Counter(map(tuple, restored.collect())) == Counter((i, t or "") for i, t, *_ in _texts())
    assert infilling.fill_in_middle(none, unit=unit).count() == 0


def test_jobs_return_a_row_for_each_document(spark, root):
    folder = f"{root}/odd"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.documents_like_benchmark(spark, folder).count() == n
    moved = jobs.infilled_documents(spark, folder)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select(F.sha2(F.coalesce("text", F.lit("")), 256))
    assert moved.select("restored_sha256").exceptAll(texts).isEmpty() and moved.count() == n
    assert jobs.densely_packed_documents(spark, folder).where("piece = 0").count() == n
