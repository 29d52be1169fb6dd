"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import gc
import glob
import hashlib
import os
import random
import tempfile
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkledger.llm import (
    exact_dedup,
    html_text,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    pieces,
    quality,
    sharding,
    substring_dedup,
)
from linkledger.llm.license_texts import license_wordings
from linkledger.llm.words import RecentWords, shingle_hashes, word_hashes
from linkledger.session import materialize, new_work_dir

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, row string, shard string, key string"


def _words(rng, n):
    return ["".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) for _ in range(n)]


def _texts():
    """Odd rows: nulls, repeats, ties, near copies, shared passages and lines, a very long text."""
    rng = random.Random(5)
    base, passage = _words(rng, 200), _words(rng, 60)
    texts = [None, "", " ", "one", "one two", "One  TWO", "a line that repeats\nÀ line", "a Line that repeats \nother"]
    texts += [" ".join(base), " ".join(base), " ".join(base[:100] + ["changed"] + base[101:]), " ".join(base[:170])]
    texts += [" ".join(_words(rng, 40) + passage + _words(rng, 30)) for _ in range(4)]
    texts += ["again and again " * 30, "x" * 300 + "日本語😀" * 40, " ".join(_words(rng, 20_000))]
    rows = list(enumerate(texts)) + [(3, "one"), (8, " ".join(base)), (None, "one"), (None, None)]
    return [(*r, "r", "s", "k") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for doc, text, *_ in _texts():
        groups[text or ""].append(doc)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter(
        (i, keep[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in _texts()
    )
    found = exact_dedup.exact_duplicates(docs)
    assert _rows(found, "doc_id", "keep_id", "group_size", "text_sha256") == want
    assert found.where("kept").count() == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_repeated_lines(docs, none):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = defaultdict(set)

    def key(line):
        return line.strip(BLANKS).translate(lower)

    for doc, text, *_ in _texts():
        if doc is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc)
    want = Counter()
    for doc, text, *_ in _texts():
        lines = (text or "").split("\n")
        left = [x for x in lines if doc is None or len(key(x)) < 10 or min(holders[key(x)]) == doc]
        want[doc, len(lines), len(lines) - len(left), "\n".join(left)] += 1
    found = line_dedup.drop_repeated_lines(docs)
    assert _rows(found, "doc_id", "n_lines", "n_dropped", "kept_text") == want
    assert line_dedup.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_components(docs, none, words, percent):
    rows = _texts()
    sets = []
    for _, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    names = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    want = Counter((r[0], len(s), names[p]) for r, s, p in zip(rows, sets, part))
    found = ngram_join.similar_components(docs, words=words, percent=percent)
    assert _rows(found, "doc_id", "n_shingles", "component_id") == want
    if words == 3:
        assert ngram_join.similar_components(none).count() == 0


def test_shared_passages(docs, none):
    found = substring_dedup.drop_shared_passages(docs)
    assert found.columns == docs.columns
    first = {}
    for doc, text in sorted((r.doc_id, r.text or "") for r in found.collect() if r.doc_id is not None):
        words = text.lower().split()
        for i in range(len(words) - 49):
            assert first.setdefault(tuple(words[i : i + 50]), doc) == doc
    untouched = {(i, t) for i, t, *_ in _texts() if i is None or i < 8 or i in (12, 16, 17, 18)}
    assert untouched <= {(r.doc_id, r.text) for r in found.collect()}
    assert substring_dedup.shared_passages(none).count() == 0


def test_a_passage_has_one_source(spark):
    rng = random.Random(8)
    a, b, c, d = (_words(rng, 30) for _ in range(4))
    other = [_words(rng, 40) for _ in range(9)]
    edited = c[:-1] + ["changed"] + d
    texts = [other[0] + a + other[1], other[2] + b + other[3], other[4] + c + other[5], other[6] + d + other[7]]
    texts += [a + b]  # no earlier text holds 50 of these words
    texts += [other[8] + c + d, edited + a]  # the first holders of c and of d hold too little
    texts += [a + b + c]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = substring_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _rows(found, "doc_id", "source_id", "start", "stop") == Counter({(6, 5, 0, 60): 1, (7, 4, 0, 60): 1})


def test_shuffle_files_go_when_their_table_is_written(spark):
    def files():
        return set(glob.glob(os.path.join(tempfile.gettempdir(), "**", "shuffle_*.data"), recursive=True))

    before = files()
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before and counts.count() == 7


@pytest.mark.parametrize(
    "drop, kept", [(ngram_join.drop_similar, "similar-rows"), (substring_dedup.drop_shared_passages, "passage-spans")]
)
def test_only_the_table_that_is_still_read_stays(spark, docs, drop, kept):
    def tables():
        return set(os.listdir(urlparse(new_work_dir(spark, "any")).path.rpartition("/")[0]))

    materialize(spark.range(1), "other")
    before = tables()
    found = drop(docs)
    after = tables()
    assert before <= after and [name.rpartition("-")[0] for name in after - before] == [kept]
    assert 0 < found.count() <= docs.count()


def test_seeds_of_many_texts_are_those_of_each():
    rng = np.random.default_rng(7)
    bounds = np.cumsum([0, 0, 5, 8, 9, 30, 0, 200, 3, 60])
    words = rng.choice(rng.integers(0, 1 << 63, 40, np.uint64), bounds[-1])
    want = []
    for text, (i, j) in enumerate(zip(bounds, bounds[1:])):
        hashes = shingle_hashes(words[i:j], 8).tolist() if j - i >= 8 else []
        lowest = {min(range(k, min(k + 14, len(hashes))), key=hashes.__getitem__) for k in range(max(1, len(hashes) - 13)) if hashes}
        want += [(text, place, hashes[place]) for place in sorted(lowest)]
    assert list(zip(*(x.tolist() for x in substring_dedup.seed_places(words, bounds)))) == want


def test_chains_prefer_matches_in_order():
    here, there = np.array([0, 10, 12, 20]), np.array([100, 110, 5, 120])
    assert substring_dedup.chains(here, there, np.full(4, 8)) == [[0, 1, 3], [2]]


def test_quality_measures_and_order(docs, none):
    def measure(text):
        w = [x for x in (text or "").translate({ord(c): " " for c in BLANKS}).split(" ") if x]
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)

    found = quality.quality_verdicts(docs)
    want = Counter((i, *measure(t)) for i, t, *_ in _texts())
    assert _rows(found, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == want
    assert {r.doc_id for r in quality.keep_good_texts(docs).collect()} >= {8, 9, 10, 11, 12, 18}
    assert quality.keep_good_texts(none).columns == none.columns
    rules = {"never": F.lit(False), "often": F.col("n_words") > 0}
    assert quality.cascade_order(docs.union(docs).union(docs), rules)[0] in rules


def test_ring_shards(docs, none):
    dealt = sharding.ring_shards(docs, F.col("doc_id"), 5).collect()
    sizes = Counter(r.shard for r in dealt)
    assert len(dealt) == len(_texts()) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in dealt} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sharding.ring_shards(none, F.col("doc_id"), 5).count() == 0


def test_ring_moves_few_rows_when_a_shard_is_added():
    counts = Counter(random.Random(1).randrange(sharding.SLICES) for _ in range(50_000))

    def shard_of(shards):
        flow = sharding.bounded_flow(counts, sharding.ring_owners(shards, 200), shards)
        return {(arc, i): shard for arc, first, last, shard, _ in flow for i in range(first, last + 1)}

    before, after = shard_of(24), shard_of(25)
    assert sum(before[row] != after[row] for row in before) < 0.4 * len(before)


def test_best_fit_finds_the_tightest_window():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 500)
    window, offset = packing.best_fit_decreasing(lengths, 100)
    room, want = [], []
    for n in sorted(lengths.tolist(), reverse=True):
        fit = min((r for r in room if r >= n), default=None)
        if fit is None:
            room.append(100 - n)
        else:
            room[room.index(fit)] -= n
    want = sorted(100 - r for r in room)
    assert sorted(np.bincount(window, lengths).astype(int).tolist()) == want
    assert all(offset[i] + lengths[i] <= 100 for i in range(500))


def test_packed_documents_hold_every_token(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path).collect()
    texts = defaultdict(list)
    for piece in sorted(found, key=lambda p: (str(p.doc_id), p.doc_tokens, p.start)):
        texts[piece.doc_id].append(np.frombuffer(piece.ids, "<u4").tolist())
    for doc, text, *_ in _texts():
        if doc not in (None, 3, 8):  # ids that repeat hold several texts
            assert sum(texts[doc], []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    places = sorted((p.sequence_id, p.offset, p.length) for p in found)
    for (seq, at, n), (seq2, at2, _) in zip(places, places[1:]):
        assert at2 == (at + n if seq == seq2 else 0) and at + n <= 2048
    assert packing.pack_documents(none, path).count() == 0


def test_word_ids_are_looked_up_once_whatever_case_and_punctuation():
    cache = packing.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: accents of their own, letters that change with their case, odd white space.
    texts = ["Word word, WORD. (word) don't", "İ- İ, Éa.", "J\u030c j\u030c, \x1cI\u0307;", " \ta\xa0B!\n", ""]
    want = [c.ids for c in cache.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in cache.encode(texts)] == want
    cache.words.clear()
    cache.encode(["Word word, WORD. word."])
    assert cache.words.ids.keys() == {"word", ",", "."}


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_have_the_best_score(model):
    table = pieces.Pieces(model)
    from sentencepiece import SentencePieceProcessor

    known = SentencePieceProcessor(model_file=model)
    rng = random.Random(4)
    score = {known.id_to_piece(i): known.get_score(i) for i in range(259, known.get_piece_size())}
    for size in (1, 5, 30, 63, 64, 200):
        word = "".join(rng.choice("aethinrousl") for _ in range(size))
        text = pieces.SPACE + word
        best = [0.0] + [-1e18] * len(text)
        for i in range(len(text)):
            for j in range(i + 1, min(len(text), i + 16) + 1):
                best[j] = max(best[j], best[i] + score.get(text[i:j], -1e18))
        ids = np.frombuffer(table.encode(word, True), "<i4").tolist() if not table.learn([word]) else []
        assert sum(known.get_score(i) for i in ids) == best[-1]
        assert table.decode(np.array(ids, np.int32), True) == word


def test_encoding_round_trip_over_chunks(spark, docs, none, model, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", 100)
    decoded = pieces.decode_documents(pieces.encode_documents(docs, model), model).collect()
    assert all(zlib.crc32(r.text.encode()) == r.text_crc32 for r in decoded)
    texts = defaultdict(str)
    for r in sorted(decoded, key=lambda r: r.chunk):
        texts[r.doc_id] += r.text
    assert all(texts[i] == (t or "") for i, t, *_ in _texts() if i not in (None, 3, 8))
    assert pieces.encode_documents(none, model).count() == 0


def test_workers_keep_no_words_after_a_task(spark, docs, model):
    pieces.decode_documents(pieces.encode_documents(docs, model), model).collect()
    packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()

    def held(batches):
        tables = [x for x in gc.get_objects() if isinstance(x, RecentWords)]
        yield pa.RecordBatch.from_pydict({"n": [len(x.ids) + len(x.before) for x in tables]}, pa.schema({"n": pa.int64()}))

    found = spark.range(8, numPartitions=8).mapInArrow(held, "n long").collect()
    assert found and not any(r.n for r in found)


def test_frequent_words_stay_in_a_table_of_bounded_size():
    table = RecentWords(most=100_000)
    for turn in range(100):
        table.make_room()
        new = {f"{turn}-{i}" for i in range(50)}
        assert table.unknown(new | {"often"}) == (new if turn else new | {"often"})
        table.add(dict.fromkeys(new if turn else new | {"often"}, b"1234"))
        assert len(table.ids) + len(table.before) < 600
    assert table.unknown({"0-0"}) == {"0-0"}


def test_hashing_words_takes_little_memory():
    texts = pa.array(["some words of a text " * 100] * 4000)
    tracemalloc.start()
    assert sum(len(words) for _, words, _ in word_hashes(texts)) == 2_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000


def test_license_notices(spark, none):
    rows = [
        (1, "some prose here.\nReleased under the MIT License."),
        (2, "Licensed under CC BY-NC 4.0. Then more."),
        (3, "You need a license to drive."),
        (4, None),
        (5, "This work is licensed under the GNU General Public License, version 2."),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _rows(found, "doc_id", "license", "differences") == Counter({(1, "MIT", 0): 1, (2, "CC-BY-NC-4.0", 0): 1, (5, "GPL-2.0", 0): 1})
    assert licenses.license_notices(none).count() == 0


def test_every_license_notice_of_a_list_is_found_and_named(monkeypatch):
    rng = random.Random(9)
    known = [(name, wording) for name, wordings in license_wordings().items() for wording in wordings]
    rng.shuffle(known)
    text, want = "", []
    for name, wording in known:
        changed = wording.split()
        if len(changed) > 30:
            # A common word of a long wording is replaced; words that name the licence stay.
            changed[next(i for i, w in enumerate(changed) if i > 2 and w in ("and", "the", "of", "to"))] = "xx"
        text += " ".join(changed) + rng.choice(["\n", " ", " plain words stand between the two notices "])
        want.append((name, int(len(changed) > 30)))
    finder = licenses.LicenseFinder(license_wordings(), 0.8)
    in_order = [(name, w) for name, wordings in license_wordings().items() for w in wordings]
    assert [n[0] for n in finder.notices("\n".join(w for _, w in in_order))] == [name for name, _ in in_order]
    assert [(n[0], n[3]) for n in finder.notices(text)] == want
    # The order in which licences are compared changes no result.
    ranked = finder.ranked
    short = " ".join(wording for _, wording in known[:60])
    first = [(n[0], n[2:]) for n in finder.notices(short)]
    monkeypatch.setattr(finder, "ranked", lambda block: ranked(block)[::-1])
    assert [(n[0], n[2:]) for n in finder.notices(short)] == first


def test_a_notice_of_an_unknown_version_is_not_another_license():
    finder = licenses.LicenseFinder(license_wordings(), 0.8)
    for text in ("Licensed under the GNU General Public License, version 4.", "This work is licensed under a Creative Commons Attribution 9.0 International License."):
        assert not list(finder.notices(text))


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><meta charset=x><body><article><p>One<p>Two</article>", "One\nTwo"),
    ("<body><svg viewBox='0 0 1 1' /><article><p>One</p><svg><text>no</text></svg><p>Two</article>", "One\nTwo"),
    ("<article><p>One</p><section id='related-work'><h2>Related work</h2><p>Two</p></section></article>", "One\nRelated work\nTwo"),
    ("<article><p class='ad'>Buy</p><p>One<li class=promo>Buy<li>Two<div class=feedback><p>Nice</div></article>", "One\nTwo"),
    ("<body><div class='topbar'>Menu</div><div><p>One</div>", "One"),
])
def test_open_tags_and_marked_blocks(page, text):
    assert html_text.article_text(html_text.tokens_of(page), set()) == text


def test_page_texts(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/x>Menu</a></ul></nav>"
        "<div class='ad'>Buy</div><article><header><h1>Head &amp; line {0}</h1></header><p>Follow us</p><p><b>First\n {0}<br><p>Second {0}"
        "<div class=comments><p>Nice</div></article><footer>&copy; x</footer></body>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(9)]
    rows += [(20, None, None), (21, "no url", "plain &lt;text&gt;"), (22, "http://other.example", page.format("z"))]
    found = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[20] == "" and found[21] == "plain <text>"
    assert found[22] == "Head & line z\nFollow us\nFirst z\nSecond z"
    # On nine pages of one site the fixed text shows as the template's.
    assert found[3] in ("Head & line 3\nFirst 3\nSecond 3", found[22].replace("z", "3"))
    assert len(found) == len(rows)
