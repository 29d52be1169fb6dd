"""The corpus pipeline from end to end, and its stages on tables with awkward columns and ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from linkledger.llm import exact_dedup, ngram_join, quality, substring_dedup
from linkledger.session import new_work_dir

#: Names that the stages might use for columns of their own.
NAMES = ["_text", "_keep", "_first", "_id", "_gone", "_lost", "id", "row", "gone", "own", "key", "keep", "turn", "n", "words"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES)


def _rows():
    # Made-up texts: a passage in several documents, copies, near copies, repeated ids, nulls and junk.
    rng = random.Random(11)

    def words(n):
        return ["".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) for _ in range(n)]

    passage, base = words(70), words(300)
    texts = [(1, words(80) + passage), (2, ["a"] + words(90) + passage + words(90)), (2, ["z"] + words(120)), (3, base), (4, base)]
    texts += [(5, base[:150] + ["other"] + base[151:]), (6, words(3)), (7, words(100)), (7, words(100)), (9, words(3000))]
    rows = [(i, " ".join(w)) for i, w in texts] + [(None, " ".join(words(40))), (10, None), (11, ""), (12, "# | # | " * 40)]
    return [(*row, *(f"{name} {k}" for name in NAMES)) for k, row in enumerate(rows)]


STAGES = {
    "quality": quality.keep_good_texts,
    "exact": exact_dedup.drop_exact_duplicates,
    "similar": ngram_join.drop_similar,
    "passages": substring_dedup.drop_shared_passages,
}


@pytest.mark.parametrize("name", sorted(STAGES))
def test_stages_keep_columns_whatever_their_names(spark, name):
    rows = _rows()
    found = STAGES[name](spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", *NAMES]
    known = {(row[0], *row[2:]): row[1] for row in rows}
    left = {(r[0], *r[2:]): r[1] for r in map(tuple, found.collect())}
    assert left.keys() <= known.keys()
    changed = {key[0] for key, text in left.items() if text != known[key]}
    assert changed == ({2} if name == "passages" else set())
    assert STAGES[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_an_id_keep_their_own_words(spark):
    rows = [row[:2] for row in _rows()]
    found = substring_dedup.drop_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [r.text for r in found.where("doc_id = 2").collect()]
    assert sorted(len(t.split()) for t in texts) == [121, 181] and rows[2][1] in texts


def test_short_words_make_a_passage(spark):
    rng = random.Random(3)
    passage = " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(50))
    docs = spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string")
    assert [(r.doc_id, r.source_id, r.start, r.stop) for r in substring_dedup.shared_passages(docs).collect()] == [(2, 1, 0, 50)]


def test_pipeline_packs_what_every_stage_leaves(spark):
    from tokenizers import Tokenizer

    folder = new_work_dir(spark, "corpus")
    docs = spark.createDataFrame([row[:2] for row in _rows()], "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
    left = left.collect()
    assert {r.doc_id for r in left} == {None, 1, 2, 4, 7, 9} or {r.doc_id for r in left} == {None, 1, 2, 3, 7, 9}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in left)
    assert sorted(p.doc_tokens for p in packed if p.start == 0) == want
    assert sum(len(np.frombuffer(p.ids, "<u4")) for p in packed) == sum(want)
    empty = new_work_dir(spark, "corpus")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
