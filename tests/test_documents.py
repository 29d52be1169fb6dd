"""Document loads: SQL statements where one exists, a sequential Python fold otherwise."""

from __future__ import annotations

import json

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from linkledger.session import new_work_dir
from linkledger.sources.collection import DocumentCollection
from tests import doc_fold


def _inputs(folder, table="person_doc_lines"):
    con = duckdb.connect()
    stored = {
        i: json.loads(d) for i, d in con.execute(f"SELECT id, doc FROM '{folder}/stored_docs.parquet'").fetchall()
    }
    lines = con.execute(f"SELECT line_id, line FROM '{folder}/{table}.parquet'").fetchall()
    return stored, lines


def _as_rows(docs: dict):
    return [(i, json.dumps(d)) for i, d in docs.items()]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, root):
    return f"{root}/{request.param}"


@pytest.fixture(scope="module")
def expected(folder):
    stored, lines = _inputs(folder)
    return {
        "stored": stored,
        "lines": lines,
        "upsert": doc_fold.load(stored, lines, "upsert"),
        "replace": doc_fold.load(stored, lines, "replace"),
    }


# Writes per id, oldest first, with the expected replace and merge results.
MERGE_CASES = [
    (['{"a":1}'], {"a": 1}, {"a": 1}),
    (['{"a":1,"b":2}', '{"b":"3"}'], {"b": "3"}, {"a": 1, "b": "3"}),
    (['{"a":1,"b":2}', '{"a":null}'], {"a": None}, {"a": None, "b": 2}),
    (['{"t":[1,2]}', '{"t":[3]}'], {"t": [3]}, {"t": [3]}),
    (['{"x":{"p":1}}', '{"x":{"q":2}}'], {"x": {"q": 2}}, {"x": {"p": 1, "q": 2}}),
    (['{"x":{"p":1}}', '{"x":{}}'], {"x": {}}, {"x": {"p": 1}}),
    (['{"x":{"p":1}}', '{"x":null}', '{"x":{"q":2}}'], {"x": {"q": 2}}, {"x": {"q": 2}}),
    (['{"x":{"p":{"r":1}}}', '{"x":5}', '{"x":{"p":{"s":2}}}', '{"x":{"p":{"r":3}}}'],
     {"x": {"p": {"r": 3}}}, {"x": {"p": {"s": 2, "r": 3}}}),
]


def _case_lines(spark):
    rows, seq = [], 0
    for n, (writes, _, _) in enumerate(MERGE_CASES):
        for w in writes:
            seq += 1
            body = json.loads(w)
            body["_key"] = f"id{n}"
            rows.append((seq, "f1", json.dumps(body)))
    return spark.createDataFrame(rows, "seq long, src_file string, line string")


def test_resume_point_needs_a_leading_run_applied_last(spark):
    collection = DocumentCollection(spark, new_work_dir(spark, "resume"))
    assert collection.resume_point(["a"]) == (None, 0)
    docs = spark.createDataFrame([("1", "{}")], "id string, doc string")
    empty = collection.publish(docs, [])
    old = collection.publish(docs, ["old", None], empty)
    ab = collection.publish(docs, ["a", "b"], old)
    late = collection.publish(docs, ["c"], old)
    for inputs, want in [
        (["a", "b", "c"], (ab, 2)), (["b", "a"], (late, 0)), (["c", "a"], (late, 1)), (["new"], (late, 0)),
        ([None, "a", "b"], (ab, 3)), (["old", "new"], (empty, 0)), (["a", "b"], (ab, 2)),
    ]:
        assert collection.resume_point(inputs) == want, inputs


_KEYS = st.sampled_from(["a", "b", "a.b", "名"])
_SCALARS = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from(["x", "", "1"]), st.booleans())
_VALUES = st.recursive(
    _SCALARS | st.lists(_SCALARS, max_size=2),
    lambda inner: st.dictionaries(_KEYS, inner, max_size=3),
    max_leaves=6,
)
