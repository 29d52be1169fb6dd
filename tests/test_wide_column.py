"""Wide-column jobs against their SQL statements, plus operator checks on built rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkledger.operators import cells as ops

JOBS = [
    "cell_scan_latest",
    "cell_scan_family",
    "cell_scan_versions",
    "cells_decode",
    "cell_key_concat",
    "wide_column_counts",
    "company_snapshot",
    "cell_version_stats",
    "cell_decode_errors",
    "canonical_key_fanout",
    "officer_edge_snapshot",
    "person_company_degree",
    "company_officer_list",
    "dangling_edge_report",
    "repointed_edges",
    "officer_role_summary",
    "cell_scan_columns",
    "pair_project",
    "self_union",
]


CELL_SCHEMA = "row_key string, family string, qualifier string, ts long, value binary"


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_sparse_versioned_cells(spark):
    rows = [
        ("r1", "objects", "object_key", 1, b"k1"),
        ("r1", "objects", "from_key", 1, b"old"),
        ("r1", "objects", "from_key", 2, b"a"),
        ("r2", "objects", "object_key", 1, b"k1"),
        ("r2", "objects", "from_key", 1, b"b"),
        ("r3", "objects", "object_key", 1, b"k2"),
        ("r4", "meta", "object_key", 1, b"x"),
        ("r5", "objects", "object_key", 1, "公司".encode()),
        ("r5", "objects", "from_key", 1, b"a\xffb"),
    ]
    cells = _cells(spark, rows)
    pairs = {r.row_key: (r.key, r.value) for r in ops.pair_project(cells).collect()}
    assert pairs == {
        "r1": ("k1", "a"),
        "r2": ("k1", "b"),
        "r3": ("k2", None),
        "r4": (None, None),
        "r5": ("公司", "a�b"),
    }
    scanned = ops.cell_scan_columns(
        cells, [("objects", "object_key", "key"), ("objects", "from_key", "value")]
    ).collect()
    assert {r.row_key: (r.key, r.value) for r in scanned} == {k: v for k, v in pairs.items() if k != "r4"}
    concat = {r.key: r.value for r in ops.concat_by_key(
        ops.pair_project(cells), "key", "value", ["row_key"], repeat=2).collect()}
    assert concat == {"k1": "abab", "k2": "nullnull", None: "nullnull", "公司": "a�ba�b"}


def test_concat_by_key_equals_self_union(spark):
    rows = [("r3", "k", "c"), ("r1", "k", "a"), ("r2", "k", None), ("r4", None, "z"), ("r5", "j", "")]
    pairs = spark.createDataFrame(rows, "row_key string, key string, value string")
    doubled = ops.concat_by_key(ops.self_union(pairs), "key", "value", ["src", "row_key"])
    repeated = ops.concat_by_key(pairs, "key", "value", ["row_key"], repeat=2)
    assert sorted(map(tuple, doubled.collect()), key=str) == sorted(map(tuple, repeated.collect()), key=str)
    assert dict(map(tuple, repeated.collect()))["k"] == "anullcanullc"


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(alphabet="ab公\u00e9", max_size=4),
            st.sampled_from(["k", "j", None]),
            st.one_of(st.none(), st.text(alphabet="xy", max_size=2)),
        ),
        min_size=1,
        max_size=25,
        unique_by=lambda r: r[0],
    ),
    st.integers(min_value=1, max_value=3),
)
def test_bucketed_concat_equals_single_level(spark, rows, chars):
    pairs = spark.createDataFrame(rows, "row_key string, key string, value string")
    single = ops.concat_by_key(pairs, "key", "value", ["row_key"], repeat=2)
    bucketed = ops.concat_by_key(pairs, "key", "value", ["row_key"], repeat=2, bucket_chars=chars)
    assert dict(map(tuple, bucketed.collect())) == dict(map(tuple, single.collect()))


def test_explode_round_trip(spark):
    rows = [("r1", "f", "a", 1, b"x"), ("r1", "f", "a", 2, b""), ("r2", "g", "b", 5, b"\xff")]
    cells = _cells(spark, rows)
    back = ops.cell_explode(ops.nest_cells(cells))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_versions_rank_newest_first(spark):
    rows = [("r", "f", "q", t, str(t).encode()) for t in (5, 9, 7)]
    got = ops.cell_scan_versions(_cells(spark, rows), 2).collect()
    assert sorted((r.ts, r.version) for r in got) == [(7, 2), (9, 1)]
    assert len(ops.cell_scan_versions(_cells(spark, rows), None).collect()) == 3


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=8), min_size=1, max_size=20))
def test_decode_matches_lenient_utf8(spark, values):
    rows = [("r", "f", str(i), 1, v) for i, v in enumerate(values)]
    got = {r.qualifier: r.value for r in ops.cells_decode(_cells(spark, rows)).collect()}
    assert got == {str(i): v.decode("utf-8", "replace") for i, v in enumerate(values)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=1, max_size=10))
def test_valid_text_round_trips(spark, texts):
    from linkledger.functions.text import decode_utf8, encode_utf8

    rows = [("r", "f", str(i), 1, t.encode("utf-8", "surrogatepass")) for i, t in enumerate(texts)]
    rows = [r for r in rows if _valid(r[4])]
    if not rows:
        return
    df = _cells(spark, rows).select("value", encode_utf8(decode_utf8("value")).alias("back"))
    assert all(bytes(r.value) == bytes(r.back) for r in df.collect())


def _valid(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False
