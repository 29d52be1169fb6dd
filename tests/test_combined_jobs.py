"""Jobs that combine several tables, against results written by hand for small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from linkledger.plans import filings, graphs, wide_column
from linkledger.session import new_work_dir
from linkledger.sources.collection import DocumentCollection

CELLS = "row_key string, family string, qualifier string, ts long, value binary"
FILINGS = (
    "case_id long, case_no string, company_name string, filing_date string, court string, cause string, "
    "claim_amount double, parties string, loaded_at timestamp_ntz"
)


def _officer_cells(spark, edges):
    """Cells of ``(row_key, ts, {qualifier: text})``."""
    rows = [(k, "relationships", q, ts, v.encode()) for k, ts, values in edges for q, v in values.items()]
    return spark.createDataFrame(rows, CELLS)


def _filing(case, name, day, loaded=1):
    return (case, None, name, day, None, None, None, None, dt.datetime(2018, 7, loaded))


def _merge_lines(spark, pairs):
    lines = [json.dumps({"_from": a, "_to": b}) for a, b in pairs] + ["not an edge", "{}"]
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_company_timeline(spark):
    rows = [
        ("r", "meta", "name", 1, b"A"), ("r", "meta", "name", 2, b"A"), ("r", "meta", "scope", 3, b"other"),
        ("r", "meta", "status", 4, b""), ("r", "meta", "name", 6, b"B"), ("r", "objects", "object_key", 6, b"k"),
        ("s", "meta", "scope", 1, b"other"),
    ]
    tables = {"company_cells": spark.createDataFrame(rows, CELLS)}
    assert _rows(wide_column.company_timeline(spark, tables)) == [
        ("r", 1, 4, None, None, "A", None, None),
        ("r", 4, 6, None, None, "A", "", None),
        ("r", 6, None, "k", None, "B", "", None),
    ]


def test_edge_incremental_load(spark):
    cells = _officer_cells(spark, [
        ("same", 1, {"from_key": "p"}), ("same", 9, {"from_key": "p"}),
        ("moved", 1, {"from_key": "p", "to_key": "c"}), ("moved", 9, {"to_key": "d"}),
        ("role first", 1, {"role": "chair"}), ("role first", 9, {"from_key": "p"}),
        ("old", 1, {"object_key": "o"}), ("only role", 9, {"role": "chair"}),
    ])
    target = new_work_dir(spark, "edges")
    changed = wide_column.edge_incremental_load(spark, {"officer_cells": cells}, since=5, target=target)
    assert _rows(changed) == [
        ("moved", "updated", None, "p", "d", None), ("role first", "inserted", None, "p", None, "chair"),
    ]
    whole = wide_column.officer_edge_snapshot(spark, {"officer_cells": cells})
    assert _rows(spark.read.parquet(f"{target}/edges")) == _rows(whole)
    assert spark.read.parquet(f"{target}/loaded").first().since == 9


def test_officer_litigation_exposure(spark):
    edge = lambda k, p, c: (k, 1, {"from_key": p, "to_key": c})
    cells = _officer_cells(spark, [edge("1", "p", "Company/1"), edge("2", "p", "Company/1"), edge("3", "p", "Company/2"),
                                   edge("4", "q", "Company/2"), edge("5", "r", "Company/3")])
    day, old = "2018-07-01", "2018-04-06"
    tables = {
        "officer_cells": cells,
        "enterprise_data": spark.createDataFrame([(1, "A"), (2, "A"), (2, "A"), (3, "C"), (4, None)], "company_id long, name string"),
        "plaintiff_filings": spark.createDataFrame([_filing(1, "A", day), _filing(1, "A", day), _filing(2, None, day)], FILINGS),
        "defendant_filings": spark.createDataFrame([_filing(1, "A", day), _filing(3, "C", old)], FILINGS),
    }
    assert _rows(filings.officer_litigation_exposure(spark, tables)) == [("p", 2, 4, 2), ("q", 1, 2, 1)]


def test_filing_warehouse_load(spark):
    first = [_filing(1, "A", "2018-07-01"), _filing(1, "A", "2018-07-01", 2), _filing(2, None, "soon"), _filing(2, None, "soon", 2)]
    tables = {
        "plaintiff_filings": spark.createDataFrame(first, FILINGS),
        "defendant_filings": spark.createDataFrame([_filing(1, " a ", "2018-06-30 10:00:00")], FILINGS),
    }
    target = new_work_dir(spark, "warehouse")
    got = filings.filing_warehouse_load(spark, tables, target)
    assert _rows(got.select("role", "case_id", "company_name", "filing_day", "p_month")) == [
        ("defendant", 1, " a ", dt.date(2018, 6, 30), "2018-06"), ("plaintiff", 1, "A", dt.date(2018, 7, 1), "2018-07"),
    ]
    assert _rows(spark.read.parquet(f"{target}/quarantine")) == [("plaintiff", 2, "soon")]


def test_merged_officer_graph(spark):
    cells = _officer_cells(spark, [
        ("1", 1, {"from_key": "b", "to_key": "c", "role": "chair"}), ("2", 1, {"from_key": "d", "to_key": "c", "role": "agent"}),
        ("3", 1, {"from_key": "d", "to_key": "c"}), ("4", 1, {"from_key": "x", "to_key": "c"}), ("5", 1, {"from_key": "x"}),
    ])
    tables = {"officer_cells": cells, "merge_edge_lines": _merge_lines(spark, [("d", "b"), ("a", "b"), ("a", "a")])}
    assert _rows(graphs.merged_officer_graph(spark, tables)) == [("a", "c", 3, 2, ["agent", "chair"]), ("x", "c", 1, 1, [])]


def test_person_merge_apply(spark):
    docs = {"1": {"n": 1, "o": {"x": 1}}, "2": {"n": 2, "o": {"y": 2}, "m": 2}, "30": {"m": 3, "z": None}, "4": {"n": 4}}
    links = [("Person/30", "Person/gone"), ("Person/gone", "Person/2"), ("Person/1", "Person/2"), ("Person/4", "Person/4")]
    tables = {
        "stored_docs": spark.createDataFrame([(k, json.dumps(v)) for k, v in docs.items()], "id string, doc string"),
        "merge_edge_lines": _merge_lines(spark, links),
    }
    target = new_work_dir(spark, "merged")
    got = {r.id: (json.loads(r.doc), r.merged) for r in graphs.person_merge_apply(spark, tables, target).collect()}
    assert got == {"1": ({"n": 1, "o": {"x": 1, "y": 2}, "m": 2, "z": None}, 3), "4": ({"n": 4}, 1)}
    assert _rows(spark.read.parquet(f"{target}/retired")) == [("2", "1"), ("30", "1")]
    assert DocumentCollection(spark, f"{target}/documents").read().count() == 2
