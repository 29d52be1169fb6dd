"""Influence, cores, interlocks, namesakes, profiles and officers by day, against plain Python on rows made up for the tests."""

from __future__ import annotations

import itertools
import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkledger.operators.embedding import core_numbers, core_round, interlocks
from linkledger.operators.influence import influence_rank
from linkledger.plans import graphs, profiles, tenures
from linkledger.session import new_work_dir


def _links(seed, hub=True):
    """Random links with a hub, a chain, repeats, both directions and a node linked with itself."""
    rng = random.Random(seed)
    links = [(f"p{rng.randrange(40)}", f"c{rng.randrange(25)}") for _ in range(150)]
    links += [("hub", f"c{k}") for k in range(25)] if hub else []
    links += [(f"t{k}", f"t{k + 1}") for k in range(12)] + links[:9] + [(b, a) for a, b in links[:9]] + [("x", "x"), ("t1", "t1")]
    return links


def _neighbours(links):
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def test_influence_is_within_the_stated_error(spark):
    links = _links(1)
    near = _neighbours(links)
    nodes = sorted(near)
    place = {v: i for i, v in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for v in nodes:
        for u in near[v]:
            step[place[v], place[u]] = 0.85 / len(near[u])
    want = np.linalg.solve(np.eye(len(nodes)) - step, np.full(len(nodes), 0.15 / len(nodes)))
    for tolerance in (0.01, 0.0001):
        found = influence_rank(spark.createDataFrame(links, "a string, b string"), tolerance=tolerance).collect()
        assert {(r.node, r.links) for r in found} == {(v, len(near[v])) for v in nodes}
        assert all(abs(r.score / want[place[r.node]] - 1) <= tolerance for r in found)
    assert influence_rank(spark.createDataFrame([("x", "x")], "a string, b string")).count() == 0


def test_core_numbers_equal_peeling(spark):
    links = _links(2)
    near = {v: set(n) for v, n in _neighbours(links).items()}
    want, k = {}, 0
    while near:
        k = max(k, min(map(len, near.values())))
        for v in [v for v, n in near.items() if len(n) <= k]:
            want[v] = k
            for u in near.pop(v):
                near.get(u, set()).discard(v)
    found = core_numbers(spark.createDataFrame(links, "a string, b string")).collect()
    degree = {v: len(n) for v, n in _neighbours(links).items()}
    assert {r.node: (r.links, r.core) for r in found} == {v: (degree[v], c) for v, c in want.items()}
    assert core_numbers(spark.createDataFrame([], "a string, b string")).count() == 0


def _interlocks(members):
    boards = defaultdict(set)
    for person, company in members:
        boards[company].add(person)
    found = Counter()
    for c, d in itertools.combinations(boards, 2):
        k = len(boards[c] & boards[d])
        found.update({c: k * (k - 1) // 2, d: k * (k - 1) // 2})
    return {(c, len(boards[c]), n) for c, n in found.items() if n}


def test_interlocks_equal_all_pairs(spark):
    members = [(a, b) for a, b in _links(3) if b[0] == "c" and a[0] in "ph"] + [("c1", "c1"), ("c1", "c2"), ("p1", "p1"), ("c2", "c2"), ("c2", "c1")]
    found = interlocks(spark.createDataFrame(members, "person string, company string"))
    assert {tuple(r) for r in found.collect()} == _interlocks(members)
    assert interlocks(spark.createDataFrame([], "person string, company string")).count() == 0


def test_namesakes_are_linked_to_the_smallest(spark):
    names = {"1": "A", "2": "A", "10": "A", "3": "a", "4": "", "5": None, "6": 7, "7": "B", "8": "B"}
    docs = [(i, json.dumps({"name": n})) for i, n in names.items()] + [("9", "{}")]
    edges = [("Person/" + i, c) for i in names for c in ("c", "d") if (i, c) not in (("1", "d"), ("8", "c"))]
    edges += edges[:3] + [("Person/9", "c"), ("Person/unknown", "c")]
    found = graphs.merge_candidates(
        spark.createDataFrame(docs, "id string, doc string"), spark.createDataFrame(edges, "person string, company string")
    )
    assert {tuple(r) for r in found.collect()} == {
        ("Person/10", "Person/1", "A", 1), ("Person/2", "Person/1", "A", 1), ("Person/2", "Person/10", "A", 1),
        ("Person/8", "Person/7", "B", 1),
    }


def _cells(rng, edges, day):
    """Versions of officer cells over thirty days; some edges lack a column, move, or change person or role."""
    cells = {}
    for e in range(edges):
        for qualifier, values in (("from_key", "pqrs"), ("to_key", ["Company/1", "Company/2"]), ("role", [tenures.HEAD_ROLE, "agent"])):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                cells[f"e{e}", "relationships", qualifier, rng.randrange(30 * day)] = rng.choice(values).encode()
    return [(*key, value) for key, value in cells.items()]


def test_officers_by_day_equal_a_scan_for_each_filing(spark):
    day = tenures.DAY_MS
    cells = _cells(random.Random(4), 40, day) + [("e0", "relationships", "to_key", 5 * day, b"Company/1"), ("e0", "meta", "from_key", 0, b"z")]
    filings = [(k, "AB"[k % 2], f"1970-01-{k % 31 + 1:02d}") for k in range(62)]
    filings += filings[:5] + [(90, None, "1970-01-05"), (91, "A", None), (92, "A", "soon"), (93, "none", "1970-01-05")]
    registry = [(1, "A"), (2, "B"), (3, "A")]
    want = set()
    for case, name, text in filings[:62]:
        end = int(text[-2:]) * day
        edges = defaultdict(dict)
        for row, family, qualifier, ts, value in sorted(cells, key=lambda c: c[3]):
            if ts < end and family == "relationships":
                edges[row][qualifier] = (value.decode(), ts)
        for company, known in registry:
            if known == name:
                here = [e for e in edges.values() if "from_key" in e and e.get("to_key", [""])[0] == f"Company/{company}"]
                heads = [(-e["to_key"][1], e["from_key"][0]) for e in here if e.get("role", [""])[0] == tenures.HEAD_ROLE]
                want.add((case, company, len({e["from_key"][0] for e in here}), min(heads)[1] if heads else None))
    listed = spark.createDataFrame(filings, "case_id long, company_name string, filing_date string")
    tables = {
        "plaintiff_filings": listed,
        "defendant_filings": listed.limit(0),
        "enterprise_data": spark.createDataFrame(registry, "company_id long, name string"),
        "officer_cells": spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts long, value binary"),
    }
    found = tenures.filing_officers_asof(spark, tables)
    rows = [tuple(r) for r in found.select("case_id", "company_id", "officers", "representative").collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert {r.role for r in found.collect()} == {"plaintiff"}


SQL_JOBS = {
    "graph_influence_rank": graphs.graph_influence_rank,
    "person_merge_candidates": graphs.person_merge_candidates,
    "company_profile_index": profiles.company_profile_index,
}


def test_core_rounds_send_no_table_to_every_task(spark):
    path = new_work_dir(spark, "few-links")
    spark.createDataFrame([("x", "y"), ("y", "x")], "a string, b string").write.parquet(f"{path}/arcs")
    spark.createDataFrame([("x", 1, 1), ("y", 1, 1)], "node string, links long, core int").write.parquet(f"{path}/state")
    following = core_round(spark.read.parquet(f"{path}/arcs"), spark.read.parquet(f"{path}/state"))
    assert {tuple(r) for r in following.collect()} == {("x", 1, 1, 1), ("y", 1, 1, 1)}
    assert "Broadcast" not in following._jdf.queryExecution().executedPlan().toString()


def test_jobs_over_the_officer_table(spark, root):
    folder = f"{root}/odd"
    edges = [tuple(r) for r in graphs.linked_officer_edges(spark.read.parquet(f"{folder}/officer_cells.parquet")).select("person", "company").collect()]
    assert {tuple(r) for r in graphs.interlocking_boards(spark, folder).collect()} == _interlocks(edges)
    cores = graphs.officer_graph_core(spark, folder)
    assert cores.where("core < 1 OR core > links").count() == 0
    assert cores.agg(F.sum("links")).first()[0] == 2 * len(set(edges))
