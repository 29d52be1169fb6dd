"""Connected components against a union-find over the same links."""

from __future__ import annotations

import json
import random

import duckdb
import pytest

from linkledger.operators.graph import connected_components
from linkledger.plans import graphs
from tests.compare import assert_same_rows


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in list(parent)}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return [(x, c, sizes[c]) for x, c in comp.items()]


def test_random_graphs(spark):
    rng = random.Random(7)
    links = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(260)]
    links += [("hub", f"n{i}") for i in range(0, 300, 3)] + [("solo", "solo"), ("x", "y"), ("y", "x")]
    links += [(f"c{i}", f"c{i + 1}") for i in range(60)]
    df = spark.createDataFrame(links, "a string, b string")
    got = [tuple(r) for r in connected_components(df).collect()]
    assert_same_rows(got, union_find(links), ["node", "component", "size"])


def _merge_links(folder):
    rows = duckdb.sql(f"SELECT line FROM '{folder}/merge_edge_lines.parquet'").fetchall()
    out = []
    for (line,) in rows:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("_from"), str) and isinstance(obj.get("_to"), str):
            out.append((obj["_from"], obj["_to"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_person_merge_components(spark, root, folder):
    got = [tuple(r) for r in graphs.person_merge_components(spark, f"{root}/{folder}").collect()]
    assert_same_rows(got, union_find(_merge_links(f"{root}/{folder}")), ["node", "component", "size"])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_enterprise_graph_components(spark, root, folder):
    from linkledger.plans.wide_column import linked_officer_edges
    from linkledger.sources.tables import table_from_folder

    edges = linked_officer_edges(table_from_folder(spark, f"{root}/{folder}", "officer_cells")).collect()
    want = union_find([(r.person, r.company) for r in edges])
    got = [tuple(r) for r in graphs.enterprise_graph_components(spark, f"{root}/{folder}").collect()]
    assert_same_rows(got, want, ["node", "component", "size"])
