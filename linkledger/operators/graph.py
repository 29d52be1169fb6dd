"""Connected components of an undirected graph, as iterated DataFrame joins.

The algorithm is large-star / small-star (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014). Edges are kept as
``(a, b)`` pairs with ``a > b`` (nodes compare by code point):

* large-star: every node links its larger neighbours to the smallest node
  of its closed neighbourhood;
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Alternating the two converges in O(log^2 n) rounds to a forest of stars in
which every node points at the smallest node of its component. Each round
is two aggregations and two joins. The per-node minimum is a partial
aggregate, written as a table before it is joined: adaptive execution only
splits a join whose sides come straight from a shuffle, so this keeps a
hub node with millions of neighbours from landing whole in one task. Every
round's edge set is written to the shared folder, so the plan stays one
round long; the loop stops as soon as the edges form one star per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.session import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(a, b)`` with ``a > b``; self links dropped."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "components-lowest")
    larger = both.where(F.col("b") > F.col("a"))
    return _canonical(larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = materialize(edges, "components-large-star")
    low = materialize(edges.groupBy("a").agg(F.min("b").alias("m")), "components-lowest")
    linked = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = low.select("a", F.col("m").alias("b"))
    return _canonical(linked.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every ``a`` has one ``b`` and no ``b`` is itself an ``a``.

    The rounds keep the components of the graph, and ``a > b`` on every edge,
    so such a forest has one star per component centred on its smallest node:
    the fixed point. The test is one aggregate over the edges.
    """
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = roles.groupBy("node").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    return per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph of ``links`` ``[a, b]`` (undirected, repeats and self links allowed).

    Returns ``[node, component, size]`` for every node named in a link:
    ``component`` is the smallest node of its component, ``size`` the number
    of nodes in it.
    """
    nodes = (
        links.select(F.col("a").alias("node"))
        .unionByName(links.select(F.col("b").alias("node")))
        .distinct()
    )
    edges = materialize(_canonical(links), "components-round")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components-round")
    labelled = nodes.join(edges, nodes["node"] == edges["a"], "left").select(
        "node", F.coalesce(F.col("b"), F.col("node")).alias("component")
    )
    labelled = materialize(labelled, "components-labels")
    sizes = materialize(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "components-sizes")
    return labelled.join(sizes, "component").select("node", "component", "size")
