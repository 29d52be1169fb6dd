"""Influence of the nodes of an undirected graph (PageRank with a proven error).

A random walker follows a link from its node with probability ``damping`` and otherwise jumps to any
node; a node's score is the share of time spent there. Scores divided by links, ``y``, solve
``y = jump / links + damping * (mean of the neighbours' y)``. Plain repetition shrinks the error by
``damping`` each round. Mixing in the round before with Chebyshev's weights shrinks it by
``damping / (1 + sqrt(1 - damping^2))``, 0.56 instead of 0.85, for the same joins.

If one more plain step changes no ``y`` by more than ``d``, no ``y`` is further than ``d / (1 - damping)``
from the solution. The rounds stop when that is small beside the least ``y``, so the error
holds for every node, however small its score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.session import materialize, materialize_observed


def both_ways(links: DataFrame) -> DataFrame:
    """Links ``[a, b]`` in both directions, each once; links of a node with itself are dropped."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.select("a", "b").unionByName(turned).where("a <> b").distinct()


def influence_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``[node, links, score]`` of every node with a link; scores sum to 1.

    ``links`` is ``[a, b]``, of which direction, repeats and nodes linked with themselves change nothing. Each score lies
    within ``tolerance`` of the solution, relative to it. A round is one join of the links with their
    nodes and one sum for each node, combined before the shuffle, so a hub is no task's load. The nodes are
    shuffled each round, as sending them to every task would take them through the driver.
    """
    arcs = materialize(both_ways(links), "influence-links")
    degrees = arcs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    start, seen = materialize_observed(degrees, "influence-degrees", {"nodes": F.count(F.lit(1)), "ends": F.sum("links")})
    if not seen["nodes"]:
        return start.withColumn("score", F.lit(0.0))
    jump = (1 - damping) / seen["nodes"]
    even = F.lit(1 / seen["ends"])
    state = start.select("node", "links", even.alias("y"), even.alias("before"))
    weight = 1.0
    while True:
        sent = state.select(F.col("node").alias("a"), "y")
        heard = arcs.join(sent.hint("merge"), "a").groupBy(F.col("b").alias("node")).agg(F.sum("y").alias("heard"))
        step = (jump + damping * F.col("heard")) / F.col("links")
        following = weight * (F.col("step") - F.col("before")) + F.col("before")
        moved = state.join(heard.hint("merge"), "node").withColumn("step", step)
        state, seen = materialize_observed(
            moved.select("node", "links", following.alias("y"), F.col("y").alias("before"), "step"),
            "influence-round",
            {"change": F.max(F.abs(F.col("step") - F.col("before"))), "least": F.min("before")},
        )
        if seen["change"] / (1 - damping) <= seen["least"] * tolerance / (1 + tolerance):
            return state.select("node", "links", (F.col("step") * F.col("links")).alias("score"))
        weight = 1 / (1 - damping**2 / (2 if weight == 1 else 4 / weight))
