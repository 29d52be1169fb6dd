"""How deeply nodes are embedded in a graph: core numbers and interlocks.

Both work on tables of links. No step lists the pairs of a node's neighbours, so a hub with
millions of links is shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.operators.influence import both_ways
from linkledger.session import materialize, materialize_observed


def core_numbers(links: DataFrame) -> DataFrame:
    """``[node, links, core]`` of every node with a link; ``links`` is ``[a, b]`` as for ``influence_rank``.

    ``core`` is the greatest ``k`` for which the node belongs to a set of nodes with ``k`` links each inside it.
    Every node starts with its number of links and then takes, round after round, the greatest ``k``
    for which ``k`` of its neighbours hold ``k`` or more. The values only fall, and where they stand still they are
    the core numbers.
    """
    arcs = materialize(both_ways(links), "core-links")
    state = arcs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    state = materialize(state.withColumn("core", F.col("links").cast("int")), "core-round")
    while True:
        fell = {"fell": F.count_if(F.col("fits") < F.col("core"))}
        following, seen = materialize_observed(core_round(arcs, state), "core-round", fell)
        state = following.select("node", "links", F.col("fits").alias("core"))
        if not seen["fell"]:
            return state


def core_round(arcs: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` ``[node, links, core]`` with ``fits``, the value of each node after one more round.

    Neighbours are first counted by value, so a hub sends a few rows. The nodes are shuffled to meet
    their links, as sending them to every task would take them through the driver in every round.
    """
    told = arcs.join(state.select(F.col("node").alias("a"), "core").hint("merge"), "a")
    by_value = told.groupBy("b", "core").agg(F.count(F.lit(1)).alias("n"))
    at_least = by_value.withColumn("n", F.sum("n").over(Window.partitionBy("b").orderBy(F.desc("core"))))
    fits = at_least.groupBy(F.col("b").alias("node")).agg(F.max(F.least("core", "n")).cast("int").alias("fits"))
    return state.join(fits.hint("merge"), "node").withColumn("fits", F.least("core", "fits"))


def interlocks(members: DataFrame) -> DataFrame:
    """``[company, officers, interlocks]`` of every company that is part of an interlock.

    ``members`` is ``[person, company]``, repeats allowed. An interlock is two persons who both serve the same two companies.
    Nodes rank by their links. Paths of three nodes are followed only from an end that ranks
    above the other two, which finds each interlock once, from its highest node, and keeps
    the paths through a hub few: their number is at most that of the links times the lesser of the two ends' links.
    """
    person = F.struct(F.lit(0).alias("side"), F.col("person").alias("name"))
    company = F.struct(F.lit(1).alias("side"), F.col("company").alias("name"))
    ends = materialize(both_ways(members.select(person.alias("a"), company.alias("b"))), "interlock-links")
    degrees = materialize(ends.groupBy("a").agg(F.count(F.lit(1)).alias("n")), "interlock-degrees")
    # Nodes are known by their rank: links first, then side and name.
    ranked = ends.join(degrees, "a").select(F.struct("n", "a").alias("a"), "b")
    ranked = ranked.join(degrees.select(F.col("a").alias("b"), F.col("n").alias("m")), "b")
    ranked = materialize(ranked.select("a", F.struct(F.col("m").alias("n"), F.col("b").alias("a")).alias("b")), "interlock-ranks")
    upper = ranked.where("b > a").select(F.col("a").alias("middle"), F.col("b").alias("top"))
    paths = upper.join(ranked.select(F.col("a").alias("middle"), F.col("b").alias("end")), "middle").where("end < top")
    paths = materialize(paths, "interlock-paths")
    shared = materialize(paths.groupBy("top", "end").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "interlock-shared")
    pairs = F.expr("n * (n - 1) div 2")
    found = (
        shared.select(F.explode(F.array("top", "end")).alias("node"), pairs.alias("interlocks"))
        .unionByName(
            paths.join(shared, ["top", "end"]).select(F.col("middle").alias("node"), (F.col("n") - 1).alias("interlocks"))
        )
        .where("node.a.side = 1")
    )
    return found.groupBy(F.col("node.a.name").alias("company"), F.col("node.n").alias("officers")).agg(
        F.sum("interlocks").alias("interlocks")
    )
