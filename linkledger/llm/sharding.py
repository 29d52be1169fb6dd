"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns ``virtual_nodes`` points of a ring. A row belongs to the first
point clockwise from its own hash; once that point's shard is full, the row
goes on clockwise to the next shard with room. The loads are bounded by the
mean, so row counts differ by one at most, while most rows stay where the
ring alone would put them, also after a shard is added.

The ring is cut into ``SLICES`` equal arcs. One count per arc is all that the
overflow depends on; that histogram has the same size for any input, and the
plan made from it says which rows of an arc, by their order inside it, go to
which shard. Rows are numbered inside their arc by a window whose groups are
as even as the hash.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Arcs of the ring: at 10^11 rows an arc holds about six million short rows.
SLICES = 1 << 14


def ring_owners(shards: int, virtual_nodes: int, slices: int = SLICES) -> list[int]:
    """The shard owning each arc: that of the next virtual node clockwise.

    A virtual node's place depends on its shard and number alone, so adding a
    shard leaves the others' places as they were. Of two nodes on one arc the
    lower shard has it.
    """
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for copy in range(virtual_nodes):
            place = int.from_bytes(hashlib.blake2b(f"{shard} {copy}".encode(), digest_size=8).digest()) % slices
            nodes[place] = min(shard, nodes.get(place, shard))
    owner, owners = nodes[min(nodes)], [0] * slices
    for arc in range(slices - 1, -1, -1):
        owner = nodes.get(arc, owner)
        owners[arc] = owner
    return owners


def bounded_flow(counts: dict[int, int], owners: list[int], shards: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go when no shard takes more than its share.

    Yields ``(arc, first, last, shard, slot)``: rows ``first`` to ``last`` of the
    arc (numbered from 1) go to ``shard``, the first of them to place ``slot``.
    Arcs are served in ring order; each fills its own shard, then passes the
    rest on clockwise to the next shards with room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    n = len(owners)
    # For every arc the next arc with another owner; full shards are then skipped in one pass of the ring.
    follow = [0] * n
    for arc in range(2 * n - 1, -1, -1):
        here, after = arc % n, (arc + 1) % n
        follow[here] = after if owners[after] != owners[here] else follow[after]
    for arc in sorted(counts):
        done, left, at = 0, counts[arc], arc
        while left:
            shard = owners[at]
            take = min(left, room[shard] - used[shard])
            if take:
                yield arc, done + 1, done + take, shard, used[shard]
                used[shard] += take
                done += take
                left -= take
            at = follow[at]


def _as_table(spark_rows: DataFrame, flow: list[tuple]) -> DataFrame:
    schema = "array<struct<arc:int,first:long,last:long,shard:int,slot:long>>"
    names = ("arc", "first", "last", "shard", "slot")
    text = json.dumps([dict(zip(names, piece)) for piece in flow])
    one = spark_rows.sparkSession.range(1)
    return one.select(F.inline(F.from_json(F.lit(text), schema)))


def ring_shards(
    docs: DataFrame, key: Column, shards: int, virtual_nodes: int = 200, slices: int = SLICES
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` is the column that places a row on the ring. Shard sizes in rows
    differ by one at most. Defined cases: rows with a null key are placed by
    the rest of their columns; rows with equal keys follow each other on the
    ring in the order of their columns and are split only where a shard is
    full; an empty table gives an empty result; columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    place = F.when(key.isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in names])).otherwise(F.xxhash64(key))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), place.alias("place"))
    rows = rows.withColumn("arc", F.pmod("place", F.lit(slices)).cast("int"))
    counts = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}
    flow = list(bounded_flow(counts, ring_owners(shards, virtual_nodes, slices), shards))
    turn = F.row_number().over(Window.partitionBy("arc").orderBy("place", "row"))
    pieces = F.broadcast(_as_table(docs, flow))
    numbered = rows.withColumn("turn", turn)
    joined = numbered.join(pieces, "arc").where("turn BETWEEN first AND last")
    return joined.select("row.*", "shard", (F.col("slot") + F.col("turn") - F.col("first")).alias("slot"))
