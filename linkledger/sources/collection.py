"""A keyed document collection stored as plain Parquet snapshots.

Every load writes the whole collection to a new folder ``v<version>-<token>``:
``[id, doc, seq]`` with ``doc`` as JSON text and ``seq`` the line it came from where
loads keep line order, else null. It then adds a row to the table ``_loads``,
which names the folder, all inputs applied to reach it, in order, the folder of
refused lines and the counts of lines. Readers take the folder that the newest
row names, so they never see a half-written one. Nothing is changed afterwards.
One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_SCHEMA = (
    "version long, folder string, inputs array<string>, rejects string, accepted long, rejected long, last_seq long"
)
DOC_SCHEMA = "id string, doc string, seq long"
REJECT_SCHEMA = "src_file string, line string, reason string"


@dataclass(frozen=True)
class LoadOutcome:
    """What became of the lines of one load: where refused ones are, the counts, the highest line applied."""

    rejects: str | None = None
    accepted: int = 0
    rejected: int = 0
    last_seq: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """One published state of the collection."""

    version: int
    folder: str
    outcome: LoadOutcome = LoadOutcome()


class DocumentCollection:
    """Read and add snapshots of one collection folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> DataFrame:
        """One row per published snapshot."""
        try:
            return self.spark.read.schema(LOAD_SCHEMA).parquet(f"{self.root}/_loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Nothing is published yet.
            return self.spark.createDataFrame([], LOAD_SCHEMA)

    def _first(self, loads: DataFrame) -> Snapshot | None:
        row = loads.select("version", "folder", "rejects", "accepted", "rejected", "last_seq").first()
        return row and Snapshot(row.version, row.folder, LoadOutcome(*row[2:]))

    def latest(self) -> Snapshot | None:
        return self._first(self.loads().orderBy(F.desc("version")))

    def inputs(self, snapshot: Snapshot) -> list[str | None]:
        """All inputs applied to reach a snapshot, in order."""
        return self.loads().where(F.col("version") == snapshot.version).first().inputs

    def resume_point(self, inputs: Iterable[str | None]) -> tuple[Snapshot | None, int]:
        """Where a run over ``inputs`` starts: the snapshot, and how many of them it holds already.

        A snapshot fits when the inputs it shares with the run are the run's first
        ones and were applied last. The one that holds most of them is taken, the newest on a tie.
        """
        run = self.spark.createDataFrame(list(enumerate(inputs)), "turn long, input string")
        applied = self.loads().select("*", F.posexplode_outer("inputs").alias("place", "applied"))
        matched = F.col("applied").eqNullSafe(F.col("input")) & F.col("place").isNotNull()
        held = (
            applied.join(run, matched, "left")
            .groupBy("version", "folder", "rejects", "accepted", "rejected", "last_seq")
            .agg(
                F.count("place").alias("n"),
                F.count("turn").alias("k"),
                F.min(F.col("place") - F.col("turn")).alias("least"),
                F.max(F.col("place") - F.col("turn")).alias("most"),
            )
        )
        fits = held.where("k = 0 OR (least = n - k AND most = n - k)").orderBy(F.desc("k"), F.desc("version"))
        row = fits.first()
        return (Snapshot(row.version, row.folder, LoadOutcome(*row[2:6])), row.k) if row else (None, 0)

    def rejects(self) -> DataFrame:
        """Refused lines of all published loads with their reason: ``[src_file, line, reason]``."""
        paths = [r.rejects for r in self.loads().where("rejects IS NOT NULL").select("rejects").collect()]
        if not paths:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(*paths)

    def read(self, snapshot: Snapshot | None = None, with_seq: bool = False) -> DataFrame | None:
        """Documents ``[id, doc]`` of a snapshot (default: the newest); None if there is none yet.

        ``with_seq`` adds the line each document came from.
        """
        snapshot = snapshot or self.latest()
        if snapshot is None:
            return None
        docs = self.spark.read.schema(DOC_SCHEMA).parquet(f"{self.root}/{snapshot.folder}")
        return docs if with_seq else docs.select("id", "doc")

    def publish(
        self,
        docs: DataFrame,
        inputs: Iterable[str | None],
        previous: Snapshot | None = None,
        outcome: LoadOutcome = LoadOutcome(),
    ) -> Snapshot:
        """Write ``docs`` ``[id, doc]``, with or without ``seq``, as the whole collection.

        ``inputs`` are those applied on top of ``previous``.
        """
        latest = self.latest()
        version = 1 if latest is None else latest.version + 1
        snapshot = Snapshot(version, f"v{version:08d}-{uuid.uuid4().hex[:8]}", outcome)
        seq = F.col("seq") if "seq" in docs.columns else F.lit(None)
        rows = docs.select("id", "doc", seq.cast("long").alias("seq"))
        rows.hint("rebalance").write.parquet(f"{self.root}/{snapshot.folder}")
        applied = (self.inputs(previous) if previous else []) + list(inputs)
        row = (version, snapshot.folder, applied, outcome.rejects, outcome.accepted, outcome.rejected, outcome.last_seq)
        self.spark.createDataFrame([row], LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_loads")
        return snapshot
