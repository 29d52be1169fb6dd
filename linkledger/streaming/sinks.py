"""A keyed result table fed by streaming micro-batches.

Each micro-batch of an update-mode query carries the new values of the keys
it changed. ``KeyedResultTable.write_batch`` (a ``foreachBatch`` function)
writes them to a new attempt folder under the batch id. A batch replayed
after a restart writes another attempt with the same rows (the query is
deterministic), and nothing is deleted. An attempt counts once it is listed in
``_finished``, after its rows are written. ``read`` takes one finished attempt per
batch and resolves the table: for each key, the values of its latest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FINISHED_SCHEMA = "batch long, attempt string"


class KeyedResultTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(f"{self.root}/batch={batch_id:012d}/attempt={attempt}")
        done = batch.sparkSession.createDataFrame([(batch_id, attempt)], FINISHED_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/_finished")

    def read(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(f"{self.schema}, batch long, attempt string").parquet(self.root)
            finished = self.spark.read.schema(FINISHED_SCHEMA).parquet(f"{self.root}/_finished")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        chosen = finished.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        rows = rows.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = F.max_by(F.struct(*values), "batch").alias("v")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
