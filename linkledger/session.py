"""Session-level helpers: where jobs may write scratch data, and unique names.

Jobs that write (partitioned tables, document snapshots, stream checkpoints)
put their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so intermediate tables written there
survive the loss of any executor. A job never invents a machine-local folder
on a cluster; only a local-mode session without the setting gets a private
temporary folder, and the setting is then recorded on the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

#: Folders written so far for the table that ``materialize_alone`` is making.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job data, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (HDFS, object store) before running write jobs"
            )
        root = tempfile.mkdtemp(prefix="linkledger-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared root, for one run of a job."""
    return f"{shared_root(spark)}/linkledger/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that ends here, instead of when Spark's driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _table_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for an intermediate table."""
    path = new_work_dir(spark, label)
    made = _on_the_way.get()
    if made is not None:
        made.append(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared root and read it back.

    This cuts the plan's lineage in one job (a reliable ``checkpoint`` computes
    its input twice, once to count it and once to save it). The folder is on
    shared storage, so the rows survive the loss of the executors that wrote them.
    """
    path = _table_dir(df.sparkSession, label)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, label: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """``materialize``, also returning aggregate ``metrics`` of the written rows.

    The metrics are computed by the write itself (``DataFrame.observe``), so
    a loop can decide whether to go on without running a second job.
    """
    observation = Observation(f"{label}-{uuid.uuid4().hex[:12]}")
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    path = _table_dir(df.sparkSession, label)
    with _shuffles_removed(df.sparkSession):
        observed.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def materialize_alone(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """``materialize`` what ``make`` returns, then remove the tables that were materialized on the way to it.

    Steps with many intermediate tables thus leave only their result on the shared
    storage. Nothing else may read what ``make`` has materialized.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        df = make()
    finally:
        _on_the_way.reset(outer)
    table = materialize(df, label)
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return table
