"""Document lines arriving as a stream, applied to the keyed collection batch by batch.

Each micro-batch is one load whose input is named after the batch id. The
collection records it with the snapshot, so a micro-batch replayed after a
restart finds its own commit and applies nothing twice, and readers only
ever see complete snapshots.

Lines are numbered across the whole stream. Replacement keeps the document of
the highest line whatever order the files arrive in. A partial upsert depends
on the order, so it stops with an error at a batch that starts below a line
already merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.plans.documents import REPLACE, UPSERT, load_documents
from linkledger.session import new_work_dir
from linkledger.sources.collection import DocumentCollection
from linkledger.sources.lines import line_table_scan
from linkledger.sources.tables import table_from_folder
from linkledger.streaming.sources import table_stream


def document_stream_query(
    lines: DataFrame, target: str, checkpoint: str, mode: str = UPSERT, base: DataFrame | None = None
):
    """Start applying a stream of numbered lines to the collection at ``target``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}"
        load_documents(
            batch.sparkSession, line_table_scan(batch), target, mode, base, input_name=name, in_order=True
        )

    return (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _run(spark: SparkSession, folder: str, mode: str, work_dir: str | None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, f"doc-stream-{mode}")
    base = table_from_folder(spark, folder, "stored_docs").select("id", "doc")
    lines = table_stream(spark, folder, "person_doc_lines")
    document_stream_query(lines, f"{work_dir}/collection", f"{work_dir}/checkpoint", mode, base).awaitTermination()
    docs = DocumentCollection(spark, f"{work_dir}/collection").read()
    return docs if docs is not None else base


def doc_upsert_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the person lines into the collection by partial upsert; the collection afterwards."""
    return _run(spark, folder, UPSERT, work_dir)


def doc_replace_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the person lines into the collection by replacement; the collection afterwards."""
    return _run(spark, folder, REPLACE, work_dir)
