"""Streaming jobs: equal to their batch counterparts whatever the batch boundaries."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkledger.plans import filings
from linkledger.session import new_work_dir
from linkledger.streaming import documents as doc_stream
from linkledger.streaming import edges as edge_stream
from linkledger.streaming import filings as filing_stream
from tests import doc_fold
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filing_stream_equals_report(spark, root, folder):
    path = f"{root}/{folder}"
    got = [tuple(r) for r in filing_stream.filing_activity_stream(spark, path).collect()]
    want = [tuple(r) for r in filings.entity_daily_activity(spark, path).collect()]
    assert_same_rows(got, want, ["name", "stat_date", "cnt"])


def _split_into_files(spark, df, order_col, n, path):
    """Write ``df`` as ``n`` files in ``order_col`` order, one folder per file, oldest first."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(order_col)))
    for i in range(1, n + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{path}/part{i:03d}")


def test_filing_stream_in_batches_with_restart(spark, root):
    src = f"{root}/sf0.01"
    work = new_work_dir(spark, "fs-batches")
    streams = []
    for table in ("plaintiff_filings", "defendant_filings"):
        df = spark.read.parquet(f"{src}/{table}.parquet")
        _split_into_files(spark, df, "loaded_at", 4, f"{work}/in/{table}")
        streams.append((df.schema, f"{work}/in/{table}"))

    def run():
        inputs = [
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(p)
            for schema, p in streams
        ]
        query, table = filing_stream.daily_activity_query(inputs, f"{work}/out")
        query.awaitTermination()
        return table

    run()
    table = run()
    got = [tuple(r) for r in table.read().collect()]
    want = [tuple(r) for r in filings.entity_daily_activity(spark, src).collect()]
    assert_same_rows(got, want, ["name", "stat_date", "cnt"])


def test_late_edges_are_dropped(spark):
    work = new_work_dir(spark, "late")
    # Made-up merge edges in three batches; the last holds one edge two days late.
    batches = [
        [(1, '{"_from":"a","_to":"b","ctime":"2018-04-05 10:15:00"}'),
         (2, '{"_from":"a","_to":"c","ctime":"2018-04-08 10:20:00"}')],
        [(3, '{"_from":"a","_to":"g","ctime":"2018-04-08 10:40:00"}')],
        [(4, '{"_from":"a","_to":"d","ctime":"2018-04-06 01:00:00"}'),
         (5, '{"_from":"a","_to":"e","ctime":"2018-04-07 12:00:00"}'),
         (6, "not json")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "line_id long, line string").coalesce(1).write.parquet(f"{work}/in/p{i}")
    lines = spark.readStream.schema("line_id long, line string").option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{work}/in")
    query, table = edge_stream.hourly_edge_counts(lines, f"{work}/out")
    query.awaitTermination()
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("2018-04-05 10:00:00", 1), ("2018-04-07 12:00:00", 1), ("2018-04-08 10:00:00", 2)]


def test_document_stream_in_batches_with_restart(spark):
    work = new_work_dir(spark, "docs-batches")
    rows, seq = [], 0
    for i in range(30):
        seq += 1
        body = {"_key": f"k{i % 4}", "x": {"n": i}} if i % 3 else {"_key": f"k{i % 4}", "x": i}
        rows.append((seq, "f", json.dumps(body)))
    rows.append((seq + 1, "f", "[1]"))
    df = spark.createDataFrame(rows, "line_id long, src_file string, line string")
    _split_into_files(spark, df, "line_id", 5, f"{work}/in")

    def run():
        lines = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 2) \
            .option("recursiveFileLookup", "true").parquet(f"{work}/in")
        doc_stream.document_stream_query(lines, f"{work}/coll", f"{work}/ck").awaitTermination()

    run()
    run()
    from linkledger.sources.collection import DocumentCollection

    got = {r.id: json.loads(r.doc) for r in DocumentCollection(spark, f"{work}/coll").read().collect()}
    assert got == doc_fold.load({}, [(s, line) for s, _, line in rows], "upsert")
