"""Inputs that used to be lost or misread, on small rows made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger.functions.dates import day_form
from linkledger.functions.json import with_parsed_line
from linkledger.functions.text import sketched
from linkledger.operators.documents import parse_document_lines
from linkledger.operators.graph import connected_components
from linkledger.operators.partitions import event_time, partitioned_overwrite
from linkledger.plans.edges import json_scan_inferred
from linkledger.plans.filings import entity_daily_activity
from linkledger.plans.wide_column import analysis_counts
from linkledger.session import new_work_dir
from linkledger.sources.tables import catalog_tables
from linkledger.streaming.sinks import KeyedResultTable
from linkledger.streaming.sources import table_stream


def _lines(spark, rows):
    return spark.createDataFrame(rows, "seq long, src_file string, line string")


def test_text_after_an_object_is_malformed(spark):
    lines = ['{"_key":"a"}{"_key":"b"}', '{"_key":"a"} x', '{"_key":"a"},{"_key":"b"}', '{"_key":"a"}]', ' {"_key":"a"} ', None]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r.ok for r in with_parsed_line(df).select("i", F.col("v").isNotNull().alias("ok")).orderBy("i").collect()]
    assert got == [False, False, False, False, True, False]


def test_streams_read_tables_stored_as_folders(spark):
    folder = new_work_dir(spark, "tables")
    spark.range(10).repartition(3).write.parquet(f"{folder}/numbers.parquet")
    name = "numbers_from_folder"
    query = table_stream(spark, folder, "numbers").writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == 10


def test_times_and_days_match_whole_values(spark):
    df = spark.createDataFrame([("2018-04-06 23:59:60",), ("2018-04-06 7:00:00",), ("2018-04-06 7:00:00\n",)], "t string")
    assert [r[0] is not None for r in df.select(event_time("t")).collect()] == [False, True, False]
    df = spark.createDataFrame([("2018-07-01\n",), ("2018-07-01",)], "t string")
    assert [r[0] for r in df.select(day_form("t")).collect()] == ["other", "day"]


def test_failed_overwrite_keeps_the_table(spark):
    table, folder = "overwritten_edges", new_work_dir(spark, "edges")
    rows = spark.createDataFrame([("k", "2018-04-06", "07"), ("l", None, "1")], "object_key string, p_date string, p_hour string")
    partitioned_overwrite(rows, table, folder)
    assert sorted(spark.table(table).collect(), key=str) == sorted(rows.collect(), key=str)
    broken = rows.withColumn("object_key", F.raise_error(F.lit("made to fail")).cast("string"))
    try:
        partitioned_overwrite(broken, table, folder)
    except Exception as error:
        assert "made to fail" in str(error)
    assert spark.table(table).count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.component, r.size) for r in connected_components(links).collect()} == {(0, 41)}


def test_number_keys_keep_their_decimal_text(spark):
    long = "123456789012345678901234567890123456789012"
    keys = ["7", "1e3", "-2E2", long, "1.5", '"1e3"', "true"]
    rows = [(i, "f", f'{{"_key":{k}}}') for i, k in enumerate(keys)]
    got = [r.id for r in parse_document_lines(_lines(spark, rows)).orderBy("seq").collect()]
    assert got == ["7", "1000", "-200", long, "1.5", "1e3", None]


def test_lines_beyond_the_parser_stop_the_load(spark):
    lines = _lines(spark, [(7, "f", "a")]).withColumn("line", F.format_string('{"_key":"%s"}', F.repeat("line", F.lit(21_000_000))))
    with pytest.raises(Exception, match="document line 7 is longer"):
        parse_document_lines(lines).select("status").collect()


def test_inferred_fields_keep_their_names_and_numbers(spark):
    lines = ['{"a.b":1,"INT":"x","OBJECT":{"BIGINT":2},"big":12345678901234567890,"score":7}', '{"half":1.5,"mixed":1}', '{"mixed":"y"}', "[]"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = json_scan_inferred(df, ["score"], {"score": T.DoubleType()})
    row = next(r.asDict(recursive=True) for r in got.collect() if r.score is not None)
    assert got.columns[0] == "score" and got.schema["score"].dataType == T.DoubleType()
    assert (row["a.b"], row["INT"], row["OBJECT"], int(row["big"]), row["score"]) == (1, "x", {"BIGINT": 2}, 12345678901234567890, 7.0)
    assert sorted(r.mixed for r in got.collect() if r.mixed is not None) == ["1", "y"]


def test_half_written_attempts_are_not_read(spark):
    root = new_work_dir(spark, "results")
    table = KeyedResultTable(spark, root, ["k"], "k string, n long")
    assert table.read().count() == 0
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    spark.createDataFrame([("a", 9)], "k string, n long").write.parquet(f"{root}/batch={0:012d}/attempt=zz")
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 1)]


def test_sketches_count_the_empty_string(spark):
    df = spark.createDataFrame([("",), (None,)], "name string")
    assert df.select(F.hll_sketch_estimate(F.hll_sketch_agg(sketched("name")))).first()[0] == 1


def test_counts_shuffle_no_unrelated_values(spark):
    rows = [
        ("r1", "objects", "object_key", 1, b"old"), ("r1", "objects", "object_key", 2, b"k"),
        ("r1", "meta", "scope", 1, b"long text"), ("r2", "meta", "scope", 1, b"long text"),
        ("r3", "objects", "object_key", 1, b"k"),
    ]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value binary")
    assert tuple(analysis_counts(cells).first()) == (4, 3, 6, 2)


def test_reports_take_catalog_tables(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS court")
    columns = "case_id long, company_name string, filing_date string"
    for name, day in [("plaintiff_filings", "2018-07-01"), ("defendant_filings", "2018-07-01 10:00:00")]:
        rows = spark.createDataFrame([(1, "A", day), (2, None, day), (3, "A", "unknown")], columns)
        rows.write.mode("overwrite").option("path", new_work_dir(spark, name)).saveAsTable(f"court.{name}")
    tables = catalog_tables(spark, ["plaintiff_filings", "defendant_filings"], "court")
    got = {(r.name, str(r.stat_date), r.cnt) for r in entity_daily_activity(spark, tables).collect()}
    assert got == {("A", "2018-07-01", 2), (None, "2018-07-01", 2)}
