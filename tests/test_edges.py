"""Edge jobs against their SQL statements, and partition operators on built rows."""

from __future__ import annotations

import pytest

from linkledger.operators import partitions as ops
from linkledger.plans import edges
from linkledger.session import new_work_dir, unique_table_name

JOBS = {
    "partition_audit": edges.partition_audit_of_table,
    "edge_partition_skew": edges.edge_partition_skew,
    "json_scan_inferred": edges.json_scan_inferred_lines,
    "event_time_partition": edges.event_time_partition_of_merge_edges,
    "json_edge_partition_load": edges.json_edge_partition_load,
    "merge_edge_dedupe": edges.merge_edge_dedupe,
    "union_sources": edges.union_sources_of_tables,
    "synthetic_time_partition": edges.synthetic_time_partition,
    "edge_rename": edges.edge_rename,
    "partition_counts": edges.partition_counts,
    "temp_view_sql": edges.temp_view_sql,
}


def test_inferred_columns(spark, root):
    df = edges.json_scan_inferred_lines(spark, f"{root}/sf0.01")
    assert df.columns == ["object_key", "_from", "_to", "ctime", "score"]
    assert dict(df.dtypes)["score"] == "double"


EDGE_SCHEMA = "object_key string, object_from string, object_to string, ctime string, p_date string, p_hour string"


def test_append_audit_and_overwrite(spark):
    rows = [
        ("a", "p1", "c1", "2018-04-05 2:00:00", "2018-04-05", "2"),
        ("b", "p2", "c2", "2018-04-05 10:00:00", "2018-04-05", "10"),
        ("c", "p3", None, "2018-04-05 10:00:00", "2018-04-05", "10"),
    ]
    df = spark.createDataFrame(rows, EDGE_SCHEMA)
    table = unique_table_name("t_edges")
    location = new_work_dir(spark, table)
    audit = edges.append_and_audit(spark, [df], table, location)
    assert [tuple(r) for r in edges.partition_audit(spark.table(table)).collect()] == [
        (2, "2018-04-05", "10"),
        (1, "2018-04-05", "2"),
    ]
    edges.append_and_audit(spark, [df], table, location)
    assert sorted(tuple(r) for r in audit.collect()) == [(2, "2018-04-05", "2"), (4, "2018-04-05", "10")]
    back = edges.overwrite_edges(spark, df.limit(1), table, location)
    assert [tuple(r) for r in back.collect()] == [rows[0]]
    assert [tuple(r) for r in ops.partition_counts(spark.table(table)).collect()] == [(1, "2018-04-05", "2")]


def test_drop_after_audit_keeps_audit(spark):
    rows = [("a", "p1", "c1", "2018-04-06 3:00:00", "2018-04-06", "3")]
    table = unique_table_name("t_drop")
    audit = edges.append_and_audit(
        spark, [spark.createDataFrame(rows, EDGE_SCHEMA)], table, new_work_dir(spark, table), drop_after=True
    )
    assert not spark.catalog.tableExists(table)
    assert [tuple(r) for r in audit.collect()] == [(1, "2018-04-06", "3")]


def test_synthetic_partition_is_stable(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(400)], "row_key string")
    a = ops.synthetic_time_partition(df).collect()
    b = ops.synthetic_time_partition(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert {r.p_date for r in a} == set(ops.SYNTHETIC_DATES)
    assert {r.p_hour for r in a} == {str(h) for h in range(24)}
    assert all(r.ctime == f"{r.p_date} {r.p_hour}:00:00" for r in a)


def test_event_time_rules(spark):
    times = ["2018-04-06 7:00:00", "2018-04-06 17:05:09", "2018-04-06 25:00:00", "not a time", None, "2018-02-30 1:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "ctime string")
    got = [(r.p_date, r.p_hour) for r in ops.event_time_partition(df, as_text=True).collect()]
    assert got == [("2018-04-06", "7"), ("2018-04-06", "17"), (None, None), (None, None), (None, None), (None, None)]


def test_event_time_ignores_session_time_zone(spark):
    times = ["2018-03-11 2:30:00", "2017-11-05 1:30:00", "2018-04-06 23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "ctime string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [(r.p_date, r.p_hour) for r in ops.event_time_partition(df, as_text=True).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2018-03-11", "2"), ("2017-11-05", "1"), ("2018-04-06", "23")]


def test_drop_refuses_managed_tables(spark):
    name = unique_table_name("t_managed")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError):
        ops.staging_table_drop(spark, name)
    assert spark.catalog.tableExists(name)
    ops.staging_table_drop(spark, unique_table_name("t_missing"))
