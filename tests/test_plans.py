"""Plan shape checks and algebraic properties of the flagship report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkledger.operators import filings as ops
from linkledger.plans import filings, wide_column


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dangling_edges_use_one_anti_join(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(wide_column.dangling_edge_report(spark, f"{root}/sf0.01"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftAnti" in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_key_concat_aggregates_pieces_before_keys(spark, root):
    plan = _plan(wide_column.cell_key_concat(spark, f"{root}/sf0.01"))
    assert plan.count("partial_collect_list") == 2
    assert plan.count("Exchange hashpartitioning") == 3


def test_flagship_has_one_exchange_and_pushed_filter(spark, root):
    df = filings.entity_daily_activity(spark, f"{root}/sf0.01")
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(filing_date,2018-04-06)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_python_evaluation_in_jobs(spark, root):
    for job in (filings.company_litigation_summary, wide_column.cell_key_concat, wide_column.company_snapshot):
        plan = _plan(job(spark, f"{root}/sf0.001"))
        assert "EvalPython" not in plan, job.__name__


def test_flagship_equals_per_source_counts_summed(spark, root):
    path = f"{root}/sf0.01"
    tables = {t: spark.read.parquet(f"{path}/{t}.parquet") for t in ("plaintiff_filings", "defendant_filings")}
    per_source = [
        ops.daily_entity_count(ops.filing_days(ops.trailing_days_filter(df, "filing_date", 90, "2018-07-05")))
        for df in tables.values()
    ]
    summed = ops.sum_partial_counts(ops.union_all(*per_source), ["name", "stat_date"])
    direct = filings.entity_daily_activity(spark, path)
    assert sorted(map(tuple, summed.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    shuffled = ops.entity_daily_activity([df.repartition(13) for df in tables.values()], as_of="2018-07-05")
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_trailing_window_golden_rows(spark):
    d = [("A", "2018-07-01"), ("A", "2018-07-01 09:30:00"), ("B", "2018-04-06"), ("B", "2018-04-06 10:00:00"),
         (None, "2018-07-01"), ("D", None)]
    p = [("A", "2018-07-01"), ("B", "2018-04-07"), ("C", "2018-08-01"), ("D", "junk"), ("E", "2018/07/01"),
         ("F", "2018-02-30")]
    schema = "company_name string, filing_date string"
    out = ops.entity_daily_activity([spark.createDataFrame(d, schema), spark.createDataFrame(p, schema)],
                                    as_of="2018-07-05")
    got = sorted((r.name or "", r.stat_date, r.cnt) for r in out.collect())
    assert got == [("", dt.date(2018, 7, 1), 1), ("A", dt.date(2018, 7, 1), 3), ("B", dt.date(2018, 4, 7), 1),
                   ("C", dt.date(2018, 8, 1), 1)]
    inclusive = ops.trailing_days_filter(spark.createDataFrame(d, schema), "filing_date", 90, "2018-07-05",
                                         include_cutoff_day=True)
    assert ("B", "2018-04-06 10:00:00") in [tuple(r) for r in inclusive.collect()]


def test_preview_is_ordered(spark):
    df = spark.range(100).select(F.col("id").alias("k"))
    assert [r.k for r in ops.preview(df.repartition(7), 3, [F.desc("k")]).collect()] == [99, 98, 97]
