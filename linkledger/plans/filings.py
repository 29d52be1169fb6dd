"""Filing reports: who is being sued, or suing, and when.

Inputs are two filing lists with the same columns, ``plaintiff_filings`` and
``defendant_filings``. Each report is one Spark plan. Its ``folder`` is a
folder of Parquet tables, or DataFrames by table name: ``catalog_tables``
gives those of a metastore database, and no view is created or replaced.

Shared rules:

* A filing's day is the leading ``yyyy-MM-dd`` of ``filing_date`` when that is
  a real date followed by nothing or a space and a time; other rows have no day.
* The trailing window keeps days strictly after ``as_of - days`` with no upper
  bound, so filings dated after the report day count.
* Company names are compared exactly as stored; null names form one group
  unless a report says otherwise; repeated rows each count.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.dates import as_date, day_form
from linkledger.functions.dates import to_day as to_day_expr
from linkledger.functions.text import sketched
from linkledger.operators import filings as ops
from linkledger.plans.wide_column import linked_officer_edges
from linkledger.session import materialize, new_work_dir
from linkledger.sources.tables import table_from_folder

REPORT_DAY = "2018-07-05"
WINDOW_DAYS = 90
ROLES = {"plaintiff": "plaintiff_filings", "defendant": "defendant_filings"}


def _filing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {role: table_from_folder(spark, folder, table) for role, table in ROLES.items()}


def _kept_rows(tables: dict[str, DataFrame], as_of, days: int) -> DataFrame:
    """``[role, name, stat_date]`` for filings inside the trailing window, both roles."""
    parts = {
        role: ops.trailing_days_filter(df, "filing_date", days, as_of) for role, df in tables.items()
    }
    return ops.tagged_union(
        parts, "role", [F.col("company_name").alias("name"), to_day_expr("filing_date").alias("stat_date")]
    )


def _all_days(tables: dict[str, DataFrame]) -> DataFrame:
    """``[role, name, stat_date, ...]`` for every filing with a day, no window."""
    parts = {role: df.where(to_day_expr("filing_date").isNotNull()) for role, df in tables.items()}
    return ops.tagged_union(
        parts,
        "role",
        [F.col("company_name").alias("name"), to_day_expr("filing_date").alias("stat_date")],
    )


# --- flagship -----------------------------------------------------------------------------


def entity_daily_activity(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Filings per company per day, both roles pooled, in the trailing window.

    Columns ``name, stat_date, cnt``. The report day is a parameter, never the
    clock, so a rerun reproduces the same report.
    """
    tables = _filing_tables(spark, folder)
    return ops.entity_daily_activity(
        [tables["defendant"], tables["plaintiff"]], "company_name", "filing_date", days, as_of
    )


# --- building blocks over both lists ---------------------------------------------------------


def trailing_days_filter(spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS) -> DataFrame:
    """Filing rows of both lists inside the trailing window: ``[role, case_id, name, filing_date]``."""
    tables = _filing_tables(spark, folder)
    kept = {role: ops.trailing_days_filter(df, "filing_date", days, as_of) for role, df in tables.items()}
    return ops.tagged_union(kept, "role", ["case_id", F.col("company_name").alias("name"), "filing_date"])


def to_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every filing row with its day (null when it has none): ``[role, case_id, filing_date, stat_date]``."""
    return ops.tagged_union(
        _filing_tables(spark, folder), "role", ["case_id", "filing_date", to_day_expr("filing_date").alias("stat_date")]
    )


def cutoff_date(spark: SparkSession, folder: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Filing rows with a day, with the cutoff of the window that ends on it (day minus ``days``)."""
    rows = to_day(spark, folder).where(F.col("stat_date").isNotNull())
    return rows.select("role", "case_id", "stat_date", F.date_sub("stat_date", days).alias("cutoff"))


def daily_entity_count(spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS) -> DataFrame:
    """Window filings per company and day, counted per list: ``[role, name, stat_date, cnt]``."""
    tables = _filing_tables(spark, folder)
    parts = {
        role: ops.daily_entity_count(ops.filing_days(ops.trailing_days_filter(df, "filing_date", days, as_of)))
        for role, df in tables.items()
    }
    return ops.tagged_union(parts, "role", ["name", "stat_date", "cnt"])


def union_all(spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS) -> DataFrame:
    """The per-list daily counts stacked, repeats kept: ``[name, stat_date, cnt]``."""
    return daily_entity_count(spark, folder, as_of, days).select("name", "stat_date", "cnt")


def sum_partial_counts(spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS) -> DataFrame:
    """The stacked per-list counts summed per company and day; equal to the flagship report."""
    return ops.sum_partial_counts(union_all(spark, folder, as_of, days), ["name", "stat_date"])


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the flagship report by name (nulls first) and day: a repeatable preview."""
    report = entity_daily_activity(spark, folder)
    return ops.preview(report, n, [F.col("name").asc_nulls_first(), F.col("stat_date").asc()])


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every table of the data set, nulls and repeats included: ``[table_name, cnt]``."""
    names = [
        "plaintiff_filings", "defendant_filings", "company_cells", "officer_cells", "person_doc_lines",
        "stored_docs", "merge_edge_lines", "crm_edges", "enterprise_data",
    ]
    counts = [table_from_folder(spark, folder, t).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.lit(t).alias("table_name"), "cnt") for t in names]
    return ops.union_all(*counts)


def catalog_table_scan(spark: SparkSession, folder: str, table: str = "enterprise_data") -> DataFrame:
    """The company registry read whole through the catalog."""
    return table_from_folder(spark, folder, table)


# --- window reports -----------------------------------------------------------------------


def company_litigation_summary(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per company: window filings as plaintiff, as defendant, total, first and last day."""
    kept = _kept_rows(_filing_tables(spark, folder), as_of, days)
    return kept.groupBy("name").agg(
        F.count_if(F.col("role") == "plaintiff").alias("as_plaintiff"),
        F.count_if(F.col("role") == "defendant").alias("as_defendant"),
        F.count(F.lit(1)).alias("total"),
        F.min("stat_date").alias("first_day"),
        F.max("stat_date").alias("last_day"),
    )


def top_litigated_companies(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS, k: int = 20
) -> DataFrame:
    """The ``k`` companies with most window filings; ties broken by name (code point order).

    The top-k is a ``TakeOrderedAndProject``: each partition keeps its best
    ``k`` rows, so only ``k`` rows per partition ever reach the final sort.
    """
    kept = _kept_rows(_filing_tables(spark, folder), as_of, days).where(F.col("name").isNotNull())
    counts = kept.groupBy("name").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.desc("cnt"), F.asc("name")).limit(k)
    rank = Window.orderBy(F.desc("cnt"), F.asc("name"))
    return top.select(F.row_number().over(rank).alias("rnk"), "name", "cnt")


def both_sides_companies(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Companies with window filings in both roles, with the count in each."""
    kept = _kept_rows(_filing_tables(spark, folder), as_of, days).where(F.col("name").isNotNull())
    per_name = kept.groupBy("name").agg(
        F.count_if(F.col("role") == "plaintiff").alias("as_plaintiff"),
        F.count_if(F.col("role") == "defendant").alias("as_defendant"),
    )
    return per_name.where((F.col("as_plaintiff") > 0) & (F.col("as_defendant") > 0))


def daily_distinct_litigants_approx(
    spark: SparkSession,
    folder: str,
    as_of: str = REPORT_DAY,
    days: int = WINDOW_DAYS,
    lg_config_k: int = 14,
) -> DataFrame:
    """Approximate distinct companies per window day.

    Uses a DataSketches HLL sketch per day: sketches merge across partitions
    (partial/final aggregate), small days are counted essentially exactly
    (the sketch keeps raw coupons until it fills), and with ``lg_config_k=14``
    the relative standard error of large days is about 0.8%.
    """
    kept = _kept_rows(_filing_tables(spark, folder), as_of, days)
    return kept.groupBy("stat_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketched("name"), lg_config_k)).cast("double").alias("approx_names")
    )


def litigation_by_province(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Window filings per registry province, company status and role.

    Filings are first counted per ``(name, role)`` so each company is one row
    before the join with the registry, whatever its share of the filings;
    unmatched names land in the null province and status. A name registered
    twice counts once per registry row.
    """
    tables = _filing_tables(spark, folder)
    registry = table_from_folder(spark, folder, "enterprise_data").select(
        F.col("name").alias("reg_name"), "province", "status"
    )
    kept = _kept_rows(tables, as_of, days)
    per_name = kept.groupBy("name", "role").agg(F.count(F.lit(1)).alias("n"))
    joined = per_name.join(registry, per_name["name"] == registry["reg_name"], "left")
    return joined.groupBy("province", "status", "role").agg(F.sum("n").cast("bigint").alias("cnt"))


# --- whole-history reports ----------------------------------------------------------------


def daily_filing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Filings per day and role over the whole history, with distinct company names."""
    rows = _all_days(_filing_tables(spark, folder))
    return rows.groupBy("stat_date", "role").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("name").alias("distinct_names")
    )


def monthly_entity_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Filings per company per month, both roles pooled; null names form one group."""
    rows = _all_days(_filing_tables(spark, folder))
    return rows.groupBy("name", F.trunc("stat_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def rolling_litigation_count(spark: SparkSession, folder: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Per company and filing day: that day's filings and those of the ``days`` days ending it.

    Rows are first collapsed to one per ``(name, day)``, so the window runs
    over at most one row per calendar day of a company, however many filings
    a hot company has; the range frame then sums the preceding ``days - 1``
    days and the day itself.
    """
    rows = _all_days(_filing_tables(spark, folder)).where(F.col("name").isNotNull())
    per_day = rows.groupBy("name", "stat_date").agg(F.count(F.lit(1)).alias("day_cnt"))
    frame = (
        Window.partitionBy("name")
        .orderBy(F.unix_date("stat_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return per_day.select(
        "name", "stat_date", "day_cnt", F.sum("day_cnt").over(frame).cast("bigint").alias("rolling_90")
    )


def filing_date_quality(spark: SparkSession, folder: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Count filing_date values per source and form (null, day, day_time, other)."""
    tables = _filing_tables(spark, folder)
    rows = ops.tagged_union(
        tables,
        "source",
        [day_form("filing_date").alias("form"), to_day_expr("filing_date").alias("day")],
    )
    return rows.groupBy("source", "form").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("day") > F.lit(as_date(as_of))).alias("after_as_of"),
    )


def filing_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Filing ids that occur more than once in a table, with their number of copies."""
    tables = _filing_tables(spark, folder)
    rows = ops.tagged_union(tables, "source", ["case_id"])
    return (
        rows.groupBy("source", "case_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_filing_rows(spark: SparkSession, folder: str, lag_days: int = 90) -> DataFrame:
    """Rows that landed more than ``lag_days`` after their filing day, per source and landing month."""
    tables = _filing_tables(spark, folder)
    rows = ops.tagged_union(
        tables,
        "source",
        [to_day_expr("filing_date").alias("day"), F.to_date("loaded_at").alias("load_day")],
    )
    lag = F.datediff("load_day", "day")
    late = rows.where(F.col("day").isNotNull() & (lag > lag_days)).withColumn("lag", lag)
    return late.groupBy("source", F.trunc("load_day", "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag").cast("int").alias("max_lag_days")
    )


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names that differ only by case or surrounding white space.

    The normal form strips leading and trailing Unicode white space and
    lower-cases. Rows are counted per exact spelling first (a partial
    aggregate), then spellings are counted per normal form.
    """
    tables = _filing_tables(spark, folder)
    rows = ops.tagged_union(tables, "source", [F.col("company_name").alias("name")]).where(
        F.col("name").isNotNull()
    )
    normal = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    spellings = rows.groupBy(normal.alias("normal_name"), "name").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("normal_name")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("n_rows"))
        .where(F.col("variants") >= 2)
    )


def filing_party_mentions(spark: SparkSession, folder: str, sep: str = "; ") -> DataFrame:
    """Companies named among the other parties of filings, per name and filing list.

    ``parties`` lists names separated by ``sep``; each non-empty entry is one
    mention, names compared exactly as written, repeated rows counted each
    time, whole history. A filing lists at most a few hundred parties, so the
    split is a per-row step, and the count per name is a partial aggregate.
    """
    tables = _filing_tables(spark, folder)
    rows = ops.tagged_union(
        tables, "role", [F.explode(F.split("parties", re.escape(sep), -1)).alias("name")]
    ).where(F.col("name") != "")
    return rows.groupBy("name").agg(
        F.count_if(F.col("role") == "plaintiff").alias("in_plaintiff_filings"),
        F.count_if(F.col("role") == "defendant").alias("in_defendant_filings"),
        F.count(F.lit(1)).alias("mentions"),
    )


def company_filing_exposure(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS, sep: str = "; "
) -> DataFrame:
    """Per registered company: window filings naming it as plaintiff, as defendant or as another party.

    Filings are kept as in the window reports; a company matches when its
    registered name equals the filing's company name, or an entry of the
    filing's ``parties`` list, exactly. Every count is aggregated per name
    before the single join with the registry, so a hot company is one row
    there. A name registered twice is counted for each registry row; only
    companies with at least one filing are listed.
    """
    tables = _filing_tables(spark, folder)
    kept = {role: ops.trailing_days_filter(df, "filing_date", days, as_of) for role, df in tables.items()}
    named = ops.tagged_union(kept, "role", [F.col("company_name").alias("name")]).select(
        "name",
        (F.col("role") == "plaintiff").cast("int").alias("p"),
        (F.col("role") == "defendant").cast("int").alias("d"),
        F.lit(0).alias("o"),
    )
    parties = ops.tagged_union(kept, "role", [F.explode(F.split("parties", re.escape(sep), -1)).alias("name")])
    mentioned = parties.where(F.col("name") != "").select("name", F.lit(0).alias("p"), F.lit(0).alias("d"), F.lit(1).alias("o"))
    per_name = (
        named.unionByName(mentioned)
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.sum("p").cast("bigint").alias("as_plaintiff"),
            F.sum("d").cast("bigint").alias("as_defendant"),
            F.sum("o").cast("bigint").alias("as_party"),
        )
    )
    registry = table_from_folder(spark, folder, "enterprise_data").select("company_id", "name")
    return registry.join(per_name, "name").select(
        "company_id",
        "name",
        "as_plaintiff",
        "as_defendant",
        "as_party",
        (F.col("as_plaintiff") + F.col("as_defendant") + F.col("as_party")).alias("total"),
    )


def claim_amount_quantiles_approx(
    spark: SparkSession, folder: str, accuracy: int = 100_000
) -> DataFrame:
    """Approximate median and 90th percentile of claim amounts per cause, both lists pooled.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    work is a partial/final aggregate; its rank error is at most ``n / accuracy``.
    """
    tables = _filing_tables(spark, folder)
    rows = ops.tagged_union(tables, "source", ["cause", "claim_amount"]).where(
        F.col("claim_amount").isNotNull()
    )
    q = F.percentile_approx("claim_amount", [0.5, 0.9], accuracy)
    return rows.groupBy("cause").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "cause", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def table_row_count(spark: SparkSession, folder: str, table: str = "enterprise_data") -> DataFrame:
    """Number of rows of a catalog table, nulls and repeats included (0 when empty)."""
    return table_from_folder(spark, folder, table).agg(F.count(F.lit(1)).alias("cnt"))


def officer_litigation_exposure(
    spark: SparkSession, folder: str, as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per current officer: the companies it serves that window filings name, and those filings per role.

    Filings are counted per name, then per company, before they meet the
    officer edges, so a hot company is one row there.
    """
    kept = _kept_rows(_filing_tables(spark, folder), as_of, days)
    per_name = kept.groupBy("name").agg(
        F.count_if(F.col("role") == "plaintiff").alias("p"), F.count_if(F.col("role") == "defendant").alias("d")
    )
    registry = table_from_folder(spark, folder, "enterprise_data").select(
        "name", F.concat(F.lit("Company/"), F.col("company_id").cast("string")).alias("company")
    )
    per_company = registry.distinct().join(per_name, "name").groupBy("company").agg(F.sum("p").alias("p"), F.sum("d").alias("d"))
    per_company = materialize(per_company, "company-filings")
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells")).select("person", "company").distinct()
    return edges.join(per_company, "company").groupBy("person").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("p").alias("as_plaintiff"), F.sum("d").alias("as_defendant")
    )


def filing_warehouse_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load both filing lists into one table partitioned by month; the table read back.

    One row per list and case: of its copies, one with a day if there is any,
    the last loaded first. Cases without a day go to the quarantine with their raw date.
    Each load writes table and quarantine whole (``filings`` and ``quarantine``
    under ``target``, a new folder per load), so a repeated load adds nothing.
    """
    target = target or new_work_dir(spark, "filing-warehouse")
    day = to_day_expr("filing_date").alias("filing_day")
    columns = ["case_id", "case_no", "company_name", "filing_date", day, "court", "cause", "claim_amount", "parties", "loaded_at"]
    rows = ops.tagged_union(_filing_tables(spark, folder), "role", columns)
    rest = [c for c in rows.columns if c not in ("role", "case_id")]
    order = F.struct(F.col("filing_day").isNotNull(), "loaded_at", *[c for c in rest if c != "loaded_at"])
    cases = rows.groupBy("role", "case_id").agg(F.max_by(F.struct(*rest), order).alias("r"))
    cases = materialize(cases.select("role", "case_id", "r.*"), "filing-cases")
    no_day = F.col("filing_day").isNull()
    cases.where(no_day).select("role", "case_id", "filing_date").write.parquet(f"{target}/quarantine")
    dated = cases.where(~no_day).drop("filing_date").withColumn("p_month", F.date_format("filing_day", "yyyy-MM"))
    dated.hint("rebalance", "p_month").write.partitionBy("p_month").parquet(f"{target}/filings")
    return spark.read.schema(dated.schema).parquet(f"{target}/filings")
