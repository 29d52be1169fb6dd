"""Who served a company at the time of a filing.

The stored versions of officer cells say since when each edge has named its person, company and
role. They become periods of whole days (UTC), which are then looked up by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.dates import to_day
from linkledger.functions.text import decode_utf8
from linkledger.operators.filings import tagged_union
from linkledger.plans.filings import ROLES
from linkledger.plans.wide_column import EDGE_FAMILY
from linkledger.session import materialize
from linkledger.sources.tables import table_from_folder

HEAD_ROLE = "legal representative"
DAY_MS = 86_400_000
#: A day after all others.
NEVER = 2**31 - 1


def officer_tenures(officer_cells: DataFrame) -> DataFrame:
    """Periods in which an edge was as it was: ``[person, company, role, moved, since, until]``.

    ``since`` (included) and ``until`` (excluded, null if open) are days since 1970; a day shows the newest versions
    stored by its end. ``moved`` is the time of the version that names the company.
    """
    wanted = officer_cells.where((F.col("family") == EDGE_FAMILY) & F.col("qualifier").isin("from_key", "to_key", "role"))

    def newest(qualifier: str):
        return F.max(F.when(F.col("qualifier") == qualifier, F.struct("ts", "value"))).alias(qualifier)

    day = F.floor(F.col("ts") / DAY_MS).cast("int").alias("since")
    days = wanted.groupBy("row_key", day).agg(newest("from_key"), newest("to_key"), newest("role"))
    by_day = Window.partitionBy("row_key").orderBy("since")
    known = [F.last(c, ignorenulls=True).over(by_day).alias(c) for c in ("from_key", "to_key", "role")]
    states = days.select("since", F.lead("since").over(by_day).alias("until"), *known)
    return states.where("from_key IS NOT NULL AND to_key IS NOT NULL").select(
        decode_utf8("from_key.value").alias("person"),
        decode_utf8("to_key.value").alias("company"),
        decode_utf8("role.value").alias("role"),
        F.col("to_key.ts").alias("moved"),
        "since",
        "until",
    )


def officers_on(days: DataFrame, tenures: DataFrame) -> DataFrame:
    """``days`` ``[company, day]`` (distinct) with the number of ``officers`` and the ``representative`` then.

    Overlapping periods of a person at a company are joined first. Starts and ends, summed by company and day, then add up to
    the number on each day, so a company costs one row for each day, however many its officers and filings.
    """
    by_start = Window.partitionBy("company", "person").orderBy("since")
    end = F.coalesce("until", F.lit(NEVER))
    before = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = tenures.select("company", "person", "since", end.alias("until"), before.alias("before"))
    # A period adds only the days after those that earlier ones cover.
    added = opened.select("company", F.greatest("since", F.coalesce("before", "since")).alias("since"), "until").where("until > since")
    changes = added.select("company", F.explode(F.create_map("since", F.lit(1), "until", F.lit(-1))).alias("day", "change"))
    asked = days.select("company", "day", F.lit(0).alias("change"), F.lit(True).alias("asked"))
    steps = changes.withColumn("asked", F.lit(False)).unionByName(asked)
    steps = steps.groupBy("company", "day").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    counted = steps.withColumn("officers", F.sum("change").over(Window.partitionBy("company").orderBy("day"))).where("asked")
    heads = tenures.where(F.col("role") == HEAD_ROLE).withColumnRenamed("company", "of")
    serving = (F.col("since") <= F.col("day")) & (F.coalesce("until", F.lit(NEVER)) > F.col("day"))
    then = (F.col("of") == F.col("company")) & serving
    newest_first = F.min(F.struct(-F.col("moved"), "person"))["person"]
    named = days.join(heads, then).groupBy("company", "day").agg(newest_first.alias("representative"))
    return counted.join(named, ["company", "day"], "left").select("company", "day", "officers", "representative")


def filing_officers_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each filing against a registered company with the company's officers on the filing day.

    ``[role, case_id, company_id, filing_day, officers, representative]``: how many persons
    served it, and its latest legal representative. Copies of a filing count once.
    """
    columns = ["case_id", F.col("company_name").alias("name"), to_day("filing_date").alias("filing_day")]
    filings = tagged_union({role: table_from_folder(spark, folder, t) for role, t in ROLES.items()}, "role", columns)
    filings = filings.where("filing_day IS NOT NULL").dropDuplicates(["role", "case_id"])
    registry = table_from_folder(spark, folder, "enterprise_data").select("company_id", "name")
    against = filings.join(registry, "name").select(
        "role", "case_id", "company_id", "filing_day",
        F.concat(F.lit("Company/"), "company_id").alias("company"), F.unix_date("filing_day").alias("day"),
    )
    against = materialize(against, "filings-of-registered")
    tenures = materialize(officer_tenures(table_from_folder(spark, folder, "officer_cells")), "officer-tenures")
    then = materialize(officers_on(against.select("company", "day").distinct(), tenures), "officers-by-day")
    return against.join(then, ["company", "day"]).select("role", "case_id", "company_id", "filing_day", "officers", "representative")
