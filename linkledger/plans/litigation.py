"""Who meets whom in court, who is named most, and which companies court notices mean.

``folder`` is a folder of Parquet tables, or DataFrames by table name. Copies of a filing count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators import litigation as ops
from linkledger.operators.names import closest_names, comparable_name
from linkledger.plans.filings import ROLES
from linkledger.session import materialize
from linkledger.sources.tables import table_from_folder


def _filings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    tables = {role: table_from_folder(spark, folder, table) for role, table in ROLES.items()}
    return ops.distinct_filings(ops.pooled_filings(tables, *columns))


def litigation_network(spark: SparkSession, folder: str) -> DataFrame:
    """Companies linked to the parties of their filings, with counts per list, claims and first and last day."""
    return ops.litigation_links(_filings(spark, folder, "company_name", "parties", "claim_amount"))


def frequent_parties(
    spark: SparkSession, folder: str, first: str = "2018-04-07", last: str = "2018-07-05", share: float = 0.0005
) -> DataFrame:
    """Names with ``share`` or more of all mentions in a period, read from one stored summary per filing day."""
    summaries = materialize(ops.party_summaries(_filings(spark, folder, "company_name", "parties")), "party-summaries")
    return ops.frequent_names(summaries, first, last, share)


def notice_company_match(spark: SparkSession, folder: str) -> DataFrame:
    """The registered company that each court notice means: ``[notice_id, company_id, distance, matches]``.

    ``matches`` counts the registry rows with the nearest name, ``distance`` edits away; ``company_id`` is set if there is one only.
    """
    notices = table_from_folder(spark, folder, "court_notices").select("notice_id", comparable_name("company_name").alias("name"))
    registry = table_from_folder(spark, folder, "enterprise_data").groupBy(comparable_name("name").alias("match")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("company_id").alias("company_id")
    ).where("match IS NOT NULL")
    registry = materialize(registry, "registered-names")
    names = notices.select("name").where("name IS NOT NULL").distinct()
    near = closest_names(names, registry.select(F.col("match").alias("name")))
    matched = near.join(registry, "match").groupBy("name", "distance").agg(
        F.sum("rows").alias("matches"), F.min("company_id").alias("company_id")
    )
    return notices.join(matched, "name", "left").select(
        "notice_id", F.when(F.col("matches") == 1, F.col("company_id")).alias("company_id"),
        "distance", F.coalesce("matches", F.lit(0).cast("long")).alias("matches"),
    )
