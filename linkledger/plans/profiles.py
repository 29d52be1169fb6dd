"""Search documents of registered companies, put together from registry, officers and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.filings import trailing_days_filter
from linkledger.plans.filings import REPORT_DAY, ROLES, WINDOW_DAYS
from linkledger.plans.wide_column import officer_edges
from linkledger.session import materialize, new_work_dir
from linkledger.sources.tables import table_from_folder

REGISTRY_FIELDS = ["name", "credit_code", "province", "status", "reg_date", "reg_capital", "legal_person"]


def company_profiles(
    registry: DataFrame, edges: DataFrame, filings: dict[str, DataFrame], as_of: str = REPORT_DAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """One document ``[id, doc]`` for each row of ``registry``.

    ``edges`` are current officer edges with their role; ``filings`` are filing lists by role. A document holds
    the registry's fields, the distinct ``officers`` as ``{person, role}`` in order, and the number of
    filings in the trailing window that name the company, ``as_<role>``. Filings are counted by
    name before they meet the registry, so a company named in very many adds one row.
    """
    serving = edges.where(F.col("from_key").isNotNull() & F.col("to_key").isNotNull())
    people = serving.select(F.col("to_key").alias("id"), F.struct(F.col("from_key").alias("person"), "role").alias("officer"))
    officers = people.groupBy("id").agg(F.array_sort(F.collect_set("officer")).alias("officers"))
    profiles = registry.withColumn("id", F.concat(F.lit("Company/"), F.col("company_id"))).join(officers, "id", "left")
    counts = []
    for role, table in filings.items():
        counts.append(F.coalesce(f"as_{role}", F.lit(0)).alias(f"as_{role}"))
        recent = trailing_days_filter(table, "filing_date", days, as_of).groupBy(F.col("company_name").alias("name"))
        profiles = profiles.join(recent.agg(F.count(F.lit(1)).alias(f"as_{role}")), "name", "left")
    none = F.array().cast(officers.schema["officers"].dataType)
    fields = [F.col("id").alias("_key"), *REGISTRY_FIELDS, F.coalesce("officers", none).alias("officers"), *counts]
    return profiles.select("id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("doc"))


def company_profile_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a search document for every registered company as JSON lines under ``target``, for the document loads."""
    edges = officer_edges(table_from_folder(spark, folder, "officer_cells"), with_role=True)
    filings = {role: table_from_folder(spark, folder, table) for role, table in ROLES.items()}
    profiles = company_profiles(table_from_folder(spark, folder, "enterprise_data"), edges, filings)
    profiles = materialize(profiles, "company-profiles")
    profiles.select("doc").write.text(target or new_work_dir(spark, "company-profile-lines"))
    return profiles
