"""Wide-column analysis jobs over the company and officer cell tables.

``company_cells`` holds company source records: family ``objects`` maps each
record (row key) to its canonical company (``object_key``) and source record
(``from_key``); family ``meta`` holds name, status, province and scope.
``officer_cells`` holds one officer edge per row key in family
``relationships`` (``object_key``, ``from_key`` = person, ``to_key`` =
company, ``role``).

All values are newest versions decoded as UTF-8 with invalid bytes replaced,
unless a job says it returns raw bytes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.text import decode_utf8, hex_lower, is_valid_utf8
from linkledger.operators import cells as ops
from linkledger.session import materialize, new_work_dir
from linkledger.sources.tables import table_from_folder

log = logging.getLogger(__name__)

EDGE_FAMILY = "relationships"
EDGE_COLUMNS = [
    (EDGE_FAMILY, "object_key", "object_key"),
    (EDGE_FAMILY, "from_key", "from_key"),
    (EDGE_FAMILY, "to_key", "to_key"),
]
COMPANY_COLUMNS = [
    ("objects", "object_key", "object_key"),
    ("objects", "from_key", "from_key"),
    ("meta", "name", "name"),
    ("meta", "status", "status"),
    ("meta", "province", "province"),
]


# --- DataFrame-level jobs -------------------------------------------------------------------


def officer_edges(officer_cells: DataFrame, with_role: bool = False) -> DataFrame:
    """Current officer edges: one row per row key having any endpoint column.

    ``[row_key, object_key, from_key, to_key]`` plus ``role`` when asked for.
    Rows holding only ``role`` or ``meta`` cells are not edges.
    """
    columns = EDGE_COLUMNS + ([(EDGE_FAMILY, "role", "role")] if with_role else [])
    rows = ops.cell_scan_columns(officer_cells, columns)
    if with_role:
        rows = rows.where(
            F.col("object_key").isNotNull() | F.col("from_key").isNotNull() | F.col("to_key").isNotNull()
        )
    return rows


def linked_officer_edges(officer_cells: DataFrame) -> DataFrame:
    """Officer edges with both a person and a company: ``[row_key, person, company]``."""
    edges = ops.cell_scan_columns(
        officer_cells, [(EDGE_FAMILY, "from_key", "person"), (EDGE_FAMILY, "to_key", "company")]
    )
    return edges.where(F.col("person").isNotNull() & F.col("company").isNotNull())


def key_concatenation(company_cells: DataFrame, bucket_chars: int = 2) -> DataFrame:
    """Each canonical key's source records concatenated, over the pair set taken twice.

    Pairs come from a full scan (``pair_project``). Concatenating the pair set
    unioned with itself, copies ordered one after the other and each by row
    key, equals writing each key's row-key-ordered concatenation twice; the
    job does the latter and so shuffles the pairs once, not twice.
    A canonical key can hold a large share of all records, so the values are
    concatenated per key and row-key prefix first (``bucket_chars``), then
    per key.
    """
    pairs = ops.pair_project(company_cells, "objects", "object_key", "from_key")
    return ops.concat_by_key(pairs, "key", "value", ["row_key"], repeat=2, bucket_chars=bucket_chars)


def analysis_counts(company_cells: DataFrame) -> DataFrame:
    """``[cells, pairs, doubled, keys]`` of a company cell table.

    ``cells`` (cells at their newest version), ``pairs`` (rows, each giving one
    pair), ``doubled`` and ``keys`` (distinct canonical keys, null counted once).
    Only the values of ``object_key`` are kept before the shuffle; of all
    other cells only their coordinates travel, versions combined map-side.
    """
    key_here = (F.col("family") == "objects") & (F.col("qualifier") == "object_key")
    latest = ops.cell_scan_latest(company_cells.withColumn("value", F.when(key_here, F.col("value"))))
    per_row = latest.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_cells"), decode_utf8(F.max("value")).alias("key")
    )
    return per_row.agg(
        F.sum("n_cells").cast("bigint").alias("cells"),
        F.count(F.lit(1)).alias("pairs"),
        (F.count(F.lit(1)) * 2).alias("doubled"),
        (F.countDistinct("key") + F.max(F.col("key").isNull().cast("int"))).cast("bigint").alias("keys"),
    )


@dataclass
class WideColumnAnalysis:
    """What the wide-column analysis of a company table produces."""

    concat: DataFrame
    counts: DataFrame


def wide_column_analysis(company_cells: DataFrame) -> WideColumnAnalysis:
    """Per-key concatenation over the doubled pair set, and the counts that go with it."""
    return WideColumnAnalysis(key_concatenation(company_cells), analysis_counts(company_cells))


# --- jobs over a table folder ---------------------------------------------------------------


def cell_scan_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every cell of the company table, raw bytes."""
    return ops.cell_scan_latest(table_from_folder(spark, folder, "company_cells"))


def cell_scan_family(
    spark: SparkSession, folder: str, family: str = EDGE_FAMILY, qualifier: str | None = None
) -> DataFrame:
    """Newest version of each cell of one family of the officer table."""
    return ops.cell_scan_family(table_from_folder(spark, folder, "officer_cells"), family, qualifier)


def cell_scan_versions(spark: SparkSession, folder: str, max_versions: int | None = 2) -> DataFrame:
    """The newest ``max_versions`` versions of each cell of the company table."""
    return ops.cell_scan_versions(table_from_folder(spark, folder, "company_cells"), max_versions)


def cells_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored cell version of the officer table with its value as text."""
    return ops.cells_decode(table_from_folder(spark, folder, "officer_cells"))


def cell_key_concat(spark: SparkSession, folder: str) -> DataFrame:
    """``[key, value]``: each object_key's from_key values concatenated over the doubled pairs.

    The counts of the same analysis (``wide_column_counts``) are logged.
    """
    analysis = wide_column_analysis(table_from_folder(spark, folder, "company_cells"))
    log.info("company cells: %s", analysis.counts.first().asDict())
    return analysis.concat


def cell_scan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The three endpoint columns of the officer table, one row per row key having any of them."""
    return officer_edges(table_from_folder(spark, folder, "officer_cells"))


def pair_project(spark: SparkSession, folder: str) -> DataFrame:
    """``[row_key, key, value]``: every company row's newest object_key and from_key (null when absent)."""
    return ops.pair_project(table_from_folder(spark, folder, "company_cells"), "objects", "object_key", "from_key")


def self_union(spark: SparkSession, folder: str) -> DataFrame:
    """The company pairs taken twice, tagged ``src`` 0 and 1: ``[row_key, key, value, src]``."""
    return ops.self_union(pair_project(spark, folder))


def wide_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts the wide-column analysis reports for the company table."""
    return wide_column_analysis(table_from_folder(spark, folder, "company_cells")).counts


def company_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current wide view of each company record, with the newest ts among its columns."""
    cells = table_from_folder(spark, folder, "company_cells")
    return ops.cell_scan_columns(cells, COMPANY_COLUMNS, updated_ts="updated_ts")


def cell_version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of both cell tables: rows carrying it, stored versions, multi-version rows.

    Versions are first counted per (table, column, row key), then per column.
    The first aggregate is keyed by the row key too, so a column present in
    every row does not concentrate in one task.
    """
    tables = {
        name: table_from_folder(spark, folder, name).select(
            F.lit(name).alias("source_table"), "family", "qualifier", "row_key"
        )
        for name in ("company_cells", "officer_cells")
    }
    rows = tables["company_cells"].unionByName(tables["officer_cells"])
    per_cell = rows.groupBy("source_table", "family", "qualifier", "row_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_cell.groupBy("source_table", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("n").cast("bigint").alias("versions"),
        F.count_if(F.col("n") >= 2).alias("multi_version"),
        F.max("n").cast("bigint").alias("max_versions"),
    )


def cell_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cell versions of both tables whose bytes are not valid UTF-8, with repaired text."""
    parts = [
        table_from_folder(spark, folder, name)
        .where(~is_valid_utf8("value"))
        .select(
            F.lit(name).alias("source_table"),
            "row_key",
            "family",
            "qualifier",
            "ts",
            hex_lower("value").alias("value_hex"),
            decode_utf8("value").alias("repaired"),
        )
        for name in ("company_cells", "officer_cells")
    ]
    return parts[0].unionByName(parts[1])


def canonical_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct sources per canonical company key (merge hubs show up on top)."""
    cells = table_from_folder(spark, folder, "company_cells")
    pairs = ops.cell_scan_columns(
        cells, [("objects", "object_key", "object_key"), ("objects", "from_key", "from_key")]
    ).where(F.col("object_key").isNotNull())
    return pairs.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("from_key").alias("sources")
    )


def officer_edge_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current officer edges with their role, one row per edge row key."""
    return officer_edges(table_from_folder(spark, folder, "officer_cells"), with_role=True)


def person_company_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: current edges and distinct companies (hot persons collapse map-side)."""
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells"))
    return edges.groupBy("person").agg(
        F.count(F.lit(1)).alias("edges"), F.countDistinct("company").alias("companies")
    )


def company_officer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: its distinct current officers, sorted and comma-joined, and their number."""
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells"))
    officers = F.array_sort(F.collect_set("person"))
    return (
        edges.groupBy(F.col("company"))
        .agg(officers.alias("o"))
        .select("company", F.array_join("o", ",").alias("officers"), F.size("o").cast("bigint").alias("n_officers"))
    )


def officer_role_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Board composition: per company and role, distinct current officers and edges.

    Edges are the current officer edges with both a person and a company; a
    missing role is its own group. The counts are partial aggregates keyed by
    company and role, so a company with many officers is combined map-side.
    """
    edges = officer_edges(table_from_folder(spark, folder, "officer_cells"), with_role=True).where(
        F.col("from_key").isNotNull() & F.col("to_key").isNotNull()
    )
    return edges.groupBy(F.col("to_key").alias("company"), "role").agg(
        F.countDistinct("from_key").alias("officers"), F.count(F.lit(1)).alias("edges")
    )


def dangling_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Officer edges whose company is missing, malformed, or absent from the registry.

    One anti join against the registry ids: an edge without a well-formed
    company number never matches, so it is kept with the unknown ones, and
    the registry needs no deduplication first.
    """
    edges = officer_edges(table_from_folder(spark, folder, "officer_cells"))
    registry = table_from_folder(spark, folder, "enterprise_data").select(F.col("company_id").alias("known_id"))
    formed = F.coalesce(F.col("to_key").rlike(r"^Company/[0-9]+\z"), F.lit(False))
    number = F.when(formed, F.expr("try_cast(substring(to_key, 9) AS BIGINT)"))
    tagged = edges.withColumn("company_id", number)
    dangling = tagged.join(registry, tagged["company_id"] == registry["known_id"], "left_anti")
    reason = F.when(formed, F.lit("unknown_company")).otherwise(F.lit("no_company"))
    return dangling.select("row_key", "object_key", "from_key", "to_key", reason.alias("reason"))


def repointed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose company changed between the two newest versions of ``to_key``."""
    cells = table_from_folder(spark, folder, "officer_cells")
    versions = ops.cell_scan_versions(
        cells.where((F.col("family") == EDGE_FAMILY) & (F.col("qualifier") == "to_key")), 2
    )
    pairs = versions.groupBy("row_key").agg(
        decode_utf8(F.max_by("value", F.when(F.col("version") == 2, F.col("ts")))).alias("previous_to"),
        decode_utf8(F.max_by("value", F.when(F.col("version") == 1, F.col("ts")))).alias("current_to"),
        F.max("ts").alias("changed_ts"),
        F.max("version").alias("n"),
    )
    return pairs.where(
        (F.col("n") >= 2) & ~F.col("previous_to").eqNullSafe(F.col("current_to"))
    ).select("row_key", "previous_to", "current_to", "changed_ts")


def company_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of validity of each company record, rebuilt from its stored cell versions.

    A period lasts while all five columns of ``company_snapshot`` stay equal;
    the last one is open (``valid_to`` null). Windows hold the versions of one
    row key, whose number the store bounds.
    """
    cells = table_from_folder(spark, folder, "company_cells")
    names = [name for _, _, name in COMPANY_COLUMNS]
    here = {name: (F.col("family") == f) & (F.col("qualifier") == q) for f, q, name in COMPANY_COLUMNS}
    # A struct tells a stored null from a column that has no version at that moment.
    value = F.struct(decode_utf8("value").alias("text"))
    moments = (
        cells.where(reduce(Column.__or__, here.values()))
        .groupBy("row_key", "ts")
        .agg(*[F.max(F.when(cond, value)).alias(name) for name, cond in here.items()])
    )
    history = Window.partitionBy("row_key").orderBy("ts")
    states = moments.select(
        "row_key", "ts", F.struct(*[F.last(n, ignorenulls=True).over(history)["text"].alias(n) for n in names]).alias("s")
    )
    begins = states.withColumn("before", F.lag("s").over(history)).where(~F.col("s").eqNullSafe(F.col("before")))
    return begins.select(
        "row_key", F.col("ts").alias("valid_from"), F.lead("ts").over(history).alias("valid_to"), "s.*"
    )


def golden_records(company_cells: DataFrame, fields: Sequence[str] = ("name", "status", "province")) -> DataFrame:
    """One record per canonical company: ``[object_key, records, sources, *fields, disputed]``.

    Only the newest version of a cell counts, and an empty one counts as absent. Each field takes the newest value among the
    company's records, ties going to the smallest row key; ``disputed`` names the fields in which the records differ.
    A record's cells are combined first and companies second, both within tasks before any shuffle.
    """
    places = {"object_key": "objects", "from_key": "objects", **dict.fromkeys(fields, "meta")}
    here = {c: (F.col("family") == family) & (F.col("qualifier") == c) for c, family in places.items()}
    newest = [F.max(F.when(cell, F.struct("ts", "value"))).alias(c) for c, cell in here.items()]
    rows = company_cells.where(reduce(or_, here.values())).groupBy("row_key").agg(*newest).where("object_key IS NOT NULL")
    texts = {c: F.nullif(decode_utf8(f"{c}.value"), F.lit("")) for c in places if c != "object_key"}
    dated = [
        F.when(texts[c].isNotNull(), F.struct((-F.col(f"{c}.ts")).alias("age"), "row_key", texts[c].alias("value"))).alias(c)
        for c in fields
    ]
    records = rows.select(decode_utf8("object_key.value").alias("object_key"), texts["from_key"].alias("source"), *dated)
    differ = [F.when(F.min(f"{c}.value") != F.max(f"{c}.value"), F.lit(c)) for c in sorted(fields)]
    return records.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        *[F.min(c)["value"].alias(c) for c in fields],
        F.array_compact(F.array(*differ)).alias("disputed"),
    )


def company_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """The source records of each canonical company merged into one, the newest value of each field winning."""
    return golden_records(table_from_folder(spark, folder, "company_cells"))


def changed_edges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Edges of ``after`` that ``before`` lacks (``inserted``) or holds with other values (``updated``)."""
    values = [c for c in after.columns if c != "row_key"]
    old = before.select("row_key", F.struct(*values).alias("old"))
    change = F.when(F.col("old").isNull(), F.lit("inserted")).otherwise(F.lit("updated"))
    joined = after.join(old, "row_key", "left").where(~F.struct(*values).eqNullSafe(F.col("old")))
    return joined.select("row_key", change.alias("change"), *values)


def edge_incremental_load(
    spark: SparkSession, folder: str, since: int = 1522540800000, target: str | None = None
) -> DataFrame:
    """Bring the officer edge table up to date with the cells stored after ``since``; the changed edges.

    Only edges with a newer cell are made again; the others are taken from the
    table as it was. Under ``target``, ``before`` holds the table of the last
    load, ``edges`` the table after this one, and ``loaded`` the highest ts
    it covers: the next load's ``since``.
    """
    target = target or new_work_dir(spark, "officer-edges")
    cells = table_from_folder(spark, folder, "officer_cells")
    officer_edges(cells.where(F.col("ts") <= since), with_role=True).write.parquet(f"{target}/before")
    before = spark.read.parquet(f"{target}/before")
    touched = cells.where((F.col("family") == EDGE_FAMILY) & (F.col("ts") > since)).select("row_key").distinct()
    touched = materialize(touched, "touched-edges")
    renewed = materialize(officer_edges(cells.join(touched, "row_key", "left_semi"), with_role=True), "renewed-edges")
    before.join(touched, "row_key", "left_anti").unionByName(renewed).write.parquet(f"{target}/edges")
    cells.agg(F.max("ts").alias("since")).write.parquet(f"{target}/loaded")
    return changed_edges(before, renewed)
