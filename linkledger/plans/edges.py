"""Edge loads into the date/hour partitioned edge table, and their audits.

Two edge sources feed the table:

* officer edges from the wide-column ``officer_cells`` table: newest
  ``relationships`` cells per row key, decoded, with synthetic partitions
  hashed from the row key;
* person merge edges from JSON lines (``merge_edge_lines``): one edge per
  object line, with partitions taken from the edge's own ``ctime``.

Loads append (or overwrite) through the catalog and then audit the table:
rows per ``(p_date, p_hour)``. The audit reads the table after the write has
committed, so it also counts rows of earlier loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger.functions.json import field_text, inferred_type, is_object_line, with_parsed_line
from linkledger.operators import cells as cell_ops
from linkledger.operators import partitions as ops
from linkledger.session import materialize, new_work_dir, unique_table_name
from linkledger.sources.tables import table_from_folder

OFFICER_QUALIFIERS = ["object_key", "from_key", "to_key"]
OFFICER_RENAME = {
    "object_key": "object_key",
    "from_key": "object_from",
    "to_key": "object_to",
    "ctime": "ctime",
    "p_date": "p_date",
    "p_hour": "p_hour",
}
MERGE_FIELDS = ["object_key", "_from", "_to", "ctime"]


# --- edge sources ---------------------------------------------------------------------------


def officer_edge_rows(officer_cells: DataFrame, family: str = "relationships") -> DataFrame:
    """Officer edges with synthetic partitions, in edge-table columns.

    Only the three endpoint qualifiers of ``family`` are scanned; a row key
    with none of them is not an edge.
    """
    edges = cell_ops.cell_scan_columns(officer_cells, [(family, q, q) for q in OFFICER_QUALIFIERS])
    return ops.edge_rename(ops.synthetic_time_partition(edges, "row_key"), OFFICER_RENAME)


def merge_edge_objects(lines: DataFrame) -> DataFrame:
    """Object lines of a JSON-lines table with their parsed variant: ``[line_id, line, v]``."""
    return with_parsed_line(lines.select("line_id", "line")).where(is_object_line("line", "v"))


def merge_edge_rows(lines: DataFrame) -> DataFrame:
    """Merge edges in edge-table columns, partitions (text) from each edge's own ``ctime``."""
    objs = merge_edge_objects(lines)
    edges = objs.select(
        field_text("v", "object_key").alias("object_key"),
        field_text("v", "_from").alias("object_from"),
        field_text("v", "_to").alias("object_to"),
        field_text("v", "ctime").alias("ctime"),
    )
    return ops.event_time_partition(edges, "ctime", as_text=True)


def json_scan_inferred(
    lines: DataFrame, leading: Sequence[str] = (), types: Mapping[str, T.DataType] | None = None
) -> DataFrame:
    """Object lines as a table whose columns are inferred from the data.

    The schema is the union of all fields seen, computed in one aggregate
    pass (``schema_of_variant_agg``, merged across partitions); only the
    schema text, whose size depends on the fields and not on the rows,
    reaches the driver. Whole numbers are read as BIGINT, others as DOUBLE;
    ``types`` fixes the type of known fields whatever values they hold. Columns
    named in ``leading`` come first, the rest in schema order.
    """
    objs = merge_edge_objects(lines)
    inferred = objs.agg(F.schema_of_variant_agg("v").alias("s")).first()["s"]
    fields = inferred_type(inferred or "OBJECT<>").fields
    schema = T.StructType([T.StructField(f.name, (types or {}).get(f.name, f.dataType)) for f in fields])
    typed = objs.select(F.from_json("line", schema).alias("r"))
    first = [c for c in leading if c in schema.names]
    rest = [c for c in schema.names if c not in first]
    return typed.select(*[F.col("r").getField(c).alias(c) for c in first + rest])


def union_sources(officer_cells: DataFrame, merge_lines: DataFrame) -> DataFrame:
    """Officer and merge edges stacked under common column names, tagged by ``source``."""
    officers = officer_edge_rows(officer_cells).select(
        "object_key", "object_from", "object_to", F.lit("cells").alias("source")
    )
    merges = merge_edge_rows(merge_lines).select(
        "object_key", "object_from", "object_to", F.lit("json").alias("source")
    )
    return officers.unionByName(merges)


# --- loads ----------------------------------------------------------------------------------


def partition_audit(table_or_df: DataFrame) -> DataFrame:
    """Rows per partition, sorted by partition (as text, nulls first)."""
    return ops.sort_by_partition(ops.partition_counts(table_or_df))


def append_and_audit(
    spark: SparkSession,
    edges: Sequence[DataFrame],
    table: str,
    location: str,
    drop_after: bool = False,
) -> DataFrame:
    """Append edge sets to the partitioned table (created when missing), then audit it.

    The audit is taken after every append has committed. When the table is
    to be dropped, the audit is first written to the shared folder, since a
    lazy audit would otherwise read a table that no longer exists.
    """
    ops.create_edge_table(spark, table, location)
    columns = spark.table(table).columns
    ops.partitioned_append(reduce(DataFrame.unionByName, [df.select(*columns) for df in edges]), table)
    audit = ops.partition_counts(spark.table(table))
    if drop_after:
        audit = materialize(audit, "edge-audit")
        ops.staging_table_drop(spark, table)
    return audit


def edge_etl(
    spark: SparkSession,
    officer_cells: DataFrame,
    table: str,
    location: str,
    family: str = "relationships",
    drop_after: bool = False,
) -> DataFrame:
    """Load officer edges from cells into the partitioned table by append, and audit it."""
    return append_and_audit(spark, [officer_edge_rows(officer_cells, family)], table, location, drop_after)


def union_edge_load(
    spark: SparkSession, officer_cells: DataFrame, merge_lines: DataFrame, table: str, location: str
) -> DataFrame:
    """Append officer edges and merge edges to the partitioned table, then audit it."""
    edges = [officer_edge_rows(officer_cells), merge_edge_rows(merge_lines)]
    return append_and_audit(spark, edges, table, location)


def overwrite_edges(spark: SparkSession, edges: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the partitioned table with ``edges`` and read it back through the catalog."""
    cols = ops.EDGE_COLUMNS + ops.PARTITION_COLUMNS
    ops.partitioned_overwrite(edges.select(*cols), table, location)
    return spark.table(table).select(*cols)


# --- jobs over a table folder ---------------------------------------------------------------


def partition_audit_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the existing edge table ``crm_edges``: rows per partition, sorted."""
    return partition_audit(table_from_folder(spark, folder, "crm_edges"))


def edge_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date of ``crm_edges``: partitions, rows, largest and smallest, hottest hour.

    Ties for the hottest hour go to the smallest hour text, a null hour last.
    """
    counts = ops.partition_counts(table_from_folder(spark, folder, "crm_edges"))
    order = F.struct((-F.col("cnt")).alias("c"), F.col("p_hour").isNull().alias("n"), F.col("p_hour").alias("h"))
    return counts.groupBy("p_date").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("cnt").cast("bigint").alias("total_rows"),
        F.max("cnt").alias("max_rows"),
        F.min("cnt").alias("min_rows"),
        F.min_by("p_hour", order).alias("hottest_hour"),
    )


def synthetic_time_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Officer edges with partitions hashed from the row key: ``[row_key, ctime, p_date, p_hour]``."""
    cells = table_from_folder(spark, folder, "officer_cells")
    edges = cell_ops.cell_scan_columns(cells, [("relationships", q, q) for q in OFFICER_QUALIFIERS])
    return ops.synthetic_time_partition(edges, "row_key").select("row_key", "ctime", "p_date", "p_hour")


def edge_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Officer edges in edge-table columns, ``from_key``/``to_key`` renamed ``object_from``/``object_to``."""
    return officer_edge_rows(table_from_folder(spark, folder, "officer_cells"))


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Officer edges with synthetic partitions named as a temporary view and selected in SQL.

    The SQL renames the endpoints into the edge table's columns, as an
    ``INSERT ... SELECT`` from such a view would.
    """
    cells = table_from_folder(spark, folder, "officer_cells")
    edges = cell_ops.cell_scan_columns(cells, [("relationships", q, q) for q in OFFICER_QUALIFIERS])
    view = unique_table_name("officer_edges")
    ops.synthetic_time_partition(edges, "row_key").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT object_key, from_key AS object_from, to_key AS object_to, ctime, p_date, p_hour FROM {view}"
    )


def partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ``(p_date, p_hour)`` of the existing edge table, unsorted."""
    return ops.partition_counts(table_from_folder(spark, folder, "crm_edges"))


def json_scan_inferred_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge edge lines read as a table with an inferred schema."""
    lines = table_from_folder(spark, folder, "merge_edge_lines")
    return json_scan_inferred(lines, leading=MERGE_FIELDS, types={"score": T.DoubleType()})


def event_time_partition_of_merge_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge edges renamed, with typed ``p_date``/``p_hour`` from their own time."""
    lines = table_from_folder(spark, folder, "merge_edge_lines")
    objs = merge_edge_objects(lines)
    edges = objs.select(
        field_text("v", "object_key").alias("object_key"),
        field_text("v", "_from").alias("object_from"),
        field_text("v", "_to").alias("object_to"),
        field_text("v", "ctime").alias("ctime"),
    )
    return ops.event_time_partition(edges, "ctime")


def union_sources_of_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Officer edges from cells and merge edges from JSON lines, stacked."""
    return union_sources(
        table_from_folder(spark, folder, "officer_cells"),
        table_from_folder(spark, folder, "merge_edge_lines"),
    )


def json_edge_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load merge edges into a new partitioned table by overwrite and read it back.

    The lines are read with the schema inferred from them, the edge's own fields as text.
    """
    text = dict.fromkeys(MERGE_FIELDS, T.StringType())
    rows = json_scan_inferred(table_from_folder(spark, folder, "merge_edge_lines"), types=text)
    absent = {c: F.lit(None).cast("string") for c in MERGE_FIELDS if c not in rows.columns}
    edges = rows.withColumns(absent).select(
        "object_key", F.col("_from").alias("object_from"), F.col("_to").alias("object_to"), "ctime"
    )
    table = unique_table_name("merge_edges")
    partitioned = ops.event_time_partition(edges, "ctime", as_text=True)
    return overwrite_edges(spark, partitioned, table, new_work_dir(spark, table))


def merge_edge_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merge edges (nulls equal) with how often each was sent and its first line."""
    objs = merge_edge_objects(table_from_folder(spark, folder, "merge_edge_lines"))
    triples = objs.select(
        field_text("v", "object_key").alias("object_key"),
        field_text("v", "_from").alias("from_key"),
        field_text("v", "_to").alias("to_key"),
        "line_id",
    )
    return triples.groupBy("object_key", "from_key", "to_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_seq")
    )
