"""Graph jobs: who is one person, which companies share officers, and who weighs most.

Person merging starts from merge edges: persons linked directly or through a
chain of merge edges are one person. The officer graph links persons to the
companies they serve; its components show which companies share officers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.documents import doc_upsert_merge
from linkledger.operators.embedding import core_numbers, interlocks
from linkledger.operators.graph import connected_components
from linkledger.operators.influence import influence_rank
from linkledger.plans.edges import merge_edge_objects
from linkledger.plans.wide_column import linked_officer_edges, officer_edges
from linkledger.session import materialize, new_work_dir
from linkledger.sources.collection import DocumentCollection
from linkledger.sources.tables import table_from_folder


def merge_links(lines: DataFrame) -> DataFrame:
    """``[a, b]`` for object lines whose ``_from`` and ``_to`` are both non-null strings."""
    objs = merge_edge_objects(lines)

    def text(field: str):
        raw = F.try_variant_get("v", f"$['{field}']", "variant")
        return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))

    links = objs.select(text("_from").alias("a"), text("_to").alias("b"))
    return links.where(F.col("a").isNotNull() & F.col("b").isNotNull())


def person_merge_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every person named in a merge link with its component (smallest name) and component size."""
    return connected_components(merge_links(table_from_folder(spark, folder, "merge_edge_lines")))


def enterprise_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every person and company of the current officer graph with its component and size."""
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells"))
    return connected_components(edges.select(F.col("person").alias("a"), F.col("company").alias("b")))


def merged_officer_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Current officer edges between merged persons and companies, repeats collapsed.

    A person is the smallest name among those its merge links reach. Per
    person and company: ``edges`` behind it, the ``persons`` merged into it
    and their distinct ``roles``, sorted.
    """
    components = connected_components(merge_links(table_from_folder(spark, folder, "merge_edge_lines")))
    merged = materialize(components.select(F.col("node").alias("from_key"), "component"), "merged-persons")
    edges = officer_edges(table_from_folder(spark, folder, "officer_cells"), with_role=True).where(
        F.col("from_key").isNotNull() & F.col("to_key").isNotNull()
    )
    named = edges.join(merged, "from_key", "left").withColumn("person", F.coalesce("component", "from_key"))
    return named.groupBy("person", F.col("to_key").alias("company")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct("from_key").alias("persons"),
        F.array_sort(F.collect_set("role")).alias("roles"),
    )


def merge_person_documents(docs: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the documents ``[id, doc]`` of persons that ``links`` ``[a, b]`` connect.

    Documents of one component merge field by field in descending id order,
    so the smallest id survives and its own fields win. Returns the merged
    documents ``[id, doc, merged]``, with the number of documents in each, and
    the retired ids ``[retired_id, id]``.

    The order comes from one distributed sort of the connected documents:
    ids given after it increase with the sort, so no component is gathered in one task.
    """
    components = connected_components(links).select("node", "component")
    name = F.concat(F.lit("Person/"), F.col("id"))
    placed = docs.join(components, name == F.col("node"), "left").select(
        F.col("id").alias("own_id"), "doc", F.coalesce("component", name).alias("component")
    )
    placed = materialize(placed, "placed-documents")
    groups = materialize(
        placed.groupBy("component").agg(F.min("own_id").alias("id"), F.count(F.lit(1)).alias("merged")), "person-groups"
    )
    placed = placed.join(groups, "component")
    several = placed.where("merged > 1").orderBy(F.desc("own_id"))
    writes = materialize(
        several.select("id", "own_id", F.monotonically_increasing_id().alias("seq"), F.parse_json("doc").alias("doc")),
        "merge-writes",
    )
    merged = doc_upsert_merge(None, writes.select("id", "seq", "doc")).join(groups.select("id", "merged"), "id")
    alone = placed.where("merged = 1").select("id", "doc", "merged")
    retired = writes.where("own_id <> id").select(F.col("own_id").alias("retired_id"), "id")
    return alone.unionByName(merged), retired


def person_merge_apply(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the person merges to the stored documents: one document per group of linked persons.

    Under ``target``, the merged collection is written to ``documents`` as a
    new complete snapshot and the map of retired ids to ``retired``.
    """
    target = target or new_work_dir(spark, "merged-persons")
    docs = table_from_folder(spark, folder, "stored_docs").select("id", "doc")
    merged, retired = merge_person_documents(docs, merge_links(table_from_folder(spark, folder, "merge_edge_lines")))
    merged = materialize(merged, "merged-documents")
    retired.write.parquet(f"{target}/retired")
    DocumentCollection(spark, f"{target}/documents").publish(merged, ["person-merges"])
    return merged


def graph_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and companies of the current officer graph with their links and their weight in it."""
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells"))
    return influence_rank(edges.select(F.col("person").alias("a"), F.col("company").alias("b")))


def merge_candidates(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Links between persons of one name who serve the same company.

    ``docs`` are person documents ``[id, doc]``, ``edges`` are ``[person, company]``. Each person of a
    company and name is linked to the smallest one there, so a group of ``n`` gives ``n - 1`` links
    and never its pairs. ``companies`` counts the companies behind a link.
    """
    name = F.try_variant_get(F.parse_json("doc"), "$.name", "variant")
    text = F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string"))
    named = docs.select(F.concat(F.lit("Person/"), "id").alias("person"), text.alias("name")).where("name <> ''")
    members = materialize(edges.select("person", "company").distinct().join(named, "person"), "named-officers")
    # As a table, the groups can meet a company with very many officers in several tasks.
    groups = members.groupBy("company", "name").agg(F.min("person").alias("first"), F.max("person").alias("last"))
    groups = materialize(groups.where("first <> last").drop("last"), "namesakes")
    links = members.join(groups, ["company", "name"]).where("person <> first")
    return links.groupBy(F.col("person").alias("object_from"), F.col("first").alias("object_to"), "name").agg(
        F.countDistinct("company").alias("companies")
    )


def person_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge links to propose between persons with equal names at the same company."""
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells"))
    return merge_candidates(table_from_folder(spark, folder, "stored_docs"), edges)


def officer_graph_core(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and companies of the current officer graph with their links and core number."""
    edges = linked_officer_edges(table_from_folder(spark, folder, "officer_cells"))
    return core_numbers(edges.select(F.col("person").alias("a"), F.col("company").alias("b")))


def interlocking_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose officers also serve together elsewhere, with their officers and interlocks."""
    return interlocks(linked_officer_edges(table_from_folder(spark, folder, "officer_cells")))
