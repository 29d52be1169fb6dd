"""Document operators: validate JSON lines, then store them by key.

A document line is *accepted* when it parses as one JSON object (blanks
around it allowed) with no repeated field name, and its ``_key`` is a
non-null string or number; the id is the string, or the number's text, so
``7`` and ``"7"`` name one document. Other lines are rejected as
``malformed`` (not such an object) or ``missing_key``.

Writes are ordered by a sequence fixed at the scan (``seq``); every write
ranks above the stored document it applies to, unless the stored rows carry
the ``seq`` of the line they came from. Two ways of storing:

* replacement (``doc_replace_by_key``): the newest write wins whole;
* partial upsert (``doc_upsert_merge``): fields merge recursively: omitted
  fields stay, an object written over an object merges, anything else
  (scalar, array, null) replaces whole, and an explicit null is kept.

The upsert is computed level by level over *nodes* ``(id, path, rank,
value)``, one per field of each write at each depth, without ever gathering
a document's writes in one place:

1. per ``(id, path)`` the winner is ``max_by(value, rank)`` and the
   *barrier* is the newest rank whose value is not an object (both are
   partial aggregates, so a hot id is combined on the map side);
2. only objects written after the barrier pass their fields down a level
   (a join of the fields with the barriers, which adaptive execution splits
   when one id is hot);
3. the result is rebuilt from the deepest level up: a path with surviving
   children becomes the object of them, any other path keeps its winner.

Documents are objects, so the root never holds a barrier: the levels start
at the top-level fields and the root is assembled from them at the end,
which spares a shuffle of whole documents.

The nodes of each level are written as a table under the shared folder
(``spark.checkpoint.dir``), so the plan of one level never carries the
lineage of all earlier ones and a lost executor only costs the current level.
The write also counts the level's non-empty objects, so the loop stops
without a separate job once no node has children. The per-level aggregates
are tables too: the next level and the rebuild, whose plan is one join per
level, read them, and no cache takes the memory that sorts need.

Node values are JSON text. A parsed value carries the names of all fields of
its document, which would be most of what each level sorts and shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger.functions.json import is_object_line, with_parsed_line
from linkledger.session import materialize, materialize_observed

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
NUMBER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# Longest text the JSON parser takes as one string. A longer line that fails to parse may be valid.
PARSER_MAX_CHARS = 20_000_000


def _double_text(number: Column, written: Column) -> Column:
    """Decimal text of a number parsed as a double: one written with an exponent or very many digits."""
    whole = number.try_cast("decimal(38,0)")
    return (
        F.when(written.rlike(r"^-?[0-9]+\z"), written)
        .when(whole.cast("double") == number, whole.cast("string"))
        .otherwise(number.cast("string"))
    )


def _key_text(v: Column, key: str) -> tuple[Column, Column]:
    """(id text, key-is-number) of a parsed object's key field; id null when unusable."""
    raw = F.try_variant_get(v, f"$['{key}']", "variant")
    kind = F.schema_of_variant(raw)
    is_number = kind.isin(*NUMBER_SCHEMAS) | kind.startswith("DECIMAL")
    usable = (kind == "STRING") | is_number
    double_text = _double_text(F.try_variant_get(raw, "$", "double"), F.get_json_object("line", f"$['{key}']"))
    text = F.when(kind == "DOUBLE", double_text).when(usable, F.try_variant_get(raw, "$", "string"))
    return text, F.coalesce(is_number & usable, F.lit(False))


def parse_document_lines(lines: DataFrame, key: str = "_key") -> DataFrame:
    """Validate lines ``[seq, src_file, line]``.

    Adds ``status`` (accepted, malformed, missing_key), ``id`` (accepted lines
    only), ``numeric_key``, ``n_fields`` (top-level fields of objects) and
    ``doc`` (the parsed object, accepted lines only). A line that does not
    parse and is longer than the parser takes raises an error naming its
    ``seq``, since it may be valid.
    """
    parsed = with_parsed_line(lines)
    obj = is_object_line("line", "v")
    key_text, numeric = _key_text(F.col("v"), key)
    fields = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    too_long = F.concat(F.lit("document line "), F.col("seq").cast("string"), F.lit(" is longer than the JSON parser takes"))
    status = F.when(~obj & (F.length("line") > PARSER_MAX_CHARS), F.raise_error(too_long)).when(~obj, F.lit(MALFORMED)).when(key_text.isNull(), F.lit(MISSING_KEY)).otherwise(
        F.lit(ACCEPTED)
    )
    out = parsed.select(
        "*",
        status.alias("status"),
        F.when(obj, key_text).alias("id"),
        (obj & numeric).alias("numeric_key"),
        F.when(obj, F.size(fields)).alias("n_fields"),
    )
    return out.select(
        *lines.columns,
        "status",
        F.when(F.col("status") == ACCEPTED, F.col("id")).alias("id"),
        "numeric_key",
        "n_fields",
        F.when(F.col("status") == ACCEPTED, F.col("v")).alias("doc"),
    )


def accepted_writes(parsed: DataFrame) -> DataFrame:
    """Accepted lines as writes ``[id, seq, doc]`` (doc a variant object)."""
    return parsed.where(F.col("status") == ACCEPTED).select("id", "seq", "doc")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows ``[seq, src_file, line, reason]`` for every refused line."""
    return parsed.where(F.col("status") != ACCEPTED).select(
        "seq", "src_file", "line", F.col("status").alias("reason")
    )


def load_report(parsed: DataFrame) -> DataFrame:
    """Lines per status: ``[status, cnt]``; the counts sum to the number of lines."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


def require_no_rejects(parsed: DataFrame) -> None:
    """Fail the load when any line was refused (the strict error mode)."""
    bad = parsed.where(F.col("status") != ACCEPTED).select("seq", "status").limit(1).collect()
    if bad:
        raise ValueError(f"document line {bad[0]['seq']} refused: {bad[0]['status']}")


def _ranked(base: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Stored documents and writes as ``[id, rank, doc]``.

    Every write ranks above a stored document without ``seq``; one with ``seq`` ranks as that line.
    """
    seq_type = writes.schema["seq"].dataType
    rank_w = F.struct(F.lit(1).alias("src"), F.col("seq").alias("seq"))
    out = writes.select("id", rank_w.alias("rank"), "doc")
    if base is not None:
        stored_seq = F.col("seq") if "seq" in base.columns else F.lit(None).cast(seq_type)
        rank_b = F.struct(stored_seq.isNotNull().cast("int").alias("src"), stored_seq.alias("seq"))
        out = base.select("id", rank_b.alias("rank"), "doc").unionByName(out)
    return out


def doc_replace_by_key(base: DataFrame | None, writes: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Newest write per id replaces the whole document.

    ``base`` is the stored collection ``[id, doc]`` (JSON text) or None;
    ``writes`` is ``[id, seq, doc]`` (variant). Returns ``[id, doc]`` as text.
    One partial/final ``max_by`` per id: however many writes an id has, each
    task sends at most one candidate per id to the shuffle. ``keep_seq`` adds
    ``seq``, the line of the winning write; given back in ``base``, it lets
    lines that arrive late lose against later ones stored before.
    """
    ranked = _ranked(base, writes.withColumn("doc", F.to_json("doc")))
    won = [F.max("rank")["seq"].alias("seq")] if keep_seq else []
    return ranked.groupBy("id").agg(F.max_by("doc", "rank").alias("doc"), *won)


def doc_upsert_merge(base: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Merge writes into stored documents field by field (see module doc).

    ``base`` is the stored collection ``[id, doc]`` (JSON text) or None;
    ``writes`` is ``[id, seq, doc]`` (variant). Returns ``[id, doc]`` as text.
    Stored documents whose id has no write pass through as they are, without
    being parsed.
    """
    write_ids = writes.select("id").distinct()
    untouched = None
    if base is not None:
        untouched = base.join(write_ids, "id", "left_anti")
        base = base.join(write_ids, "id", "left_semi").select("id", F.parse_json("doc").alias("doc"))
    # Every document is an object, so the root never holds a barrier and is
    # always rebuilt from its fields: the levels start at the top-level
    # fields, and a document without fields leaves one placeholder row.
    top = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
    frontier = (
        _ranked(base, writes)
        .select("id", "rank", F.explode_outer(top).alias("k", "v"))
        .select("id", F.array("k").alias("path"), "rank", F.to_json("v").alias("v"))
    )
    is_object = F.coalesce(F.startswith("v", F.lit("{")), F.lit(False))
    levels: list[DataFrame] = []
    while True:
        nodes, seen = materialize_observed(frontier, "merge-level", {"parents": F.count_if(is_object & (F.col("v") != "{}"))})
        stats = nodes.groupBy("id", "path").agg(
            F.max_by("v", "rank").alias("winner"), F.max(F.when(~is_object, F.col("rank"))).alias("barrier")
        )
        # As a table of its own, it can be joined to a hot document's rows in several tasks.
        stats = materialize(stats, "merge-winners")
        levels.append(stats)
        if not seen["parents"]:
            break
        barriers = stats.where("barrier IS NOT NULL").select("id", "path", "barrier")
        fields = F.try_variant_get(F.parse_json("v"), "$", "map<string,variant>")
        frontier = (
            nodes.where(is_object)
            .join(barriers, ["id", "path"], "left")
            .where(F.col("barrier").isNull() | (F.col("rank") > F.col("barrier")))
            .select("id", "path", "rank", F.explode(fields).alias("k", "v"))
            .select("id", F.concat("path", F.array("k")).alias("path"), "rank", F.to_json("v").alias("v"))
        )

    def children(rows: DataFrame, parent: Column) -> DataFrame:
        entries = F.collect_list(F.struct(F.element_at("path", -1).alias("k"), F.col("value").alias("v")))
        named = F.filter(entries, lambda e: e["k"].isNotNull())
        parsed = F.transform(named, lambda e: F.struct(e["k"].alias("k"), F.parse_json(e["v"]).alias("v")))
        obj = F.to_json(F.to_variant_object(F.map_from_entries(parsed)))
        return rows.groupBy("id", parent.alias("path")).agg(obj.alias("obj"))

    result = levels[-1].select("id", "path", F.col("winner").alias("value"))
    for stats in reversed(levels[:-1]):
        parents = children(result, F.slice("path", 1, F.size("path") - 1))
        joined = stats.join(parents, ["id", "path"], "left")
        result = joined.select("id", "path", F.coalesce(F.col("obj"), F.col("winner")).alias("value"))
    merged = children(result, F.array().cast(T.ArrayType(T.StringType()))).select("id", F.col("obj").alias("doc"))
    if untouched is not None:
        merged = merged.unionByName(untouched.select("id", "doc"))
    return merged
