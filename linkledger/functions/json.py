"""JSON line expressions, evaluated in the JVM with Spark's variant type.

``try_parse_json`` parses text into a variant and returns null for text that
does not start with a JSON value or that repeats a field name in an object. It
ignores what follows that value, so a line is parsed inside an array whose
last element is the line's own hash: only a line that is one value leaves both in place. A line
is an *object line* when it parses and its first non-blank character is
``{``. Field values are read with ``try_variant_get``, which never throws.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_parsed_line(lines: DataFrame, line: str = "line", name: str = "v") -> DataFrame:
    """``lines`` with the parsed line as a variant, null when it is not valid JSON.

    The parse stands in a generator. Filters and projections are not moved below one, so
    every line is parsed once, however often later steps use the value.
    """
    mark = F.xxhash64(F.col(line))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(","), mark.cast("string"), F.lit("]")))
    once = lines.select("*", F.inline_outer(F.array(F.struct(pair.alias("_pair"), mark.alias("_mark")))))
    whole = F.try_variant_get("_pair", "$[1]", "long") == F.col("_mark")
    return once.withColumn(name, F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair", "_mark")


def is_object_line(line: str | Column, parsed: str | Column) -> Column:
    """True when the line parsed and holds a JSON object (blanks around it allowed)."""
    return _col(parsed).isNotNull() & _col(line).rlike(r"^\s*\{")


def field_text(parsed: str | Column, field: str) -> Column:
    """A top-level field as text (numbers and booleans as their JSON text); null when absent."""
    return F.try_variant_get(_col(parsed), f"$['{field}']", "string")


def json_type(v: str | Column) -> Column:
    """JSON type name of a variant value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(_col(v))
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


_NAME_OR_OBJECT = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<")


def inferred_type(variant_schema: str) -> T.DataType:
    """Turn a ``schema_of_variant_agg`` result into the Spark type to read the values with.

    Whole numbers become BIGINT, or a decimal where they need more digits, and
    fractional ones DOUBLE; a field whose values disagree in type (VARIANT) or
    are all null is read as STRING.
    """
    ddl = _NAME_OR_OBJECT.sub(lambda m: "STRUCT<" if m.group() == "OBJECT<" else m.group(), variant_schema)
    return _readable(T.DataType.fromDDL(ddl))


def _readable(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _readable(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_readable(t.elementType))
    if isinstance(t, T.DecimalType):
        return T.DoubleType() if t.scale else T.LongType() if t.precision <= 18 else t
    if isinstance(t, T.IntegralType):
        return T.LongType()
    if isinstance(t, T.FractionalType):
        return T.DoubleType()
    return t if isinstance(t, T.BooleanType) else T.StringType()
