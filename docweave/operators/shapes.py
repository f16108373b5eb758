"""Which fields and types raw JSON documents hold, and where a new one first appears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.validation import NOT_JSON_FIELD, parse_bodies
from docweave.session import written

_FOUND = "array<struct<path: string, type: string>>"
_OPEN = "array<struct<path: string, type: string, value: variant>>"


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (
        F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean").when(name == "VOID", "null").otherwise("number")
    )


def _part(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), _json_type(value).alias("type"), value.alias("value"))


def _parts(outer: Column) -> Column:
    """The direct parts of an object or a list, each with its path."""
    path, value = outer["path"], outer["value"]
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    below = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.when(
        outer["type"] == "object", F.transform(fields, lambda f: _part(F.concat(below, f["key"]), f["value"]))
    ).otherwise(F.transform(elements, lambda e: _part(F.concat(path, F.lit("[]")), e)))


def document_shapes(batches: DataFrame) -> DataFrame:
    """``batch_id``, ``path``, ``type``, ``lines`` and ``is_new``, one row per path and type found in a batch.

    A path joins keys by ``.`` and marks list elements by ``[]``. Bodies are opened one level at a time, as many levels
    as the deepest one has. A line counts once per path and type; a body that is no JSON object counts as ``not_json``
    at ``$``. ``is_new`` marks what no earlier batch held.
    """
    whole = F.array(F.struct(F.lit("").alias("path"), F.lit("object").alias("type"), F.col("doc").alias("value")))
    not_json = F.array(F.struct(F.lit(NOT_JSON_FIELD).alias("path"), F.lit("not_json").alias("type")))
    lines = parse_bodies(batches).select(
        "batch_id",
        F.when(F.col("is_object"), F.array().cast(_FOUND)).otherwise(not_json).alias("found"),
        F.when(F.col("is_object"), whole).otherwise(F.array().cast(_OPEN)).alias("open"),
    )
    while True:
        lines = lines.select("batch_id", "found", F.flatten(F.transform("open", _parts)).alias("parts"))
        shapes = F.transform("parts", lambda p: F.struct(p["path"].alias("path"), p["type"].alias("type")))
        nested = F.filter("parts", lambda p: p["type"].isin("object", "array"))
        lines = written(lines.select("batch_id", F.array_union("found", shapes).alias("found"), nested.alias("open")), "shapes")
        if lines.where(F.size("open") > 0).isEmpty():
            break
    counts = lines.select("batch_id", F.inline("found")).groupBy("batch_id", "path", "type").agg(F.count(F.lit(1)).alias("lines"))
    counts = written(counts, "shape-counts")
    first = counts.groupBy("path", "type").agg(F.min("batch_id").alias("first"))
    return counts.join(first, ["path", "type"]).select(
        "batch_id", "path", "type", "lines", (F.col("batch_id") == F.col("first")).alias("is_new")
    )
