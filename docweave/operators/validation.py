"""Validating raw JSON documents and turning valid ones into typed rows.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so type
checks and field extraction are built-in JVM expressions: no Python runs per
line. A body is checked against the strict document schema:

* ``id``, ``title``, ``description``: a string or null, else ``not_string``;
* ``imdb_rating``: a number, null, or a string holding a decimal number,
  else ``not_float``;
* the people lists and the other lists: an array or null, else ``not_list``;
* a top-level key outside the eleven document fields, or a key other than
  ``id`` and ``name`` inside a people object, is an ``unknown_field``;
* a body that is not one JSON object is ``not_json`` (field ``$``).

Missing fields and NULLs are accepted, and so are the element types of lists.
A batch (``batch_id``) may be written only when none of its lines has a
problem; a rejected batch writes nothing and all its lines are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.schemas import DOCUMENT_COLUMNS, NAMES_LISTS, PEOPLE_LISTS

STRING_FIELDS = ("id", "title", "description")
FLOAT_FIELD = "imdb_rating"
LIST_FIELDS = ("genres",) + PEOPLE_LISTS + NAMES_LISTS
PERSON_KEYS = ("id", "name")
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
NOT_JSON_FIELD = "$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def allow_duplicate_keys(spark) -> None:
    """JSON objects that repeat a key keep its last value, as JSON readers commonly do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_bodies(batches: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, NULL when not JSON) and ``is_object``."""
    allow_duplicate_keys(batches.sparkSession)
    # The parser stops after the first value. Inside a list that ends with the body's own
    # hash, text after the object moves or spoils that last element.
    ending = F.xxhash64("body")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), ending.cast("string"), F.lit("]")))
    whole = F.try_variant_get(F.col("listed"), "$[1]", "bigint") == ending
    doc = F.when(whole, F.try_variant_get(F.col("listed"), "$[0]", "variant"))
    return batches.withColumn("listed", listed).withColumn("doc", doc).drop("listed").withColumn(
        "is_object", F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    )


def _field(name: str) -> Column:
    return F.try_variant_get(F.col("doc"), f"$.{name}", "variant")


def _type(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def _problem(field: str, problem: str, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem")))


def _decimal_text(name: str) -> Column:
    """The value of a string field that holds a decimal number, else NULL."""
    text = F.trim(F.try_variant_get(F.col("doc"), f"$.{name}", "string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _is_number(t: Column) -> Column:
    return t.isin(list(NUMBER_TYPES)) | t.startswith("DECIMAL")


def _keys(obj: Column) -> Column:
    """Keys of a JSON object value; NULL for any other value."""
    return F.json_object_keys(F.to_json(obj))


def _prefixer(prefix: str):
    return lambda k: F.concat(F.lit(prefix), k)


def undeclared_paths(doc: Column | None = None) -> Column:
    """Array of undeclared keys: top-level keys, and ``list.key`` inside people objects."""
    doc = F.col("doc") if doc is None else doc
    top = F.filter(F.coalesce(_keys(doc), F.array().cast("array<string>")),
                   lambda k: ~k.isin(list(DOCUMENT_COLUMNS)))
    nested = []
    for lst in PEOPLE_LISTS:
        elems = F.coalesce(F.try_variant_get(doc, f"$.{lst}", "array<variant>"), F.array().cast("array<variant>"))
        keys = F.flatten(F.transform(elems, lambda e: F.coalesce(_keys(e), F.array().cast("array<string>"))))
        nested.append(F.transform(F.filter(keys, lambda k: ~k.isin(list(PERSON_KEYS))), _prefixer(f"{lst}.")))
    return F.array_distinct(F.concat(top, *nested))


def line_problems(batches: DataFrame) -> DataFrame:
    """(line_id, batch_id, doc_id, field, problem): one row per distinct problem of a line."""
    parsed = parse_bodies(batches)
    checks = []
    for f in STRING_FIELDS:
        t = _type(f)
        checks.append(_problem(f, "not_string", t.isNotNull() & ~t.isin("STRING", "VOID")))
    t = _type(FLOAT_FIELD)
    checks.append(_problem(
        FLOAT_FIELD, "not_float",
        t.isNotNull() & ~(t == "VOID") & ~_is_number(t) & ~((t == "STRING") & _decimal_text(FLOAT_FIELD).isNotNull()),
    ))
    for f in LIST_FIELDS:
        t = _type(f)
        checks.append(_problem(f, "not_list", t.isNotNull() & ~(t == "VOID") & ~t.startswith("ARRAY")))
    typed = F.filter(F.array(*checks), lambda p: p.isNotNull())
    unknown = F.transform(undeclared_paths(), lambda k: F.struct(k.alias("field"), F.lit("unknown_field").alias("problem")))
    not_json = F.array(F.struct(F.lit(NOT_JSON_FIELD).alias("field"), F.lit("not_json").alias("problem")))
    problems = F.when(F.col("is_object"), F.concat(typed, unknown)).otherwise(not_json)
    doc_id = F.when(_type("id") == "STRING", F.try_variant_get(F.col("doc"), "$.id", "string"))
    out = parsed.select(
        "line_id", "batch_id", F.when(F.col("is_object"), doc_id).alias("doc_id"),
        F.explode(F.array_distinct(problems)).alias("p"),
    )
    return out.select("line_id", "batch_id", "doc_id", "p.field", "p.problem")


def strict_schema(batches: DataFrame) -> DataFrame:
    """(line_id, path) for each undeclared key of a JSON object body."""
    parsed = parse_bodies(batches).where(F.col("is_object"))
    return parsed.select("line_id", F.explode(undeclared_paths()).alias("path"))


def batch_verdicts(batches: DataFrame, problems: DataFrame) -> DataFrame:
    """(batch_id, lines, invalid_lines, accepted) for every batch."""
    bad = problems.select("line_id").distinct().withColumn("__bad", F.lit(1))
    per_line = batches.select("line_id", "batch_id").join(bad, "line_id", "left")
    return per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("__bad").alias("invalid_lines"),
    ).withColumn("accepted", F.col("invalid_lines") == 0)


def quarantine(batches: DataFrame, problems: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every line of a rejected batch, with its sorted 'field:problem' reasons ([] when valid)."""
    rejected = verdicts.where(~F.col("accepted")).select("batch_id")
    lines = batches.join(rejected, "batch_id", "left_semi").select("line_id", "batch_id", "body")
    reasons = problems.groupBy("line_id").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "field", "problem"))).alias("reasons")
    )
    out = lines.join(reasons, "line_id", "left")
    return out.select("line_id", "batch_id", "body",
                      F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))


def _people(name: str) -> Column:
    elems = F.try_variant_get(F.col("doc"), f"$.{name}", "array<variant>")
    return F.transform(elems, lambda e: F.try_variant_get(e, "$", "struct<id:string,name:string>"))


def typed_documents(parsed: DataFrame) -> DataFrame:
    """The eleven document columns of parsed valid bodies; absent fields are NULL."""
    cols = {
        "id": F.try_variant_get(F.col("doc"), "$.id", "string"),
        "title": F.try_variant_get(F.col("doc"), "$.title", "string"),
        "description": F.try_variant_get(F.col("doc"), "$.description", "string"),
        "imdb_rating": F.when(_is_number(_type(FLOAT_FIELD)),
                              F.try_variant_get(F.col("doc"), f"$.{FLOAT_FIELD}", "double")).otherwise(_decimal_text(FLOAT_FIELD)),
        "genres": F.try_variant_get(F.col("doc"), "$.genres", "array<string>"),
    }
    for lst in PEOPLE_LISTS:
        cols[lst] = _people(lst)
    for names in NAMES_LISTS:
        cols[names] = F.try_variant_get(F.col("doc"), f"$.{names}", "array<string>")
    return parsed.select(*[c for c in parsed.columns if c not in ("doc", "is_object", "body")],
                         *[cols[c].alias(c) for c in DOCUMENT_COLUMNS])


def accepted_documents(batches: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents of accepted batches with ``batch_id`` and ``line_id``; lines without an id are skipped."""
    accepted = verdicts.where(F.col("accepted")).select("batch_id")
    lines = batches.join(accepted, "batch_id", "left_semi")
    docs = typed_documents(parse_bodies(lines))
    return docs.where(F.col("id").isNotNull())


def last_applied(docs: DataFrame) -> DataFrame:
    """Per id, the document applied last: greatest (batch_id, line_id).

    ``max_by`` is aggregated partially before the shuffle, so an id that
    recurs in many batches costs one row per task, not one row per line.
    """
    order = F.struct("batch_id", "line_id")
    doc = F.struct(*DOCUMENT_COLUMNS)
    latest = docs.groupBy("id").agg(F.max_by(doc, order).alias("d"))
    return latest.select(*[F.col(f"d.{c}").alias(c) for c in DOCUMENT_COLUMNS])
