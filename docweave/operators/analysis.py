"""The ru_en analysis chain and the inverted index, as Spark jobs over a corpus.

Chain: tokenize and lower-case, drop English stop words, Porter stem, strip a
possessive, drop Russian stop words, Snowball Russian stem. Tokenizing and
the English stop filter are built-in expressions; the rest is an Arrow UDF that
stems each distinct token of a batch once. So a token stays in the task that
read its document, and analyzing a corpus needs no shuffle.

Postings hold one row per (field, term, id, element) with its tf. Fields of
people lists (``actors.name``, ``actors.id``, ...) count each list element as a
unit; every other field counts the document as the unit.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, StringType

from docweave.functions.porter import porter_stem
from docweave.functions.russian import russian_stem
from docweave.functions.text import (
    ENGLISH_STOP_WORDS,
    POSSESSIVE_PATTERN,
    RUSSIAN_STOP_WORDS,
    tokens_of,
)
from docweave.schemas import NAMES_LISTS, PEOPLE_LISTS

SCALAR_TEXT_FIELDS = ("title", "description")
TOKENIZED_FIELDS = SCALAR_TEXT_FIELDS + NAMES_LISTS
NESTED_NAME_FIELDS = tuple(f"{p}.name" for p in PEOPLE_LISTS)
ANALYZED_FIELDS = TOKENIZED_FIELDS + NESTED_NAME_FIELDS
NESTED_ID_FIELDS = tuple(f"{p}.id" for p in PEOPLE_LISTS)
KEYWORD_FIELDS = ("id", "genres", "title.raw") + NESTED_ID_FIELDS
INDEXED_FIELDS = ANALYZED_FIELDS + KEYWORD_FIELDS
# Documents whose postings one task counts and sorts at a time.
DOCS_PER_TASK = 10_000
POSTINGS_COLUMNS = ("field", "term", "id", "element", "tf")


def is_element_unit(field: Column) -> Column:
    """True for fields whose unit is one element of a people list."""
    return field.startswith("directors.") | field.startswith("actors.") | field.startswith("writers.")


@pandas_udf(StringType())
def english_stem_udf(tokens: pd.Series) -> pd.Series:
    return tokens.map(porter_stem)


@pandas_udf(StringType())
def russian_stem_udf(terms: pd.Series) -> pd.Series:
    return terms.map(russian_stem)


def _value_entries(field: str) -> Column:
    """Array of (field, element, value) for one document field."""
    if field in SCALAR_TEXT_FIELDS:
        return F.array(F.struct(F.lit(field).alias("field"), F.lit(0).alias("element"), F.col(field).alias("value")))
    if field == "title.raw":
        return F.array(F.struct(F.lit(field).alias("field"), F.lit(0).alias("element"), F.col("title").alias("value")))
    if field == "id":
        return F.array(F.struct(F.lit(field).alias("field"), F.lit(0).alias("element"), F.col("id").alias("value")))
    if "." in field:
        lst, attr = field.split(".")
        src = F.coalesce(F.col(lst), F.array().cast("array<struct<id:string,name:string>>"))
        return F.transform(
            src, lambda p, i: F.struct(F.lit(field).alias("field"), i.alias("element"), p[attr].alias("value"))
        )
    src = F.coalesce(F.col(field), F.array().cast("array<string>"))
    return F.transform(src, lambda v, i: F.struct(F.lit(field).alias("field"), i.alias("element"), v.alias("value")))


def field_values(docs: DataFrame, fields) -> DataFrame:
    """(id, field, element, value) for every non-NULL value of ``fields``, in one pass."""
    entries = F.concat(*[_value_entries(f) for f in fields])
    return (
        docs.select("id", F.explode(entries).alias("e"))
        .select("id", "e.field", "e.element", "e.value")
        .where(F.col("value").isNotNull())
    )


def tokenize(values: DataFrame) -> DataFrame:
    """(id, field, element, position, token) from field values."""
    return values.select(
        "id", "field", "element", F.posexplode(tokens_of(F.col("value"))).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    return tokenize(field_values(docs, TOKENIZED_FIELDS))


def vocabulary(tokens: DataFrame) -> DataFrame:
    return tokens.select("token").distinct()


def english_stop(vocab: DataFrame) -> DataFrame:
    return vocab.select("token", F.col("token").isin(ENGLISH_STOP_WORDS).alias("is_stop"))


def english_stem(vocab: DataFrame) -> DataFrame:
    kept = vocab.where(~F.col("token").isin(ENGLISH_STOP_WORDS))
    return kept.select("token", english_stem_udf("token").alias("stem"))


def possessive_strip(stems: DataFrame) -> DataFrame:
    distinct = stems.select("stem").distinct()
    return distinct.select("stem", F.regexp_replace("stem", POSSESSIVE_PATTERN, "").alias("term"))


def russian_stop(terms: DataFrame) -> DataFrame:
    distinct = terms.select("term").distinct()
    return distinct.select("term", F.col("term").isin(RUSSIAN_STOP_WORDS).alias("is_stop"))


def russian_stem_terms(terms: DataFrame) -> DataFrame:
    kept = terms.select("term").distinct().where(~F.col("term").isin(RUSSIAN_STOP_WORDS))
    return kept.select("term", russian_stem_udf("term").alias("stem"))


@lru_cache(maxsize=1 << 17)
def term_of(token: str) -> str | None:
    """The term of a token that is no English stop word; None if its stem is a Russian one."""
    term = re.sub(POSSESSIVE_PATTERN, "", porter_stem(token))
    return None if term in RUSSIAN_STOP_WORDS else russian_stem(term)


def terms_of(tokens: pa.Array) -> pa.Array:
    found = tokens.dictionary_encode()
    return pa.array(map(term_of, found.dictionary.to_pylist()), pa.string()).take(found.indices)


@arrow_udf(StringType())
def term_udf(tokens: pa.Array) -> pa.Array:
    return terms_of(tokens)


@arrow_udf(ArrayType(StringType()))
def terms_udf(tokens: pa.Array) -> pa.Array:
    """The terms of whole documents, NULL where a token is dropped."""
    starts = pc.subtract(tokens.offsets, tokens.offsets[0])
    return pa.ListArray.from_arrays(starts, terms_of(tokens.flatten()))


# Filters on the terms would otherwise be moved below them and stem every token twice.
term_udf, terms_udf = term_udf.asNondeterministic(), terms_udf.asNondeterministic()


def analyze_tokens(tokens: DataFrame) -> DataFrame:
    """Replace each token by its analyzed term; removed stop words leave position gaps."""
    kept = tokens.where(~F.col("token").isin(ENGLISH_STOP_WORDS))
    return kept.select("id", "field", "element", "position", term_udf("token").alias("term")).where(F.col("term").isNotNull())


def analyze_fields(docs: DataFrame, fields=ANALYZED_FIELDS) -> DataFrame:
    return analyze_tokens(tokenize(field_values(docs, fields)))


def field_terms(docs: DataFrame, fields) -> DataFrame:
    """(id, field, element, terms): the terms of each value by position, NULL where a stop word was dropped."""
    held = F.filter(F.concat(*(_value_entries(f) for f in fields)), lambda v: v["value"].isNotNull())
    tokens = F.transform(held, lambda v: F.struct(
        v["field"].alias("field"), v["element"].alias("element"),
        F.transform(tokens_of(v["value"]), lambda t: F.when(~t.isin(ENGLISH_STOP_WORDS), t)).alias("tokens")))
    return docs.select("id", F.inline(tokens)).select("id", "field", "element", terms_udf("tokens").alias("terms"))


def _parts(fields: tuple[str, ...], parts_of) -> Column:
    """Array of (field, element, term) over the parts of every non-NULL value; ``field`` is a place in INDEXED_FIELDS."""
    def numbered(field: str) -> Column:
        held = F.filter(_value_entries(field), lambda v: v["value"].isNotNull())
        place = F.lit(INDEXED_FIELDS.index(field)).cast("tinyint")
        return F.flatten(F.transform(held, lambda v: F.transform(parts_of(v["value"]), lambda part: F.struct(
            place.alias("field"), v["element"].alias("element"), part.alias("term")))))

    return F.concat(F.array().cast("array<struct<field:tinyint,element:int,term:string>>"), *map(numbered, fields))


def _kept_tokens(value: Column) -> Column:
    return F.filter(tokens_of(value), lambda t: ~t.isin(ENGLISH_STOP_WORDS))


def build_postings(docs: DataFrame, fields=None) -> DataFrame:
    """The inverted index: analyzed text postings plus whole-value keyword postings.

    ``fields`` limits the index to some fields; only their columns are read. Terms stay packed per document until
    the documents are dealt by id, so only documents are shuffled, never single postings. They are packed as plain
    arrays that number the fields, since names and structs would outweigh the terms. The result is partitioned by id.
    """
    fields = tuple(fields) if fields is not None else INDEXED_FIELDS
    unknown = set(fields) - set(INDEXED_FIELDS)
    if unknown:
        raise ValueError(f"not an indexed field: {sorted(unknown)}")
    tokens = _parts(tuple(f for f in fields if f in ANALYZED_FIELDS), _kept_tokens)
    whole = _parts(tuple(f for f in fields if f in KEYWORD_FIELDS), F.array)
    both = docs.select("id", tokens.alias("tokens"), whole.alias("whole"))
    packed = both.select(
        "id", F.concat("tokens.field", "whole.field").alias("field"), F.concat("tokens.element", "whole.element").alias("element"),
        F.concat(terms_udf("tokens.term"), "whole.term").alias("term"))
    dealt = packed.repartition(tasks_for(docs), "id")
    rows = dealt.select("id", F.inline(F.arrays_zip("field", "element", "term")).alias("place", "element", "term"))
    counts = rows.where(F.col("term").isNotNull()).groupBy("place", "term", "id", "element").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    names = F.array(*map(F.lit, INDEXED_FIELDS))
    return counts.withColumn("field", names[F.col("place")]).select(*POSTINGS_COLUMNS)


def tasks_for(docs: DataFrame) -> int:
    """How many tasks the postings of some documents are spread over."""
    return 1 + docs.count() // DOCS_PER_TASK


def _unit(df: DataFrame) -> Column:
    return F.when(is_element_unit(F.col("field")), F.col("element")).otherwise(F.lit(-1))


def term_dictionary(postings: DataFrame) -> DataFrame:
    """Per (field, term): units holding it (df) and total occurrences (ttf)."""
    units = postings.select("field", "term", "id", _unit(postings).alias("unit"), "tf")
    per_unit = units.groupBy("field", "term", "id", "unit").agg(F.sum("tf").alias("tf"))
    return per_unit.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("ttf")
    )


def unit_lengths(postings: DataFrame) -> DataFrame:
    """Per (field, id, unit): the total tf, the length BM25 normalizes by."""
    units = postings.select("field", "id", _unit(postings).alias("unit"), "tf")
    return units.groupBy("field", "id", "unit").agg(F.sum("tf").cast("bigint").alias("length"))


def field_stats(postings: DataFrame) -> DataFrame:
    """Per field: units with a term, total length, and average length."""
    lengths = unit_lengths(postings)
    return lengths.groupBy("field").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("length").cast("bigint").alias("sum_length")
    ).withColumn("avg_length", F.col("sum_length") / F.col("doc_count"))


def store_postings(postings: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write postings range-partitioned and sorted by field and term.

    Sorted files carry tight min/max statistics per row group, so a lookup of a
    few terms reads only the row groups that can hold them. The postings of a very common
    term are split by document. A task sorts its range, so ``num_partitions`` should grow
    with the documents; see :func:`tasks_for`.
    """
    spark = postings.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        postings.repartitionByRange(n, "field", "term", "id")
        .sortWithinPartitions("field", "term", "id", "element")
        .write.mode("errorifexists")
        .parquet(path)
    )
