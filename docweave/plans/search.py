"""Search jobs over the stored documents (``movies``) of a folder.

Defaults mirror the catalogue's everyday searches: fuzzy ``camp`` over five
fields, the placeholder hunt ``N//A``, and the people search ``unknown extra``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import search as S
from docweave.operators.search import EXPANSIONS
from docweave.operators.fuzzy import fuzzy_expand as _fuzzy_expand
from docweave.operators.phrases import search_phrases as _search_phrases
from docweave.operators.search_index import SearchIndex
from docweave.plans.load import full_load
from docweave.session import use_utc
from docweave.sources.tables import read_table, table_path


# Folders of the indexes that this process has built, by application and content of the documents' files.
_stored: dict[tuple, list[str]] = {}


def _index(spark: SparkSession, base: str) -> SearchIndex:
    """The index of a folder's documents, built by the first search and read by all later ones.

    A new, removed or changed file makes a new index.
    """
    use_utc(spark)
    docs = read_table(spark, base, "movies")
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(table_path(base, "movies")).select(file.alias("file")).distinct()
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file"))).first()
    key = (spark.sparkContext.applicationId, base, *state)
    if key not in _stored:
        _stored[key] = SearchIndex.of(docs).segments
    return SearchIndex(docs, _stored[key])


def match_all(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return S.match_all(read_table(spark, base, "movies"))


def term_lookup(spark: SparkSession, base: str, field: str = "id", value: str | None = None) -> DataFrame:
    """Documents whose keyword ``field`` equals ``value``; without a value, the first id in code-point order."""
    use_utc(spark)
    docs = read_table(spark, base, "movies")
    if value is None:
        value = docs.agg(F.min("id")).first()[0]
    return S.term_lookup(docs, field, value)


def match_text(spark: SparkSession, base: str, field: str = "title", text: str = "camp") -> DataFrame:
    return S.match_text(_index(spark, base), field, text)


def bm25_score(spark: SparkSession, base: str, field: str = "title", text: str = "camp") -> DataFrame:
    return S.bm25_score(_index(spark, base), field, text)


def fuzzy_expand(spark: SparkSession, base: str, field: str = "title") -> DataFrame:
    """Expansions of every analyzed search-log term against the field's vocabulary."""
    index = _index(spark, base)
    log = read_table(spark, base, "search_log")
    terms = S.analyze_queries(log, "query_id", "query_text").select("query_term").distinct()
    return _fuzzy_expand(terms, index.vocabulary(field), EXPANSIONS)


def fuzzy_match(spark: SparkSession, base: str, field: str = "title", text: str = "cmap") -> DataFrame:
    return S.fuzzy_match(_index(spark, base), field, text, EXPANSIONS)


def multi_match(spark: SparkSession, base: str, text: str = "camp") -> DataFrame:
    return S.multi_match(_index(spark, base), text, EXPANSIONS)


def hit_count(spark: SparkSession, base: str, text: str = "camp") -> DataFrame:
    return S.hit_count(_index(spark, base), text, EXPANSIONS)


def nested_match(spark: SparkSession, base: str, path: str = "actors", text: str = "unknown extra") -> DataFrame:
    return S.nested_match(_index(spark, base), path, text)


def nested_all_terms(spark: SparkSession, base: str, path: str = "actors", text: str = "unknown extra") -> DataFrame:
    return S.nested_match(_index(spark, base), path, text, all_terms=True)


def bool_must(spark: SparkSession, base: str, title_text: str = "star", actors_text: str = "unknown extra") -> DataFrame:
    """Films whose title matches ``title_text`` and that have an actor matching ``actors_text``."""
    index = _index(spark, base)
    return S.bool_must([S.bm25_score(index, "title", title_text),
                        S.nested_match(index, "actors", actors_text)])


def search_all_fields(spark: SparkSession, base: str, text: str = "N//A") -> DataFrame:
    return S.search_all_fields(_index(spark, base), text)


def terms_facet(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return S.terms_facet(read_table(spark, base, "movies"))


def top_hits(spark: SparkSession, base: str, text: str = "camp", k: int = S.TOP_K) -> DataFrame:
    return S.top_hits(_index(spark, base), text, k, EXPANSIONS)


def facet_search_hits(spark: SparkSession, base: str, text: str = "camp") -> DataFrame:
    return S.facet_search_hits(_index(spark, base), text, max_expansions=EXPANSIONS)


def batch_search(spark: SparkSession, base: str) -> DataFrame:
    index = _index(spark, base)
    return S.batch_search(index, read_table(spark, base, "search_log"), max_expansions=EXPANSIONS)


def facet_logged_searches(spark: SparkSession, base: str) -> DataFrame:
    """Genre filters for the result page of every logged search."""
    return S.facet_logged_searches(_index(spark, base), read_table(spark, base, "search_log"), max_expansions=EXPANSIONS)


def search_explain(spark: SparkSession, base: str, text: str = "camp") -> DataFrame:
    """Why each film matches ``text`` and what its score is made of."""
    return S.search_explain(_index(spark, base), text, EXPANSIONS)


def unanswered_searches(spark: SparkSession, base: str) -> DataFrame:
    """Logged searches without any hit, to show what visitors miss."""
    index = _index(spark, base)
    return S.unanswered_searches(index, read_table(spark, base, "search_log"))


def search_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a logged search word for word."""
    use_utc(spark)
    return _search_phrases(read_table(spark, base, "movies"), read_table(spark, base, "search_log"))


def search_changes(spark: SparkSession, base: str) -> DataFrame:
    """What visitors would notice if documents built anew from the sources replaced the stored ones."""
    old, new = _index(spark, base), SearchIndex.of(full_load(spark, base))
    return S.search_changes(old, new, read_table(spark, base, "search_log"), max_expansions=EXPANSIONS)
