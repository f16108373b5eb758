"""Declared schemas of the source tables, the search document and the feeds.

The document schema is fixed and strict: no job adds, drops or retypes a
column of the target.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PERSON = StructType([StructField("id", StringType()), StructField("name", StringType())])
PEOPLE = ArrayType(PERSON)

FILM_WORK = StructType(
    [
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("rating", DoubleType()),
        StructField("modified", TimestampType()),
    ]
)
GENRE = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("modified", TimestampType()),
    ]
)
PERSON_TABLE = StructType(
    [
        StructField("id", StringType()),
        StructField("full_name", StringType()),
        StructField("modified", TimestampType()),
    ]
)
GENRE_FILM_WORK = StructType(
    [StructField("film_work_id", StringType()), StructField("genre_id", StringType())]
)
PERSON_FILM_WORK = StructType(
    [
        StructField("film_work_id", StringType()),
        StructField("person_id", StringType()),
        StructField("role", StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "film_work": FILM_WORK,
    "genre": GENRE,
    "person": PERSON_TABLE,
    "genre_film_work": GENRE_FILM_WORK,
    "person_film_work": PERSON_FILM_WORK,
}

SYNC_STATE = StructType(
    [StructField("source", StringType()), StructField("modified", TimestampType())]
)

CHANGE_FEED = StructType(
    [
        StructField("seq", LongType()),
        StructField("source", StringType()),
        StructField("entity_id", StringType()),
        StructField("modified", TimestampType()),
        StructField("captured_at", TimestampType()),
    ]
)

DOC_BATCHES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

SEARCH_LOG = StructType(
    [
        StructField("query_id", LongType()),
        StructField("issued_at", TimestampType()),
        StructField("query_text", StringType()),
    ]
)

SOURCE_WRITES = StructType(
    [
        StructField("write_seq", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("table_name", StringType()),
        StructField("op", StringType()),
        StructField("id", StringType()),
        StructField("ref_id", StringType()),
        StructField("role", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("rating", DoubleType()),
        StructField("name", StringType()),
        StructField("modified", TimestampType()),
    ]
)

DOCUMENT = StructType(
    [
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("imdb_rating", DoubleType()),
        StructField("genres", ArrayType(StringType())),
        StructField("directors", PEOPLE),
        StructField("actors", PEOPLE),
        StructField("writers", PEOPLE),
        StructField("directors_names", ArrayType(StringType())),
        StructField("actors_names", ArrayType(StringType())),
        StructField("writers_names", ArrayType(StringType())),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]

# Roles that get their own people list in a document, and the list names.
ROLE_LISTS = (("director", "directors"), ("actor", "actors"), ("writer", "writers"))
PEOPLE_LISTS = tuple(lst for _, lst in ROLE_LISTS)
NAMES_LISTS = tuple(f"{lst}_names" for lst in PEOPLE_LISTS)

# Entity tables whose change times drive the sync, in processing order.
ENTITY_SOURCES = ("film_work", "genre", "person")

EXTRA_SCHEMAS = {
    "sync_state": SYNC_STATE,
    "change_feed": CHANGE_FEED,
    "doc_batches": DOC_BATCHES,
    "search_log": SEARCH_LOG,
    "source_writes": SOURCE_WRITES,
    "movies": DOCUMENT,
}
