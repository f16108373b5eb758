"""Change detection by read cursor, and the rebuild set of a sync cycle.

A cursor is the newest ``modified`` already processed for one entity table.
Rows strictly later than it have changed. Cursors are few (one per entity
table), so they are read to the driver and become literals in the filters,
which reach the Parquet or JDBC scan as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.joins import semi_join
from docweave.schemas import ENTITY_SOURCES

Cursors = dict  # source -> microseconds since the epoch, or None for "no cursor"


def load_watermarks(sync_state: DataFrame, start=None) -> DataFrame:
    """One row per entity table: its saved cursor, else ``start`` (NULL: full load)."""
    spark = sync_state.sparkSession
    names = spark.createDataFrame([(s,) for s in ENTITY_SOURCES], "source string")
    saved = sync_state.where(F.col("source").isin(list(ENTITY_SOURCES))).select("source", "modified")
    start_col = F.lit(start).cast("timestamp") if start is not None else F.lit(None).cast("timestamp")
    return names.join(saved, "source", "left").select(
        "source", F.coalesce(F.col("modified"), start_col).alias("modified")
    )


def read_cursors(watermarks: DataFrame) -> Cursors:
    """The cursors as exact microsecond values (at most one row per entity table)."""
    rows = watermarks.select("source", F.unix_micros("modified").alias("m")).collect()
    found = {r["source"]: r["m"] for r in rows}
    return {s: found.get(s) for s in ENTITY_SOURCES}


def micros_lit(value: int):
    return F.timestamp_micros(F.lit(value))


def changed_since(df: DataFrame, cursor: int | None, lookback_micros: int = 0,
                  upper: int | None = None) -> DataFrame:
    """Rows with ``modified`` strictly after the cursor (minus a lookback); all rows without one.

    With ``upper``, rows later than it are left for the next cycle.
    """
    if upper is not None:
        df = df.where(F.col("modified") <= micros_lit(upper))
    if cursor is None:
        return df
    return df.where(F.col("modified") > micros_lit(cursor - lookback_micros))


def change_scan(tables: dict[str, DataFrame], cursors: Cursors) -> DataFrame:
    """(source, id, modified) of every entity row changed after its table's cursor."""
    out = None
    for source in ENTITY_SOURCES:
        part = changed_since(tables[source], cursors.get(source)).select(
            F.lit(source).alias("source"), "id", "modified"
        )
        out = part if out is None else out.unionByName(part)
    return out


def advance_watermarks(spark: SparkSession, tables: dict[str, DataFrame], cursors: Cursors) -> DataFrame:
    """Next cursor per entity table: never earlier than the old one.

    The greatest ``modified`` among changed rows, whether or not they link to
    a film, so the cursor always passes them; the old cursor if none changed.
    """
    out = None
    for source in ENTITY_SOURCES:
        old = cursors.get(source)
        newest = changed_since(tables[source], old).agg(F.max("modified").alias("m"))
        old_col = micros_lit(old) if old is not None else F.lit(None).cast("timestamp")
        part = newest.select(F.lit(source).alias("source"), F.greatest(F.col("m"), old_col).alias("modified"))
        out = part if out is None else out.unionByName(part)
    return out


def affected_films(film: DataFrame, gfw: DataFrame, pfw: DataFrame,
                   changed_genres: DataFrame, changed_people: DataFrame) -> DataFrame:
    """(id, source) for films linked to a changed genre or, in any role, to a changed person."""
    by_genre = semi_join(gfw, changed_genres, "genre_id").select(F.col("film_work_id").alias("id"))
    by_person = semi_join(pfw, changed_people, "person_id").select(F.col("film_work_id").alias("id"))
    films = film.select("id")
    g = by_genre.distinct().join(films, "id", "left_semi").select("id", F.lit("genre").alias("source"))
    p = by_person.distinct().join(films, "id", "left_semi").select("id", F.lit("person").alias("source"))
    return g.unionByName(p)


def changed_keys_union(changed_films: DataFrame, affected: DataFrame) -> DataFrame:
    """One row per film to rebuild, flagged by the ways it changed."""
    direct = changed_films.select("id", F.lit("film_work").alias("source"))
    allk = direct.unionByName(affected.select("id", "source"))
    return allk.groupBy("id").agg(
        F.max(F.col("source") == "film_work").alias("by_film"),
        F.max(F.col("source") == "genre").alias("by_genre"),
        F.max(F.col("source") == "person").alias("by_person"),
    )


def restricted_links(gfw: DataFrame, pfw: DataFrame, keys: DataFrame) -> DataFrame:
    """Every bridge row of the films in ``keys``, changed link or not, repeats kept."""
    from docweave.operators.documents import restrict_to_keys

    g = restrict_to_keys(gfw, keys, "film_work_id").select(
        F.lit("genre_film_work").alias("link_table"), "film_work_id",
        F.col("genre_id").alias("other_id"), F.lit(None).cast("string").alias("role"),
    )
    p = restrict_to_keys(pfw, keys, "film_work_id").select(
        F.lit("person_film_work").alias("link_table"), "film_work_id",
        F.col("person_id").alias("other_id"), "role",
    )
    return g.unionByName(p)
