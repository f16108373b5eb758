"""Incremental jobs: change sets, cursors, rebuild sets and refreshed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.columns import cursor_parse, cursor_text
from docweave.operators import documents as D
from docweave.operators import history as H
from docweave.operators import incremental as I
from docweave.operators.ordering import global_rank
from docweave.schemas import DOCUMENT_COLUMNS
from docweave.session import use_utc, written
from docweave.sources.tables import read_sources, read_table


class CatalogState:
    """The source tables of one folder together with the saved cursors."""

    def __init__(self, spark: SparkSession, base: str, lookback_micros: int = 0,
                 sync_state: DataFrame | None = None):
        use_utc(spark)
        self.spark = spark
        self.base = base
        self.tables = read_sources(spark, base)
        self.sync_state = sync_state if sync_state is not None else read_table(spark, base, "sync_state")
        self.cursors = I.read_cursors(I.load_watermarks(self.sync_state))
        self.lookback = lookback_micros
        self.upper: dict = {}

    def changed(self, source: str, lookback: bool = True) -> DataFrame:
        return I.changed_since(
            self.tables[source], self.cursors.get(source), self.lookback if lookback else 0,
            self.upper.get(source),
        )

    def fix_upper_bounds(self) -> DataFrame:
        """Fix each source's newest change now, before any work, and return them as the next cursors.

        Sources keep changing while a cycle runs; only rows up to these bounds
        belong to this cycle, so the saved cursors cover exactly what was built.
        """
        nxt = I.advance_watermarks(self.spark, self.tables, self.cursors)
        rows = nxt.select("source", F.unix_micros("modified").alias("m")).collect()
        self.upper = {r["source"]: r["m"] for r in rows if r["m"] is not None}
        # Built from microseconds: a local date and time would be ambiguous when clocks go back.
        fixed = self.spark.createDataFrame([(r["source"], r["m"]) for r in rows], "source string, m bigint")
        return fixed.select("source", F.timestamp_micros("m").alias("modified"))

    def affected(self) -> DataFrame:
        t = self.tables
        return I.affected_films(
            t["film_work"], t["genre_film_work"], t["person_film_work"],
            self.changed("genre").select("id"), self.changed("person").select("id"),
        )

    def rebuild_set(self) -> DataFrame:
        return I.changed_keys_union(self.changed("film_work").select("id"), self.affected())

    def documents(self, keys: DataFrame | None, with_change_times: bool = False) -> DataFrame:
        t = self.tables
        return D.build_documents(
            t["film_work"], t["genre_film_work"], t["genre"], t["person_film_work"], t["person"],
            keys=keys, with_change_times=with_change_times,
        )


def change_scan(spark: SparkSession, base: str) -> DataFrame:
    st = CatalogState(spark, base)
    return I.change_scan(st.tables, st.cursors)


def load_watermarks(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return I.load_watermarks(read_table(spark, base, "sync_state"))


def advance_watermarks(spark: SparkSession, base: str) -> DataFrame:
    st = CatalogState(spark, base)
    return I.advance_watermarks(spark, st.tables, st.cursors)


def affected_films(spark: SparkSession, base: str) -> DataFrame:
    return CatalogState(spark, base).affected()


def changed_keys_union(spark: SparkSession, base: str) -> DataFrame:
    return CatalogState(spark, base).rebuild_set()


def restrict_to_keys(spark: SparkSession, base: str) -> DataFrame:
    st = CatalogState(spark, base)
    return I.restricted_links(
        st.tables["genre_film_work"], st.tables["person_film_work"], st.rebuild_set().select("id")
    )


def order_by_change(spark: SparkSession, base: str) -> DataFrame:
    """Changed films, oldest change first, ranked 1, 2, ... with ties broken by id."""
    st = CatalogState(spark, base)
    changed = st.changed("film_work").select("id", F.col("modified").alias("changed_at"))
    return global_rank(changed, ["changed_at", "id"], "rank").select("id", "changed_at", "rank")


def refresh_changed_films(spark: SparkSession, base: str) -> DataFrame:
    """Documents of films changed since the film cursor; every film when none is saved."""
    st = CatalogState(spark, base)
    docs = st.documents(st.changed("film_work").select("id"), with_change_times=True)
    return docs.select(*DOCUMENT_COLUMNS, F.col("modified").alias("changed_at"))


def refresh_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Full documents of films linked to a genre changed since the genre cursor."""
    st = CatalogState(spark, base)
    keys = written(st.affected().where(F.col("source") == "genre").select("id"), "keys")
    docs = st.documents(keys, with_change_times=True)
    return docs.select(*DOCUMENT_COLUMNS, F.col("genre_modified").alias("changed_at"))


def refresh_by_person(spark: SparkSession, base: str) -> DataFrame:
    """Full documents of films linked in any role to a person changed since the person cursor."""
    st = CatalogState(spark, base)
    keys = written(st.affected().where(F.col("source") == "person").select("id"), "keys")
    docs = st.documents(keys, with_change_times=True)
    return docs.select(*DOCUMENT_COLUMNS, F.col("person_modified").alias("changed_at"))


def document_changes(spark: SparkSession, base: str) -> DataFrame:
    """The documents that each later write to the source changed, for whoever must follow edits, deletes and links."""
    use_utc(spark)
    return H.document_changes(read_sources(spark, base), read_table(spark, base, "source_writes"))


def text_casts(spark: SparkSession, base: str) -> DataFrame:
    """Each saved cursor as text with microseconds, and parsed back."""
    use_utc(spark)
    state = read_table(spark, base, "sync_state")
    return state.select(
        "source", cursor_text("modified").alias("modified_text")
    ).withColumn("parsed", cursor_parse("modified_text"))


# Reference SQL (DuckDB) for the incremental jobs. A missing cursor row means
# every row of that table has changed.
def _changed(table: str) -> str:
    cur = f"(SELECT modified FROM sync_state WHERE source = '{table}')"
    return f"(SELECT * FROM {table} WHERE {cur} IS NULL OR modified > {cur})"


CHANGE_SCAN_SQL = f"""
SELECT 'film_work' AS source, id, modified FROM {_changed('film_work')}
UNION ALL SELECT 'genre', id, modified FROM {_changed('genre')}
UNION ALL SELECT 'person', id, modified FROM {_changed('person')}
"""

LOAD_WATERMARKS_SQL = """
SELECT s.source, st.modified
FROM (VALUES ('film_work'), ('genre'), ('person')) s(source)
LEFT JOIN sync_state st ON st.source = s.source
"""

ADVANCE_WATERMARKS_SQL = f"""
SELECT s.source,
       greatest(st.modified, CASE s.source
         WHEN 'film_work' THEN (SELECT max(modified) FROM {_changed('film_work')})
         WHEN 'genre' THEN (SELECT max(modified) FROM {_changed('genre')})
         ELSE (SELECT max(modified) FROM {_changed('person')}) END) AS modified
FROM (VALUES ('film_work'), ('genre'), ('person')) s(source)
LEFT JOIN sync_state st ON st.source = s.source
"""

AFFECTED_FILMS_SQL = f"""
SELECT DISTINCT l.film_work_id AS id, 'genre' AS source
FROM genre_film_work l JOIN {_changed('genre')} c ON c.id = l.genre_id
JOIN film_work fw ON fw.id = l.film_work_id
UNION ALL
SELECT DISTINCT l.film_work_id AS id, 'person' AS source
FROM person_film_work l JOIN {_changed('person')} c ON c.id = l.person_id
JOIN film_work fw ON fw.id = l.film_work_id
"""

CHANGED_KEYS_UNION_SQL = f"""
SELECT id, bool_or(source = 'film_work') AS by_film, bool_or(source = 'genre') AS by_genre,
       bool_or(source = 'person') AS by_person
FROM (SELECT id, 'film_work' AS source FROM {_changed('film_work')}
      UNION ALL SELECT id, source FROM ({AFFECTED_FILMS_SQL}))
GROUP BY id
"""

RESTRICT_TO_KEYS_SQL = f"""
WITH k AS (SELECT id FROM ({CHANGED_KEYS_UNION_SQL}))
SELECT 'genre_film_work' AS link_table, film_work_id, genre_id AS other_id, NULL::VARCHAR AS role
FROM genre_film_work WHERE film_work_id IN (SELECT id FROM k)
UNION ALL
SELECT 'person_film_work', film_work_id, person_id, role
FROM person_film_work WHERE film_work_id IN (SELECT id FROM k)
"""

ORDER_BY_CHANGE_SQL = f"""
SELECT id, modified AS changed_at, row_number() OVER (ORDER BY modified, id) AS rank
FROM {_changed('film_work')}
"""

TEXT_CASTS_SQL = """
SELECT source, strftime(modified AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS modified_text,
       modified AS parsed
FROM sync_state
"""


def _refreshed(build_sql: str, keys_sql: str, changed_at: str) -> str:
    return f"""
SELECT d.*, {changed_at} AS changed_at
FROM ({build_sql}) d
JOIN ({keys_sql}) k ON k.id = d.id
JOIN film_work fw ON fw.id = d.id
LEFT JOIN (SELECT l.film_work_id, max(g.modified) AS m FROM genre_film_work l
           JOIN genre g ON g.id = l.genre_id GROUP BY 1) gm ON gm.film_work_id = d.id
LEFT JOIN (SELECT l.film_work_id, max(p.modified) AS m FROM person_film_work l
           JOIN person p ON p.id = l.person_id GROUP BY 1) pm ON pm.film_work_id = d.id
"""


def _refresh_sqls():
    from docweave.plans.build import BUILD_DOCUMENTS_SQL as B

    return (
        _refreshed(B, f"SELECT id FROM {_changed('film_work')}", "fw.modified"),
        _refreshed(B, f"SELECT id FROM ({AFFECTED_FILMS_SQL}) WHERE source = 'genre'", "gm.m"),
        _refreshed(B, f"SELECT id FROM ({AFFECTED_FILMS_SQL}) WHERE source = 'person'", "pm.m"),
    )


REFRESH_CHANGED_FILMS_SQL, REFRESH_BY_GENRE_SQL, REFRESH_BY_PERSON_SQL = _refresh_sqls()
