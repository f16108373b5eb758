"""Jobs that read the catalogue tables under a folder and build documents.

Each job takes a session and the folder that holds the tables
(``<base>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.functions.columns import person_struct
from docweave.operators import documents as D
from docweave.session import use_utc
from docweave.sources.tables import read_sources, read_table
from docweave.sources.tables import table_scan as _table_scan


def _sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_sources(spark, base)


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Rows read from each of the five source tables, with declared schemas checked."""
    return _table_scan(_sources(spark, base))


def project_document(spark: SparkSession, base: str) -> DataFrame:
    return D.project_document(_sources(spark, base)["film_work"])


def join_genres(spark: SparkSession, base: str) -> DataFrame:
    s = _sources(spark, base)
    return D.join_genres(s["film_work"], s["genre_film_work"], s["genre"])


def join_people(spark: SparkSession, base: str) -> DataFrame:
    s = _sources(spark, base)
    return D.join_people(s["film_work"], s["person_film_work"], s["person"])


def group_by_film(spark: SparkSession, base: str) -> DataFrame:
    s = _sources(spark, base)
    return D.group_by_film(s["film_work"], s["genre_film_work"], s["person_film_work"])


def collect_genres(spark: SparkSession, base: str) -> DataFrame:
    s = _sources(spark, base)
    return D.collect_genres(s["film_work"], s["genre_film_work"], s["genre"])


def collect_people_by_role(spark: SparkSession, base: str) -> DataFrame:
    s = _sources(spark, base)
    return D.collect_people_by_role(s["film_work"], s["person_film_work"], s["person"])


def person_struct_job(spark: SparkSession, base: str) -> DataFrame:
    """The nested {id, name} value of every person."""
    person = _sources(spark, base)["person"]
    return person.select("id", person_struct("id", "full_name").alias("person"))


def extract_names(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return D.extract_names(read_table(spark, base, "movies"))


def latest_linked_change(spark: SparkSession, base: str) -> DataFrame:
    s = _sources(spark, base)
    return D.latest_linked_change(
        s["film_work"], s["genre_film_work"], s["genre"], s["person_film_work"], s["person"]
    )


def build_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every film's nested search document, from the five source tables."""
    s = _sources(spark, base)
    return D.build_documents(
        s["film_work"], s["genre_film_work"], s["genre"], s["person_film_work"], s["person"]
    )


# Reference SQL (DuckDB, over views named after the tables) for build_documents:
# the literal five-table join, grouped by film, independent of the Spark plan.
BUILD_DOCUMENTS_SQL = """
WITH j AS (
  SELECT fw.id, fw.title, fw.description, fw.rating,
         gl.genre_id, g.id AS g_id, g.name AS g_name,
         pl.role, pl.person_id, p.id AS p_id, p.full_name AS p_name
  FROM film_work fw
  LEFT JOIN genre_film_work gl ON gl.film_work_id = fw.id
  LEFT JOIN genre g ON g.id = gl.genre_id
  LEFT JOIN person_film_work pl ON pl.film_work_id = fw.id
  LEFT JOIN person p ON p.id = pl.person_id
), d AS (
  SELECT id, any_value(title) AS title, any_value(description) AS description,
         any_value(rating) AS imdb_rating,
         CASE WHEN count(genre_id) = 0 THEN [NULL::VARCHAR]
              ELSE coalesce(list_sort(list(DISTINCT g_name) FILTER (WHERE g_id IS NOT NULL)), [])
                   || CASE WHEN bool_or(genre_id IS NOT NULL AND g_id IS NULL)
                           THEN [NULL::VARCHAR] ELSE [] END
         END AS genres,
         CASE WHEN count(person_id) FILTER (WHERE role = 'director') = 0 THEN NULL
              ELSE coalesce(list_sort(list(DISTINCT {'id': p_id, 'name': p_name})
                                      FILTER (WHERE role = 'director' AND p_id IS NOT NULL)), [])
                   || CASE WHEN bool_or(role = 'director' AND p_id IS NULL)
                           THEN [{'id': NULL::VARCHAR, 'name': NULL::VARCHAR}] ELSE [] END
         END AS directors,
         CASE WHEN count(person_id) FILTER (WHERE role = 'actor') = 0 THEN NULL
              ELSE coalesce(list_sort(list(DISTINCT {'id': p_id, 'name': p_name})
                                      FILTER (WHERE role = 'actor' AND p_id IS NOT NULL)), [])
                   || CASE WHEN bool_or(role = 'actor' AND p_id IS NULL)
                           THEN [{'id': NULL::VARCHAR, 'name': NULL::VARCHAR}] ELSE [] END
         END AS actors,
         CASE WHEN count(person_id) FILTER (WHERE role = 'writer') = 0 THEN NULL
              ELSE coalesce(list_sort(list(DISTINCT {'id': p_id, 'name': p_name})
                                      FILTER (WHERE role = 'writer' AND p_id IS NOT NULL)), [])
                   || CASE WHEN bool_or(role = 'writer' AND p_id IS NULL)
                           THEN [{'id': NULL::VARCHAR, 'name': NULL::VARCHAR}] ELSE [] END
         END AS writers
  FROM j GROUP BY id
)
SELECT id, title, description, imdb_rating, genres, directors, actors, writers,
       coalesce(list_transform(directors, lambda x: x.name), []) AS directors_names,
       coalesce(list_transform(actors, lambda x: x.name), []) AS actors_names,
       coalesce(list_transform(writers, lambda x: x.name), []) AS writers_names
FROM d
"""

# Reference SQL (DuckDB) for the other document-building jobs.
TABLE_SCAN_SQL = """
SELECT 'film_work' AS table_name, count(*) AS row_count FROM film_work
UNION ALL SELECT 'genre', count(*) FROM genre
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'genre_film_work', count(*) FROM genre_film_work
UNION ALL SELECT 'person_film_work', count(*) FROM person_film_work
"""

PROJECT_DOCUMENT_SQL = """
SELECT id, title, description, rating AS imdb_rating, modified AS changed_at FROM film_work
"""

JOIN_GENRES_SQL = """
SELECT fw.id AS film_work_id, l.genre_id, g.name AS genre_name
FROM film_work fw
LEFT JOIN genre_film_work l ON l.film_work_id = fw.id
LEFT JOIN genre g ON g.id = l.genre_id
"""

JOIN_PEOPLE_SQL = """
SELECT fw.id AS film_work_id, l.person_id, l.role, p.full_name AS person_name
FROM film_work fw
LEFT JOIN person_film_work l ON l.film_work_id = fw.id
LEFT JOIN person p ON p.id = l.person_id
"""

GROUP_BY_FILM_SQL = """
SELECT fw.id,
       coalesce(g.n, 0) AS genre_links, coalesce(g.d, 0) AS distinct_genres,
       coalesce(p.n, 0) AS person_links, coalesce(p.d, 0) AS distinct_people
FROM film_work fw
LEFT JOIN (SELECT film_work_id, count(*) AS n, count(DISTINCT genre_id) AS d
           FROM genre_film_work GROUP BY film_work_id) g ON g.film_work_id = fw.id
LEFT JOIN (SELECT film_work_id, count(*) AS n, count(DISTINCT person_id) AS d
           FROM person_film_work GROUP BY film_work_id) p ON p.film_work_id = fw.id
"""

COLLECT_GENRES_SQL = f"SELECT id, genres FROM ({BUILD_DOCUMENTS_SQL})"

COLLECT_PEOPLE_BY_ROLE_SQL = f"SELECT id, directors, actors, writers FROM ({BUILD_DOCUMENTS_SQL})"

PERSON_STRUCT_SQL = "SELECT id, {'id': id, 'name': full_name} AS person FROM person"

EXTRACT_NAMES_SQL = """
SELECT id,
       coalesce(list_transform(directors, lambda x: x.name), []) AS directors_names,
       coalesce(list_transform(actors, lambda x: x.name), []) AS actors_names,
       coalesce(list_transform(writers, lambda x: x.name), []) AS writers_names
FROM movies
"""

LATEST_LINKED_CHANGE_SQL = """
WITH g AS (
  SELECT l.film_work_id, max(g.modified) AS m
  FROM genre_film_work l JOIN genre g ON g.id = l.genre_id GROUP BY l.film_work_id
), p AS (
  SELECT l.film_work_id, max(p.modified) AS m
  FROM person_film_work l JOIN person p ON p.id = l.person_id GROUP BY l.film_work_id
)
SELECT fw.id, g.m AS genre_modified, p.m AS person_modified,
       greatest(fw.modified, g.m, p.m) AS changed_at
FROM film_work fw
LEFT JOIN g ON g.film_work_id = fw.id
LEFT JOIN p ON p.film_work_id = fw.id
"""
