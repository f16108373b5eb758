"""Jobs over the source tables beside the film documents: people's documents, people entered twice, faulty rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators.audit import source_faults
from docweave.operators.duplicates import duplicate_people as _duplicate_people
from docweave.operators.people import person_documents
from docweave.session import use_utc
from docweave.sources.tables import read_sources


def build_person_documents(spark: SparkSession, base: str) -> DataFrame:
    """The search document of every person."""
    use_utc(spark)
    s = read_sources(spark, base)
    return person_documents(s["person"], s["person_film_work"], s["film_work"], s["genre_film_work"], s["genre"])


def audit_sources(spark: SparkSession, base: str) -> DataFrame:
    """Faulty rows of the source tables, counted per table, problem and id."""
    use_utc(spark)
    return source_faults(read_sources(spark, base))


def duplicate_people(spark: SparkSession, base: str) -> DataFrame:
    """People who were probably entered more than once, which splits their credits."""
    use_utc(spark)
    s = read_sources(spark, base)
    return _duplicate_people(s["person"], s["person_film_work"], s["film_work"])


PERSON_DOCUMENTS_SQL = """
WITH credits AS (
    SELECT DISTINCT person_id, film_work_id, role FROM person_film_work
    WHERE role IN ('director', 'actor', 'writer') AND film_work_id IN (SELECT id FROM film_work)
), work AS (
    SELECT person_id, count(*) FILTER (role = 'director') AS directed, count(*) FILTER (role = 'actor') AS acted,
           count(*) FILTER (role = 'writer') AS written, count(DISTINCT film_work_id) AS films
    FROM credits GROUP BY person_id
), liked AS (
    SELECT c.person_id, list_sort(list(DISTINCT g.name)) AS genres
    FROM credits c JOIN genre_film_work l USING (film_work_id) JOIN genre g ON g.id = l.genre_id
    WHERE g.name IS NOT NULL GROUP BY c.person_id
)
SELECT p.id, p.full_name AS name, coalesce(directed, 0) AS directed, coalesce(acted, 0) AS acted,
       coalesce(written, 0) AS written, coalesce(films, 0) AS films, coalesce(genres, []) AS genres
FROM person p LEFT JOIN work w ON w.person_id = p.id LEFT JOIN liked k ON k.person_id = p.id
"""

SOURCE_FAULTS_SQL = r"""
WITH links AS (
    SELECT 'genre_film_work' AS table_name, film_work_id, genre_id AS target, NULL AS role,
           EXISTS (FROM genre WHERE id = genre_id) AS known FROM genre_film_work
    UNION ALL
    SELECT 'person_film_work', film_work_id, person_id, role, EXISTS (FROM person WHERE id = person_id) FROM person_film_work
), faults AS (
    SELECT table_name, 'missing_film' AS problem, film_work_id AS id FROM links
    WHERE NOT EXISTS (FROM film_work WHERE id = links.film_work_id)
    UNION ALL SELECT table_name, 'missing_target', film_work_id FROM links WHERE NOT known
    UNION ALL SELECT table_name, 'repeated', film_work_id FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name, film_work_id, target, role) AS copy FROM links) WHERE copy > 1
    UNION ALL SELECT table_name, 'lost_role', film_work_id FROM links
    WHERE table_name = 'person_film_work' AND (role IS NULL OR (role NOT IN ('director', 'actor', 'writer')
          AND lower(regexp_replace(role, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('director', 'actor', 'writer')))
    UNION ALL SELECT 'film_work', 'no_name', id FROM film_work WHERE title IS NULL
    UNION ALL SELECT 'person', 'no_name', id FROM person WHERE full_name IS NULL
    UNION ALL SELECT 'film_work', 'placeholder', id FROM film_work
    WHERE coalesce(contains(title, 'N/A'), false) OR coalesce(contains(description, 'N/A'), false)
    UNION ALL SELECT 'genre', 'placeholder', id FROM genre WHERE contains(name, 'N/A')
    UNION ALL SELECT 'person', 'placeholder', id FROM person WHERE contains(full_name, 'N/A')
)
SELECT table_name, problem, id, count(*) AS faulty_rows FROM faults GROUP BY ALL
"""
