"""Search documents of people: their work by role and the genres of their films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.joins import lookup_join
from docweave.schemas import ROLE_LISTS

COUNTS = {"director": "directed", "actor": "acted", "writer": "written"}


def person_documents(
    person: DataFrame, person_links: DataFrame, films: DataFrame, genre_links: DataFrame, genres: DataFrame
) -> DataFrame:
    """One row per person: distinct films per role and over all roles, and the distinct genres of those films.

    Links are first reduced to one row per person and film, which spreads a person with very many credits
    over all tasks; what is then grouped by person is combined before the shuffle.
    """
    roles = [role for role, _ in ROLE_LISTS]
    credits = (
        person_links.where(F.col("role").isin(roles))
        .groupBy("person_id", "film_work_id")
        .agg(*(F.max((F.col("role") == role).cast("bigint")).alias(COUNTS[role]) for role in roles))
        .join(films.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi")
    )
    work = credits.groupBy("person_id").agg(
        *(F.sum(count).alias(count) for count in COUNTS.values()), F.count(F.lit(1)).alias("films")
    )
    named = lookup_join(genre_links, genres.select("id", "name"), "genre_id", "id", how="inner")
    film_genres = named.where("name IS NOT NULL").select("film_work_id", F.col("name").alias("genre")).distinct()
    liked = (
        credits.select("person_id", "film_work_id").join(film_genres, "film_work_id")
        .groupBy("person_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    )
    return (
        person.select(F.col("id").alias("person_id"), F.col("full_name").alias("name"))
        .join(work, "person_id", "left").join(liked, "person_id", "left")
        .select(
            F.col("person_id").alias("id"), "name",
            *(F.coalesce(count, F.lit(0)).cast("bigint").alias(count) for count in (*COUNTS.values(), "films")),
            F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        )
    )
