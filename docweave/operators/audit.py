"""Faults in the source tables that show up as gaps, placeholders or lost credits in the documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.joins import semi_join
from docweave.operators.quality import PLACEHOLDER
from docweave.schemas import ROLE_LISTS

OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _flagged(rows: DataFrame, key: str, flags: dict[str, Column]) -> DataFrame:
    """(problem, id, n) of the rows that raise a flag, one row per flag."""
    raised = F.filter(F.array(*(F.when(flag, F.lit(name)) for name, flag in flags.items())), lambda name: name.isNotNull())
    return rows.select(F.explode(raised).alias("problem"), F.col(key).alias("id"), F.lit(1).cast("bigint").alias("n"))


def _dangling(links: DataFrame, key: str, entities: DataFrame, problem: str) -> DataFrame:
    """Links whose ``key`` names no entity. Keys are compared once each, however many links they have."""
    unknown = links.select(key).distinct().join(entities.select(F.col("id").alias(key)), key, "left_anti")
    lost = semi_join(links, unknown, key, key).unionByName(links.where(F.col(key).isNull()))
    return _flagged(lost, "film_work_id", {problem: F.lit(True)})


def _link_faults(links: DataFrame, films: DataFrame, target_key: str, targets: DataFrame) -> DataFrame:
    repeated = links.groupBy(*links.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return (
        _dangling(links, "film_work_id", films, "missing_film")
        .unionByName(_dangling(links, target_key, targets, "missing_target"))
        .unionByName(repeated.select(F.lit("repeated").alias("problem"), F.col("film_work_id").alias("id"), (F.col("copies") - 1).alias("n")))
    )


def source_faults(sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, problem, id, faulty_rows) over the five source tables; links are named by their film.

    A role is lost when it is NULL, or when only its case or outer white space keeps it from being one of
    the roles that documents list.
    """
    film, genre, person = sources["film_work"], sources["genre"], sources["person"]
    roles = [role for role, _ in ROLE_LISTS]
    role = F.col("role")
    lost_role = role.isNull() | (~role.isin(roles) & F.lower(F.regexp_replace(role, OUTER_SPACE, "")).isin(roles))
    title, description, full_name = F.col("title"), F.col("description"), F.col("full_name")
    holds = lambda value: F.coalesce(value.contains(PLACEHOLDER), F.lit(False))
    faults = {
        "film_work": _flagged(film, "id", {"no_name": title.isNull(), "placeholder": holds(title) | holds(description)}),
        "genre": _flagged(genre, "id", {"placeholder": holds(F.col("name"))}),
        "person": _flagged(person, "id", {"no_name": full_name.isNull(), "placeholder": holds(full_name)}),
        "genre_film_work": _link_faults(sources["genre_film_work"], film, "genre_id", genre),
        "person_film_work": _link_faults(sources["person_film_work"], film, "person_id", person)
        .unionByName(_flagged(sources["person_film_work"], "film_work_id", {"lost_role": lost_role})),
    }
    found = reduce(DataFrame.unionByName, (rows.withColumn("table_name", F.lit(name)) for name, rows in faults.items()))
    return found.groupBy("table_name", "problem", "id").agg(F.sum("n").alias("faulty_rows"))
