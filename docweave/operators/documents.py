"""Denormalizing films, genres and people into nested search documents.

Each bridge table is aggregated per film before it meets the film table, so
genres never multiply people (the literal five-table join does). The joins to
the genre and person dimensions go through :func:`lookup_join`, which keeps the
placeholder person, linked to most films, from landing in one task.

Empty values keep three distinct shapes: a film without genres has
``genres = [NULL]``, a role without people is NULL, and its names list is [].
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.columns import names_of, person_struct, sorted_nulls_last
from docweave.operators.joins import hot_keys, lookup_join
from docweave.schemas import DOCUMENT_COLUMNS, ROLE_LISTS

DOCUMENT_ROLES = tuple(role for role, _ in ROLE_LISTS)
# Share of the films below which their links are picked out before they are joined to genres and people.
FEW_FILMS = 0.5


def project_document(film: DataFrame) -> DataFrame:
    """The scalar document fields of each film, with its change time alongside."""
    return film.select(
        "id",
        "title",
        "description",
        F.col("rating").alias("imdb_rating"),
        F.col("modified").alias("changed_at"),
    )


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` column is one of the ids in ``keys.id``."""
    k = keys.select(F.col("id").alias("__key"))
    return df.join(k, df[on] == k["__key"], "left_semi")


def _linked_genres(gfw: DataFrame, genre: DataFrame, hot: list | None = None) -> DataFrame:
    return lookup_join(
        gfw, genre.select("id", F.col("name").alias("genre_name"), F.col("modified").alias("genre_modified")),
        "genre_id", "id", hot=hot,
    )


def _linked_people(pfw: DataFrame, person: DataFrame, hot: list | None = None) -> DataFrame:
    return lookup_join(
        pfw,
        person.select(
            F.col("id").alias("pid"),
            F.col("full_name").alias("person_name"),
            F.col("modified").alias("person_modified"),
        ),
        "person_id",
        "pid",
        hot=hot,
    )


def join_genres(film: DataFrame, gfw: DataFrame, genre: DataFrame) -> DataFrame:
    """Film to links to genres, keeping films without links and dangling links."""
    films = film.select(F.col("id").alias("film_work_id"))
    links = films.join(gfw, "film_work_id", "left")
    named = _linked_genres(links, genre.select("id", "name", "modified"))
    return named.select("film_work_id", "genre_id", "genre_name")


def join_people(film: DataFrame, pfw: DataFrame, person: DataFrame) -> DataFrame:
    """Film to links (any role) to people, keeping films without links and dangling links."""
    films = film.select(F.col("id").alias("film_work_id"))
    links = films.join(pfw, "film_work_id", "left")
    named = _linked_people(links, person)
    return named.select("film_work_id", "person_id", "role", "person_name")


def group_by_film(film: DataFrame, gfw: DataFrame, pfw: DataFrame) -> DataFrame:
    """Link counts per film; partial aggregation keeps hot films balanced."""
    g = gfw.groupBy("film_work_id").agg(
        F.count(F.lit(1)).alias("genre_links"), F.countDistinct("genre_id").alias("distinct_genres")
    )
    p = pfw.groupBy("film_work_id").agg(
        F.count(F.lit(1)).alias("person_links"), F.countDistinct("person_id").alias("distinct_people")
    )
    out = film.select("id").join(g, F.col("id") == g["film_work_id"], "left").drop("film_work_id")
    out = out.join(p, out["id"] == p["film_work_id"], "left").drop("film_work_id")
    return out.select(
        "id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("genre_links", "distinct_genres", "person_links", "distinct_people")],
    )


def genre_lists(gfw: DataFrame, genre: DataFrame, hot: list | None = None) -> DataFrame:
    """Per linked film: sorted distinct genre names (dangling NULL last) and newest genre change."""
    return lists_of_genres(_linked_genres(gfw, genre, hot), ["film_work_id"])


def lists_of_genres(named: DataFrame, by: list[str]) -> DataFrame:
    """One genres list per group of links that carry ``genre_name`` and ``genre_modified``."""
    agg = named.groupBy(*by).agg(
        F.collect_set(F.struct(F.col("genre_name").alias("name"))).alias("__g"),
        F.max("genre_modified").alias("genre_modified"),
    )
    return agg.select(
        *by,
        F.transform(sorted_nulls_last(F.col("__g"), "name"), lambda s: s["name"]).alias("genres"),
        "genre_modified",
    )


def people_lists(pfw: DataFrame, person: DataFrame, roles=DOCUMENT_ROLES, with_modified: bool = True,
                 hot: list | None = None) -> DataFrame:
    """Per linked film: distinct {id, name} per role, sorted by id with NULL last.

    Roles match exactly; other roles only feed ``person_modified``, the newest
    change among all linked people. A role without links gives NULL.
    """
    links = pfw if with_modified else pfw.where(F.col("role").isin(list(roles)))
    return lists_of_people(_linked_people(links, person, hot), ["film_work_id"], roles, with_modified)


def lists_of_people(named: DataFrame, by: list[str], roles=DOCUMENT_ROLES, with_modified: bool = False) -> DataFrame:
    """One list per role and group of links that carry ``role``, ``pid`` and ``person_name``."""
    aggs = [
        F.collect_set(F.when(F.col("role") == role, person_struct("pid", "person_name"))).alias(f"__{role}")
        for role in roles
    ]
    if with_modified:
        aggs.append(F.max("person_modified").alias("person_modified"))
    agg = named.groupBy(*by).agg(*aggs)
    cols = [
        F.when(F.size(F.col(f"__{role}")) > 0, sorted_nulls_last(F.col(f"__{role}"), "id")).alias(lst)
        for role, lst in ROLE_LISTS
        if role in roles
    ]
    if with_modified:
        cols.append("person_modified")
    return agg.select(*by, *cols)


def collect_genres(film: DataFrame, gfw: DataFrame, genre: DataFrame) -> DataFrame:
    """One row per film with its genres list; [NULL] for a film without links."""
    g = genre_lists(gfw, genre)
    out = film.select("id").join(g, F.col("id") == g["film_work_id"], "left")
    return out.select("id", F.coalesce("genres", F.array(F.lit(None).cast("string"))).alias("genres"))


def collect_people_by_role(film: DataFrame, pfw: DataFrame, person: DataFrame) -> DataFrame:
    """One row per film with its directors, actors and writers lists."""
    p = people_lists(pfw, person, with_modified=False)
    out = film.select("id").join(p, F.col("id") == p["film_work_id"], "left")
    return out.select("id", *[lst for _, lst in ROLE_LISTS])


def extract_names(docs: DataFrame) -> DataFrame:
    """The three names lists derived from the people lists."""
    return docs.select("id", *[names_of(lst).alias(f"{lst}_names") for _, lst in ROLE_LISTS])


def latest_linked_change(film, gfw, genre, pfw, person) -> DataFrame:
    """Newest change among a film's linked genres and people, and overall."""
    g = _linked_genres(gfw, genre).groupBy("film_work_id").agg(F.max("genre_modified").alias("genre_modified"))
    p = _linked_people(pfw, person).groupBy("film_work_id").agg(F.max("person_modified").alias("person_modified"))
    out = film.select("id", "modified").join(g, F.col("id") == g["film_work_id"], "left").drop("film_work_id")
    out = out.join(p, out["id"] == p["film_work_id"], "left").drop("film_work_id")
    return out.select(
        "id", "genre_modified", "person_modified",
        F.greatest("modified", "genre_modified", "person_modified").alias("changed_at"),
    )


def document_fields() -> list:
    """The document's columns, from a film's own fields and its lists."""
    return [
        "id", "title", "description", "imdb_rating",
        F.coalesce("genres", F.array(F.lit(None).cast("string"))).alias("genres"),
        *[lst for _, lst in ROLE_LISTS],
        *[names_of(lst).alias(f"{lst}_names") for _, lst in ROLE_LISTS],
    ]


def build_documents(film, gfw, genre, pfw, person, keys: DataFrame | None = None,
                    with_change_times: bool = False) -> DataFrame:
    """One nested document per film (optionally only the films in ``keys``).

    A rebuilt film always gets all its current links: the bridges are limited
    by film key, never by the changed dimension. With ``with_change_times`` the
    result also carries ``modified``, ``genre_modified`` and ``person_modified``.
    ``keys`` are read several times, so they should be stored or cheap to compute.
    """
    # Found in the whole tables: among the links of some films, each search for hot keys would join them once more.
    hot_genres, hot_people = hot_keys(gfw, "genre_id"), hot_keys(pfw, "person_id")
    if keys is not None:
        few = keys.count() < FEW_FILMS * film.count()
        film = restrict_to_keys(film, keys, "id")
        # The join with the films below drops all other links anyway; to drop them first pays only for few films.
        if few:
            gfw = restrict_to_keys(gfw, keys, "film_work_id")
            pfw = restrict_to_keys(pfw, keys, "film_work_id")
    g = genre_lists(gfw, genre, hot_genres)
    p = people_lists(pfw, person, with_modified=with_change_times, hot=hot_people)
    base = film.select("id", "title", "description", F.col("rating").alias("imdb_rating"), "modified")
    out = base.join(g, base["id"] == g["film_work_id"], "left").drop("film_work_id")
    out = out.join(p, out["id"] == p["film_work_id"], "left").drop("film_work_id")
    cols = document_fields()
    if with_change_times:
        cols += ["modified", "genre_modified", "person_modified"]
    out = out.select(*cols)
    return out if with_change_times else out.select(*DOCUMENT_COLUMNS)
