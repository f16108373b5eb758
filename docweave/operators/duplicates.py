"""People who were entered more than once: nearly equal names credited in the same film."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from docweave.operators.fuzzy import deletion_variants, osa_udf
from docweave.operators.graph import components
from docweave.operators.joins import hot_keys, lookup_join
from docweave.session import written

#: Shorter words must be equal.
SHORTEST_MISSPELLED = 3


@pandas_udf(StringType())
def sorted_words(names: pd.Series) -> pd.Series:
    """Lower-case words of a name in composed form, sorted and joined by spaces; blank names have none."""
    return names.map(lambda name: name and " ".join(sorted(unicodedata.normalize("NFC", name).lower().split())))


def alike_names(names: DataFrame) -> DataFrame:
    """``name`` and ``alike``: the other names that differ from it by one edit in one word.

    ``names`` has a column ``name`` of sorted words. Names one edit apart agree in all other words and in what is left of
    the word after at most one deletion in each; only names that agree so are compared. How many names can share such
    a remainder is limited by the length of a word and the letters in use.
    """
    words = names.select("name", F.split("name", " ").alias("words"))
    each = words.select("name", "words", F.posexplode("words").alias("at", "word"))
    each = each.where(F.char_length("word") >= SHORTEST_MISSPELLED)
    others = F.array_join(F.filter("words", lambda word, i: i != F.col("at")), " ")
    keys = each.select("name", "word", others.alias("others"), F.inline(deletion_variants(F.col("word"), F.lit(1))))
    keys = keys.select("name", "word", "others", "variant").distinct()
    pairs = keys.join(keys.select(F.col("name").alias("other"), F.col("word").alias("other_word"), "others", "variant"), ["others", "variant"])
    pairs = pairs.where("name <> other").select("name", "other", "word", "other_word").distinct()
    pairs = pairs.where(osa_udf("word", "other_word", F.lit(1)) == 1)
    return pairs.groupBy("name").agg(F.collect_set("other").alias("alike"))


def duplicate_people(person: DataFrame, person_links: DataFrame, films: DataFrame) -> DataFrame:
    """``id``, ``full_name`` and ``group_id`` (smallest id of the group) of everyone in a group of two or more.

    Two people are linked when they are credited in the same film, in any role, and their names have the same words in any
    order, except that one word may be misspelled by one edit. Groups follow such links. People of one name in one film
    are linked to the first of them instead of to each other, so a name entered a thousand times gives a thousand links.
    """
    named = person.select("id", "full_name", sorted_words("full_name").alias("name")).where("name <> ''")
    named = written(named, "named-people")
    links = person_links.select("film_work_id", "person_id").distinct()
    links = links.join(films.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi")
    credits = lookup_join(links, named.select("id", "name"), "person_id", "id", how="inner", hot=hot_keys(person_links, "person_id"))
    # Each credit is stored once, with the first of its name in the film where that is someone else.
    first = F.min("person_id").over(Window.partitionBy("film_work_id", "name"))
    credits = credits.withColumn("first", first).select(
        "film_work_id", "name", "person_id", F.when(F.col("first") != F.col("person_id"), F.col("first")).alias("first"))
    credits = written(credits, "credits")

    namesakes = credits.where("first IS NOT NULL").select(F.col("person_id").alias("u"), F.col("first").alias("v"))
    first = credits.where("first IS NULL").select("film_work_id", "name", F.col("person_id").alias("first"))
    alike = written(alike_names(first.select("name").distinct()), "alike-names")
    near = lookup_join(first, alike, "name", "name", how="inner").select(
        "film_work_id", F.col("first").alias("u"), F.explode("alike").alias("name")
    )
    misspelled = near.join(first, ["film_work_id", "name"]).select("u", F.col("first").alias("v"))
    groups = components(namesakes.unionByName(misspelled).distinct())
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root")).distinct()
    return named.join(members, named["id"] == members["node"]).select("id", "full_name", F.col("root").alias("group_id"))
