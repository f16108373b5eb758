"""The catalogue's documents over time: which write to the source changed which document, and how.

Every source row gets periods of validity from the writes to it. A document can only change at a write to its film,
to one of its links, or to the name of something that it links to at that time. So documents are built for these
moments alone, from the rows valid then, and each is compared with the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.columns import names_of
from docweave.operators.documents import DOCUMENT_ROLES, document_fields, lists_of_genres, lists_of_people
from docweave.operators.joins import hot_keys, lookup_join
from docweave.operators.quality import differing_fields
from docweave.schemas import DOCUMENT_COLUMNS, NAMES_LISTS, PEOPLE_LISTS
from docweave.session import written

# The time before the first write, and the time after the last.
START, END = -1, 1 << 62


def periods(rows: DataFrame, writes: DataFrame, key: list[str]) -> DataFrame:
    """Every state of each row: ``since`` its write and ``until`` the next, ``alive`` unless deleted.

    ``rows`` holds the state before all writes; ``writes`` has its columns, ``op``, ``write_seq`` and
    ``committed_at``. ``news`` marks states that differ from the one before.
    """
    first = rows.select("*", F.lit(True).alias("alive"), F.lit(START).cast("long").alias("since"), F.lit(None).cast("timestamp").alias("committed_at"))
    later = writes.select(*rows.columns, (F.col("op") == "upsert").alias("alive"), F.col("write_seq").alias("since"), "committed_at")
    order = Window.partitionBy(*key).orderBy("since")
    state = F.when(F.col("alive"), F.struct(*rows.columns))
    # Dealt by key once; both the removal of repeated rows and the windows find all they need in one place then.
    states = first.unionByName(later).repartition(*key).distinct().withColumn("until", F.coalesce(F.lead("since").over(order), F.lit(END)))
    return states.withColumn("news", (F.col("since") > START) & ~state.eqNullSafe(F.lag(state).over(order)))


def _valid(at: str = "write_seq") -> Column:
    return F.col("alive") & (F.col("since") <= F.col(at)) & (F.col(at) < F.col("until"))


def _events(news: DataFrame, film: str) -> DataFrame:
    return news.where("news").select(F.col(film).alias("id"), F.col("since").alias("write_seq"), "committed_at")


def _renamings(names: DataFrame, links: DataFrame, ref: str) -> DataFrame:
    """Films linked to something at the moment when it got another name, appeared or went."""
    renamed = names.where("news").select(F.col("id").alias(ref), F.col("since").alias("write_seq"), "committed_at")
    linked = links.drop("committed_at").join(renamed, ref).where(_valid())
    return linked.select(F.col("film_work_id").alias("id"), "write_seq", "committed_at")


def _named(moments: DataFrame, links: DataFrame, names: DataFrame, ref: str) -> DataFrame:
    """The links valid at each moment, with ``found``: the name's state then, NULL where there is none."""
    held = moments.select(F.col("id").alias("film_work_id"), "write_seq").join(links, "film_work_id").where(_valid())
    states = names.where("alive").groupBy(F.col("id").alias("known")).agg(F.collect_list(F.struct("since", "until", "name")).alias("states"))
    held = lookup_join(held.select(*(c for c in held.columns if c not in ("since", "until", "committed_at"))), states, ref, "known", hot=hot_keys(links, ref))
    then = F.filter("states", lambda s: (s["since"] <= F.col("write_seq")) & (F.col("write_seq") < s["until"]))
    return held.withColumn("found", F.get(then, F.lit(0))).withColumnRenamed("film_work_id", "id")


def _with_names(document: str) -> Column:
    """The whole document from one without names lists."""
    lists = dict(zip(NAMES_LISTS, PEOPLE_LISTS))
    fields = (names_of(F.col(f"{document}.{lists[c]}")).alias(c) if c in lists else F.col(f"{document}.{c}") for c in DOCUMENT_COLUMNS)
    return F.when(F.col(document).isNotNull(), F.struct(*fields))


def document_changes(tables: dict[str, DataFrame], writes: DataFrame) -> DataFrame:
    """``id``, ``write_seq``, ``committed_at``, ``change`` and ``fields`` for every write that changed a document.

    ``tables`` are the five source tables before the first write. ``change`` is ``created``, ``deleted`` or
    ``changed``, the last with the fields that differ. Writes apply in order of ``write_seq``; deleting a film or a
    person leaves their links in place, and these count again when the film or person returns.
    """
    def of(table: str, **columns: str) -> tuple[DataFrame, DataFrame]:
        """The table and its writes, with the table's own column names."""
        own = writes.where(F.col("table_name") == table).select("op", "write_seq", "committed_at", *(F.col(c).alias(n) for n, c in columns.items()))
        return tables[table].select(*columns), own

    # Each is read several times below, and stored rows take far less room than shuffled ones.
    films = written(periods(*of("film_work", id="id", title="title", description="description", rating="rating"), ["id"]), "periods")
    genre_links = written(periods(*of("genre_film_work", film_work_id="id", genre_id="ref_id"), ["film_work_id", "genre_id"]), "periods")
    rows, changes = of("person_film_work", film_work_id="id", person_id="ref_id", role="role")
    shown = F.col("role").isin(list(DOCUMENT_ROLES))
    person_links = written(periods(rows.where(shown), changes.where(shown), ["film_work_id", "person_id", "role"]), "periods")
    genres = periods(*of("genre", id="id", name="name"), ["id"])
    rows, changes = of("person", id="id", full_name="name")
    people = written(periods(rows.withColumnRenamed("full_name", "name"), changes.withColumnRenamed("full_name", "name"), ["id"]), "periods")

    events = [
        _events(films, "id"), _events(genre_links, "film_work_id"), _events(person_links, "film_work_id"),
        _renamings(genres, genre_links, "genre_id"), _renamings(people, person_links, "person_id"),
    ]
    events = written(reduce(DataFrame.unionByName, events).distinct(), "events")
    before = events.select("id").distinct().select("id", F.lit(START).cast("long").alias("write_seq"), F.lit(None).cast("timestamp").alias("committed_at"))
    moments = events.unionByName(before)

    moment = ["id", "write_seq"]
    genre_lists = lists_of_genres(_named(moments, genre_links, genres, "genre_id").select(
        *moment, F.col("found.name").alias("genre_name"), F.lit(None).cast("timestamp").alias("genre_modified")), moment)
    people_lists = lists_of_people(_named(moments, person_links, people, "person_id").select(
        *moment, "role", F.when(F.col("found").isNotNull(), F.col("person_id")).alias("pid"), F.col("found.name").alias("person_name")), moment)
    valid = moments.select(*moment).join(films.drop("committed_at"), "id").where(_valid()).withColumnRenamed("rating", "imdb_rating")
    documents = valid.join(genre_lists, moment, "left").join(people_lists, moment, "left").select("write_seq", *document_fields())
    # The names lists repeat the people lists, so they are added only after the documents of a film have met.
    documents = documents.select(*moment, F.struct(*(c for c in DOCUMENT_COLUMNS if c not in NAMES_LISTS)).alias("after"))

    order = Window.partitionBy("id").orderBy("write_seq")
    compared = moments.join(documents, moment, "left").withColumn("before", F.lag("after").over(order)).where(F.col("write_seq") > START)
    compared = compared.withColumns({"before": _with_names("before"), "after": _with_names("after")})
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    change = F.when(both, "changed").when(F.col("after").isNotNull(), "created").when(F.col("before").isNotNull(), "deleted")
    fields = F.when(both, differing_fields("before", "after")).otherwise(F.array().cast("array<string>"))
    found = compared.select(*moment, "committed_at", change.alias("change"), fields.alias("fields"))
    return found.where("change IN ('created', 'deleted') OR size(fields) > 0")
