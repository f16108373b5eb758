"""Jobs that write the document target: full load, sync cycles, upserts and purges.

A deployment keeps its document target and its saved cursors as versioned
tables under one folder (see :mod:`docweave.sinks.target`). The jobs that take
a catalogue folder start a fresh deployment under the session's shared
checkpoint folder whose target is the stored index (``movies``) and whose
cursors are the saved ``sync_state``, run one job against it, and return the
committed result.

Order of a cycle: build the documents, store them in a work folder (so
validating and writing read the same rows and a lost executor does not rebuild
them), validate, write the target version, and only then save the new cursors. A
full load writes its documents once and validates them as written; the
version is committed only when they pass. A
stop between the two writes leaves the old cursors, and the rerun rebuilds
the same films into the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import quality as Q
from docweave.operators.search import EXPANSIONS, batch_search
from docweave.operators.search_index import SearchIndex, index_segments, next_segment, whole_index
from docweave.plans.sync import CatalogState
from docweave.schemas import DOCUMENT, DOCUMENT_COLUMNS
from docweave.session import new_work_dir, use_utc, written
from docweave.sinks.target import CursorStore, DocumentTarget
from docweave.sources.tables import read_table

DAY_MICROS = 86_400_000_000
REMOVED = "removed"


class Deployment:
    """The document target and saved cursors of one sync deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = DocumentTarget(spark, f"{self.root}/target")
        self.cursors = CursorStore(spark, f"{self.root}/cursors")

    @classmethod
    def seeded(cls, spark: SparkSession, base: str, name: str, with_cursors: bool = True,
               with_index: bool = False) -> "Deployment":
        """A new deployment whose target is ``movies``, indexed if asked, and whose cursors are ``sync_state``."""
        use_utc(spark)
        dep = cls(spark, new_work_dir(spark, name))
        docs = read_table(spark, base, "movies")
        dep.target.write(docs, whole_index(docs) if with_index else None)
        if with_cursors:
            dep.cursors.save(read_table(spark, base, "sync_state"))
        return dep

    def index(self) -> SearchIndex:
        """The search index of the target's newest version."""
        return SearchIndex(self.target.read(), index_segments(self.target))

    def upsert(self, docs: DataFrame) -> None:
        """Insert or replace documents in the target, and in its index if it has one; ``docs`` must be written already."""
        self.target.upsert(docs, next_segment(self.target, docs) if index_segments(self.target) else None)

    def remove(self, ids: DataFrame) -> None:
        """Remove documents from the target, and from its index if it has one; the version records their ids."""
        gone = ids.select("id")
        none = self.spark.createDataFrame([], DOCUMENT)
        parts = next_segment(self.target, none, gone) if index_segments(self.target) else {}
        self.target.delete(gone, {**parts, REMOVED: gone})

    def saved_cursors(self) -> DataFrame | None:
        return self.cursors.read() if self.cursors.exists() else None


def full_load(spark: SparkSession, base: str, dep: Deployment | None = None) -> DataFrame:
    """Build every film's document, validate, replace the target wholly, then save all cursors."""
    use_utc(spark)
    dep = dep or Deployment(spark, new_work_dir(spark, "full-load"))
    st = CatalogState(spark, base, sync_state=spark.createDataFrame([], "source string, modified timestamp"))
    dep.target.ensure()
    next_cursors = st.fix_upper_bounds()
    # Written once, validated as written, committed only when valid.
    dep.target.replace(st.documents(None).select(*DOCUMENT_COLUMNS), check=Q.require_valid)
    dep.cursors.save(next_cursors)
    return dep.target.read()


def run_cycle(spark: SparkSession, base: str, dep: Deployment, lookback_micros: int = 0) -> bool:
    """One incremental cycle against a deployment; False when no document changed.

    Rows later than each cursor (minus ``lookback_micros``) are changed; the
    cursors advance from rows later than the unshifted cursor, never back. A
    search index of the target is kept in step and committed with it.
    """
    st = CatalogState(spark, base, lookback_micros, sync_state=dep.saved_cursors())
    next_cursors = st.fix_upper_bounds()
    keys = written(st.rebuild_set().select("id"), "keys")
    if keys.isEmpty():
        # Changed rows that no film uses are done with as well.
        if {s: m for s, m in st.upper.items()} != {s: m for s, m in st.cursors.items() if m is not None}:
            dep.cursors.save(next_cursors)
        return False
    docs = written(st.documents(keys).select(*DOCUMENT_COLUMNS), "documents")
    Q.require_valid(docs)
    dep.upsert(docs)
    dep.cursors.save(next_cursors)
    return True


def sync_cycle(spark: SparkSession, base: str) -> DataFrame:
    """The target after one cycle over the stored index and the saved cursors."""
    dep = Deployment.seeded(spark, base, "sync-cycle")
    run_cycle(spark, base, dep)
    return dep.target.read()


def late_commit_sync(spark: SparkSession, base: str, lookback_micros: int = DAY_MICROS) -> DataFrame:
    """A cycle that also re-reads ``lookback_micros`` (default one day) behind each cursor."""
    dep = Deployment.seeded(spark, base, "late-commit-sync")
    run_cycle(spark, base, dep, lookback_micros)
    return dep.target.read()


def refresh_postings(spark: SparkSession, base: str) -> DataFrame:
    """Postings of the target after one cycle, only rebuilt documents reindexed."""
    dep = Deployment.seeded(spark, base, "refresh-postings", with_index=True)
    run_cycle(spark, base, dep)
    return dep.index().postings()


def search_stored_index(spark: SparkSession, base: str) -> DataFrame:
    """The ten best films of every logged search after one cycle, from the index that the cycle kept in step."""
    dep = Deployment.seeded(spark, base, "stored-search", with_index=True)
    run_cycle(spark, base, dep)
    return batch_search(dep.index(), read_table(spark, base, "search_log"), max_expansions=EXPANSIONS)


def ensure_target(spark: SparkSession, base: str) -> DataFrame:
    """The target, created empty with the document schema only when absent."""
    dep = Deployment.seeded(spark, base, "ensure-target", with_cursors=False)
    dep.target.ensure()
    return dep.target.read()


def upsert_documents(spark: SparkSession, base: str) -> DataFrame:
    """The target after upserting the documents of films changed since the film cursor."""
    dep = Deployment.seeded(spark, base, "upsert")
    st = CatalogState(spark, base, sync_state=dep.saved_cursors())
    keys = written(st.changed("film_work").select("id"), "keys")
    docs = written(st.documents(keys).select(*DOCUMENT_COLUMNS), "documents")
    Q.require_valid(docs)
    dep.target.upsert(docs)
    return dep.target.read()


def purge_deleted(spark: SparkSession, base: str) -> DataFrame:
    """The target without documents whose film no longer exists; removed ids are recorded."""
    dep = Deployment.seeded(spark, base, "purge", with_cursors=False)
    films = read_table(spark, base, "film_work").select("id")
    removed = written(dep.target.read().select("id").join(films, "id", "left_anti"), "removed")
    dep.remove(removed)
    return dep.target.read()


def placeholder_scan(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return Q.placeholder_scan(read_table(spark, base, "movies"))


def index_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, deleted and stale documents of the stored index against fresh builds."""
    st = CatalogState(spark, base)
    return Q.reconcile(read_table(spark, base, "movies"), st.documents(None))


def bulk_actions(spark: SparkSession, base: str) -> DataFrame:
    """Bulk actions of the stored documents, also written as newline-delimited files."""
    use_utc(spark)
    actions = Q.bulk_actions(read_table(spark, base, "movies"))
    Q.write_bulk_file(actions, new_work_dir(spark, "bulk"))
    return actions



# Reference SQL (DuckDB, over views named after the tables) for the target
# jobs: what the target holds after each job, stated without the versioning.
def _changed_within(table: str, lookback: str) -> str:
    cur = f"(SELECT modified FROM sync_state WHERE source = '{table}')"
    return f"(SELECT * FROM {table} WHERE {cur} IS NULL OR modified > {cur} - INTERVAL '{lookback}')"


def _cycle_sql(lookback: str) -> str:
    from docweave.plans.build import BUILD_DOCUMENTS_SQL

    def ch(t: str) -> str:
        return _changed_within(t, lookback)

    keys = f"""
SELECT id FROM {ch('film_work')}
UNION SELECT l.film_work_id FROM genre_film_work l JOIN {ch('genre')} c ON c.id = l.genre_id
      JOIN film_work fw ON fw.id = l.film_work_id
UNION SELECT l.film_work_id FROM person_film_work l JOIN {ch('person')} c ON c.id = l.person_id
      JOIN film_work fw ON fw.id = l.film_work_id"""
    return f"""
WITH k AS ({keys})
SELECT * FROM movies WHERE id NOT IN (SELECT id FROM k)
UNION ALL SELECT * FROM ({BUILD_DOCUMENTS_SQL}) d WHERE d.id IN (SELECT id FROM k)
"""


def _upsert_sql() -> str:
    from docweave.plans.build import BUILD_DOCUMENTS_SQL

    keys = f"SELECT id FROM {_changed_within('film_work', '0 microseconds')}"
    return f"""
SELECT * FROM movies WHERE id NOT IN ({keys})
UNION ALL SELECT * FROM ({BUILD_DOCUMENTS_SQL}) d WHERE d.id IN ({keys})
"""


def _full_load_sql() -> str:
    from docweave.plans.build import BUILD_DOCUMENTS_SQL

    return BUILD_DOCUMENTS_SQL


def _has(expr: str) -> str:
    return f"coalesce(contains({expr}, 'N/A'), false)"


def _list_has(lst: str, elem: str = "x") -> str:
    return f"coalesce(len(list_filter({lst}, lambda x: {_has(elem)})) > 0, false)"


PLACEHOLDER_SCAN_SQL = "\nUNION ALL ".join(
    [f"SELECT id, 'title' AS field FROM movies WHERE {_has('title')}",
     f"SELECT id, 'description' FROM movies WHERE {_has('description')}",
     f"SELECT id, 'genres' FROM movies WHERE {_list_has('genres')}"]
    + [f"SELECT id, '{p}.name' FROM movies WHERE {_list_has(p, 'x.name')}" for p in ("directors", "actors", "writers")]
    + [f"SELECT id, '{n}' FROM movies WHERE {_list_has(n)}"
       for n in ("directors_names", "actors_names", "writers_names")]
)

SYNC_CYCLE_SQL = _cycle_sql("0 microseconds")
LATE_COMMIT_SYNC_SQL = _cycle_sql("1 day")
UPSERT_DOCUMENTS_SQL = _upsert_sql()
FULL_LOAD_SQL = _full_load_sql()
ENSURE_TARGET_SQL = "SELECT * FROM movies"
PURGE_DELETED_SQL = "SELECT * FROM movies WHERE id IN (SELECT id FROM film_work)"


def _reconcile_sql() -> str:
    from docweave.plans.build import BUILD_DOCUMENTS_SQL

    cols = DOCUMENT_COLUMNS
    diffs = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in cols)
    return f"""
WITH f AS ({BUILD_DOCUMENTS_SQL}),
j AS (SELECT coalesce(s.id, f.id) AS id, s.id IS NULL AS only_fresh, f.id IS NULL AS only_stored,
             list_filter([{diffs}], lambda x: x IS NOT NULL) AS diff
      FROM movies s FULL OUTER JOIN f ON s.id = f.id)
SELECT id,
       CASE WHEN only_fresh THEN 'missing' WHEN only_stored THEN 'deleted' ELSE 'stale' END AS status,
       CASE WHEN only_fresh OR only_stored THEN []::VARCHAR[] ELSE diff END AS fields
FROM j WHERE only_fresh OR only_stored OR len(diff) > 0
"""


INDEX_RECONCILE_SQL = _reconcile_sql()
