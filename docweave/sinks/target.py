"""Versioned Parquet tables: the document target, its postings and the cursors.

A table lives under one folder as numbered versions (``v-000001``, ...). A
version is written completely by Spark first; only then is its commit marker
created, so a reader, which always takes the newest committed version, never
sees a partial write, and a job that dies mid-write leaves the previous
version in force. A version may carry named parts (the postings of the
documents) that are committed together with it. Old versions stay for
readers that started before a commit.

Every write goes to a fresh version folder and no write touches the folder
it reads from, so an upsert can read the current version while writing the
next one. The document target is also split into hash buckets of its id so
that a version rewrites only the buckets it changes.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docweave.schemas import DOCUMENT, DOCUMENT_COLUMNS, SYNC_STATE

MARKER = "_COMMITTED"
MANIFEST = "_BUCKETS.json"
DATA = "data"
BUCKET = "bucket"
# Hash buckets of a document target; on a cluster, about target bytes / 512 MB.
DEFAULT_BUCKETS = 64


def write_parts(base: str, parts: dict[str, DataFrame | Callable[[str], DataFrame]] | None) -> None:
    """Write named parts below ``base``; one with a column ``folder`` gets a folder for each of its values.

    A part may be a function of ``base`` that reads the parts written before it.
    """
    for name, part in (parts or {}).items():
        part = part(base) if callable(part) else part
        writer = part.write.partitionBy("folder") if "folder" in part.columns else part.write
        writer.mode("errorifexists").parquet(f"{base}/{name}")


class VersionedTable:
    """A table kept as numbered, atomically committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path().getFileSystem(conf)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        fs, root = self._fs(), self._path()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v-") and name[2:].isdigit():
                if fs.exists(self._path(name, MARKER)):
                    found.append(int(name[2:]))
        return sorted(found)

    def _next_version(self) -> int:
        """One past every version folder, committed or not (a refused write leaves its folder)."""
        fs, root = self._fs(), self._path()
        top = 0
        if fs.exists(root):
            for status in fs.listStatus(root):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith("v-") and name[2:].isdigit():
                    top = max(top, int(name[2:]))
        return top + 1

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.latest() is not None

    @staticmethod
    def _name(version: int) -> str:
        return f"v-{version:06d}"

    def has_part(self, part: str, version: int | None = None) -> bool:
        version = self.latest() if version is None else version
        return version is not None and self._fs().exists(self._path(self._name(version), part))

    def read(self, part: str = DATA, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        schema = self.schema if part == DATA else None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet("/".join([self.root, self._name(version), part]))

    def folder(self, version: int) -> str:
        """The folder of a version; its named parts lie directly below."""
        return f"{self.root}/{self._name(version)}"

    def write(self, df: DataFrame, parts: dict[str, DataFrame] | None = None) -> int:
        """Write ``df`` (and any named parts) as the next version and commit it."""
        if [f.name for f in df.schema.fields] != [f.name for f in self.schema.fields]:
            raise ValueError(f"columns {df.columns} differ from the table's {self.schema.fieldNames()}")
        version = self._next_version()
        base = "/".join([self.root, self._name(version)])
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "errorifexists"
        ).parquet(f"{base}/{DATA}")
        write_parts(base, parts)
        self._fs().create(self._path(self._name(version), MARKER), False).close()
        return version


class DocumentTarget(VersionedTable):
    """The search document table, with the fixed, strict document schema.

    Documents are spread over ``buckets`` hash buckets of their id, one
    folder per bucket. A version rewrites only the buckets that its ids fall
    into; its manifest names, for every bucket, the version whose folder holds
    it, so an upsert of a few films rewrites a few buckets, not the table.
    Size ``buckets`` so that one bucket holds a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, DOCUMENT)
        self.buckets = buckets

    @staticmethod
    def bucket_of(buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets))

    def stored_buckets(self) -> int:
        """The bucket count that the newest version was written with, else the configured one."""
        version = self.latest()
        return self.buckets if version is None else self._load_manifest(version)["buckets"]

    def _manifest_path(self, version: int):
        return self._path(self._name(version), MANIFEST)

    def manifest(self, version: int | None = None) -> dict[int, int]:
        """bucket -> version whose folder holds it, for a committed version."""
        version = self.latest() if version is None else version
        if version is None:
            return {}
        return {int(b): int(v) for b, v in self._load_manifest(version)["held"].items()}

    def _load_manifest(self, version: int) -> dict:
        stream = self._fs().open(self._manifest_path(version))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _bucket_paths(self, manifest: dict[int, int], only=None) -> list[str]:
        keep = manifest if only is None else {b: v for b, v in manifest.items() if b in only}
        return [f"{self.root}/{self._name(v)}/{DATA}/{BUCKET}={b}" for b, v in sorted(keep.items())]

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], DOCUMENT)
        return self.spark.read.schema(DOCUMENT).parquet(*paths)

    def read(self, part: str = DATA, version: int | None = None) -> DataFrame:
        if part != DATA:
            return super().read(part, version)
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self._read_paths(self._bucket_paths(self.manifest(version)))

    def _commit(self, rows: DataFrame, touched: set[int] | None, parts: dict[str, DataFrame] | None,
                check=None) -> int:
        """Write ``rows`` as the new content of the ``touched`` buckets (all when None).

        ``check``, when given, is called with the written documents before the
        commit; if it raises, the version is never committed and readers keep
        the previous one.
        """
        if [f.name for f in rows.schema.fields] != DOCUMENT_COLUMNS:
            raise ValueError(f"columns {rows.columns} differ from the document columns")
        old = self.manifest()
        # A whole rewrite takes the configured number of buckets; other writes keep to the stored one.
        buckets = self.buckets if touched is None else self.stored_buckets()
        version = self._next_version()
        base = f"{self.root}/{self._name(version)}"
        bucketed = rows.select(*[F.col(f.name).cast(f.dataType) for f in DOCUMENT.fields]).withColumn(
            BUCKET, self.bucket_of(buckets)
        )
        # Rebalancing splits a large bucket over several tasks and files.
        bucketed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(f"{base}/{DATA}")
        write_parts(base, parts)
        written = set()
        fs = self._fs()
        data = self._path(self._name(version), DATA)
        if fs.exists(data):
            for status in fs.listStatus(data):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{BUCKET}="):
                    written.add(int(name.split("=", 1)[1]))
        if check is not None:
            check(self._read_paths(self._bucket_paths({b: version for b in written})))
        kept = {} if touched is None else {b: v for b, v in old.items() if b not in touched}
        manifest = {**kept, **{b: version for b in written}}
        out = fs.create(self._manifest_path(version), False)
        out.write(bytearray(json.dumps({"buckets": buckets, "held": {str(b): v for b, v in sorted(manifest.items())}}).encode()))
        out.close()
        fs.create(self._path(self._name(version), MARKER), False).close()
        return version

    def write(self, df: DataFrame, parts: dict[str, DataFrame] | None = None, check=None) -> int:
        """A new version holding exactly ``df`` (every bucket rewritten)."""
        return self._commit(df.select(*DOCUMENT_COLUMNS), None, parts, check)

    def ensure(self) -> bool:
        """Create an empty target when none exists; True when one was created."""
        if self.exists():
            return False
        self.write(self.spark.createDataFrame([], DOCUMENT))
        return True

    def replace(self, docs: DataFrame, parts: dict[str, DataFrame] | None = None, check=None) -> int:
        """The new version holds exactly ``docs``; ``check`` vets them before the commit."""
        return self.write(docs, parts, check)

    def _touched(self, ids: DataFrame) -> set[int]:
        """Buckets of the given ids (at most ``buckets`` values)."""
        return {r[0] for r in ids.select(self.bucket_of(self.stored_buckets()).alias("b")).distinct().collect()}

    def holding(self, ids: DataFrame) -> DataFrame:
        """The documents of all buckets that the given ids fall into."""
        return self._read_paths(self._bucket_paths(self.manifest(), self._touched(ids)))

    def upsert(self, docs: DataFrame, parts: dict[str, DataFrame] | None = None) -> int:
        """Insert or wholly replace documents by id; ``docs`` holds one row per id.

        Only the buckets of the new documents are read and rewritten.
        """
        docs = docs.select(*DOCUMENT_COLUMNS)
        touched = self._touched(docs)
        current = self._read_paths(self._bucket_paths(self.manifest(), touched))
        kept = current.join(docs.select("id"), "id", "left_anti")
        return self._commit(kept.unionByName(docs), touched, parts)

    def delete(self, ids: DataFrame, parts: dict[str, DataFrame] | None = None) -> int:
        """Remove the documents with the given ids, rewriting only their buckets."""
        touched = self._touched(ids)
        current = self._read_paths(self._bucket_paths(self.manifest(), touched))
        return self._commit(current.join(ids.select("id"), "id", "left_anti"), touched, parts)


class CursorStore(VersionedTable):
    """The saved read cursors, one row per entity table, versioned like the target."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SYNC_STATE)

    def save(self, cursors: DataFrame) -> int:
        return self.write(cursors.select("source", "modified"))
