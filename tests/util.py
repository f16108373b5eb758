"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

from docweave.session import checkpoint_root

TABLES = [
    "film_work", "genre", "person", "genre_film_work", "person_film_work",
    "sync_state", "change_feed", "doc_batches", "movies", "search_log",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=9):
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return ("[",) + tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def spark_rows(df, digits=9):
    cols = df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql, digits=9):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return sorted((tuple(norm(x, digits) for x in row) for row in cur.fetchall()), key=repr), names


def assert_same(df, con, sql, digits=9):
    got = spark_rows(df, digits)
    want, names = duck_rows(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def stored_folders(spark) -> set[Path]:
    """The folders that jobs have left below the session's checkpoint folder so far."""
    return set(Path(checkpoint_root(spark).removeprefix("file:")).iterdir())
