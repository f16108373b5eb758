"""Source reading: declared schemas and the parallel split of database reads."""

import duckdb
import pytest

from docweave.schemas import FILM_WORK
from docweave.sources.tables import SchemaMismatch, conform, hex_range_predicates


@pytest.mark.parametrize("num_ranges", [1, 3, 4, 16, 40])
def test_hex_slices_cover_every_row_once(num_ranges):
    # Keys made up for the test: lower- and upper-case hex, non-hex, empty and NULL.
    keys = ["0a", "9f", "a1", "F0", "e-x", "zz", "", None, "b", "7"]
    con = duckdb.connect()
    con.execute("CREATE TABLE t(id VARCHAR, n INTEGER)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(k, i) for i, k in enumerate(keys)])
    seen = []
    for pred in hex_range_predicates("id", num_ranges):
        seen += [r[0] for r in con.execute(f"SELECT n FROM t WHERE {pred}").fetchall()]
    assert sorted(seen) == list(range(len(keys)))


def test_conform_fails_on_missing_or_mistyped_column(spark):
    ok = spark.createDataFrame([], FILM_WORK)
    assert conform(ok, FILM_WORK).columns == [f.name for f in FILM_WORK.fields]
    with pytest.raises(SchemaMismatch):
        conform(ok.drop("rating"), FILM_WORK)
    with pytest.raises(SchemaMismatch):
        conform(ok.withColumn("rating", ok["rating"].cast("string")), FILM_WORK)
