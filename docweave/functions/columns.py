"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a saved cursor: UTC, always six fractional digits, no zone.
CURSOR_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def person_struct(id_col: str | Column = "id", name_col: str | Column = "full_name") -> Column:
    """The nested person value {id, name} that documents carry."""
    return F.struct(F.col(id_col).alias("id") if isinstance(id_col, str) else id_col.alias("id"),
                    F.col(name_col).alias("name") if isinstance(name_col, str) else name_col.alias("name"))


def names_of(people: str | Column) -> Column:
    """Names of a people list in list order, repeats and NULL names kept; [] for NULL."""
    people = F.col(people) if isinstance(people, str) else people
    return F.coalesce(F.transform(people, lambda p: p["name"]), F.array().cast("array<string>"))


def sorted_nulls_last(values: Column, key: str) -> Column:
    """Sort an array of structs by ``key`` in code-point order, NULL keys last.

    ``array_sort`` compares structs field by field with NULL first, so the
    sort runs on a leading flag that is true for NULL keys.
    """
    flagged = F.transform(values, lambda v: F.struct(v[key].isNull().alias("__null"), v.alias("__v")))
    return F.transform(F.array_sort(flagged), lambda v: v["__v"])


def cursor_text(ts: str | Column) -> Column:
    """A cursor timestamp as text with microseconds (session time zone UTC)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, CURSOR_FORMAT)


def cursor_parse(text: str | Column) -> Column:
    """Read a cursor written by :func:`cursor_text` back without loss."""
    return F.to_timestamp(F.col(text) if isinstance(text, str) else text, CURSOR_FORMAT)
