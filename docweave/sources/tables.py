"""Reading the relational sources with their declared schemas.

Parquet tables are split into parallel ranges by Spark's file splitting
(``spark.sql.files.maxPartitionBytes``); a JDBC source is split into id hash
ranges by :func:`read_jdbc_table`. A column that is missing or has another type
than declared fails the read instead of silently giving NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docweave.schemas import EXTRA_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns, failing on a missing or mistyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{field.name}: missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {actual[field.name].simpleString()} "
                f"instead of {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one parquet table of ``base`` and check it against its declared schema."""
    schema = schema or SOURCE_SCHEMAS.get(name) or EXTRA_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(base, name))
    return conform(df, schema, name) if schema is not None else df


def read_sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five relational source tables, keyed by name."""
    return {name: read_table(spark, base, name) for name in SOURCE_SCHEMAS}


def hex_range_predicates(key: str, num_ranges: int) -> list[str]:
    """SQL predicates that split rows by the first hex digit of ``key``.

    Every row satisfies exactly one of them: NULL keys and keys that do not
    start with a hex digit go to the first.
    """
    digits = "0123456789abcdef"
    per = max(1, -(-len(digits) // num_ranges))
    groups = [digits[i : i + per] for i in range(0, len(digits), per)]
    predicates = []
    for i, group in enumerate(groups):
        keys = ", ".join(f"'{d}'" for d in group)
        pred = f"LOWER(SUBSTR({key}, 1, 1)) IN ({keys})"
        if i == 0:
            pred = f"({pred} OR {key} IS NULL OR LOWER(SUBSTR({key}, 1, 1)) NOT IN "
            pred += "(" + ", ".join(f"'{d}'" for d in digits) + "))"
        predicates.append(pred)
    return predicates


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    key: str = "id",
    num_ranges: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table in ``num_ranges`` parallel slices.

    UUID keys have no numeric range to split on, so each slice takes the keys
    whose first hex digit falls into its share of 0-f; every row lands in
    exactly one slice (NULL keys in the first). The result is conformed to
    ``schema`` so that a type change in the database fails the read.
    """
    predicates = hex_range_predicates(key, num_ranges)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    lowered = {f.name.lower(): f.name for f in df.schema.fields}
    renamed = df.select(
        *[F.col(lowered.get(f.name.lower(), f.name)).alias(f.name) for f in schema.fields if f.name.lower() in lowered]
    )
    return conform(renamed, schema, table)


def table_scan(sources: dict[str, DataFrame]) -> DataFrame:
    """Row count of each source table as read, every row counted."""
    frames = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
