"""Joins that stay balanced when a few keys carry a large share of the rows.

Bridge tables are skewed: one placeholder person is linked to most films, and a
few genres cover most links. A plain shuffle join sends every row of a hot key
to one task. :func:`lookup_join` finds the hot keys with one distributed pass
(``DataFrame.freqItems``, whose answer holds at most ``1 / support`` keys, so
its size is bounded), joins the rows of those keys against a broadcast copy of
their few dimension rows, and shuffles only the remaining rows. Both branches
are exact, so a key wrongly reported as hot costs nothing but a broadcast row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it may hold at least this share of the fact rows.
HOT_KEY_SUPPORT = 0.01


def hot_keys(facts: DataFrame, key: str, support: float = HOT_KEY_SUPPORT) -> list:
    """Keys that may hold at least ``support`` of the rows (at most 1/support)."""
    row = facts.select(key).freqItems([key], support).collect()[0]
    return sorted(k for k in row[0] if k is not None)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    support: float = HOT_KEY_SUPPORT,
    hot: list | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension whose ``dim_key`` is unique.

    Rows whose key is hot are joined against a broadcast of the matching
    dimension rows (at most one per hot key); all other rows take an ordinary
    join, which Spark broadcasts by itself when the dimension is within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. A caller
    that already knows the hot keys (a bounded list) passes them as ``hot``.
    """
    if hot is None:
        hot = hot_keys(facts, fact_key, support)
    cond_cols = [c for c in dim.columns if c != dim_key]
    dim_renamed = dim.withColumnRenamed(dim_key, "__dim_key")

    def _join(f: DataFrame, d: DataFrame) -> DataFrame:
        joined = f.join(d, f[fact_key] == d["__dim_key"], how)
        return joined.drop("__dim_key") if dim_key == fact_key else joined.withColumnRenamed(
            "__dim_key", dim_key
        )

    if not hot:
        return _join(facts, dim_renamed).select(*facts.columns, *_extra(dim_key, fact_key, cond_cols))
    is_hot = F.col(fact_key).isin(hot)
    hot_part = _join(
        facts.where(is_hot), F.broadcast(dim_renamed.where(F.col("__dim_key").isin(hot)))
    )
    cold_part = _join(
        facts.where(~is_hot | F.col(fact_key).isNull()),
        dim_renamed.where(~F.col("__dim_key").isin(hot)),
    )
    cols = [*facts.columns, *_extra(dim_key, fact_key, cond_cols)]
    return hot_part.select(*cols).unionByName(cold_part.select(*cols))


def _extra(dim_key: str, fact_key: str, others: list[str]) -> list[str]:
    return others if dim_key == fact_key else [dim_key, *others]


def semi_join(facts: DataFrame, keys: DataFrame, fact_key: str, key: str = "id",
              support: float = HOT_KEY_SUPPORT) -> DataFrame:
    """Rows of ``facts`` whose ``fact_key`` is among ``keys[key]``, balanced for hot keys.

    Hot fact keys that are also in ``keys`` (a list no longer than the hot
    list) become a plain filter; the other rows take an ordinary semi-join.
    """
    hot = hot_keys(facts, fact_key, support)
    k = keys.select(F.col(key).alias("__key"))
    if not hot:
        return facts.join(k, facts[fact_key] == k["__key"], "left_semi")
    hot_wanted = sorted(r[0] for r in k.where(F.col("__key").isin(hot)).distinct().collect())
    is_hot = F.col(fact_key).isin(hot)
    cold = facts.where(~is_hot | F.col(fact_key).isNull())
    cold = cold.join(k.where(~F.col("__key").isin(hot)), cold[fact_key] == F.col("__key"), "left_semi")
    if not hot_wanted:
        return cold
    return facts.where(F.col(fact_key).isin(hot_wanted)).unionByName(cold)
