"""Fuzzy term expansion without comparing every pair of terms.

Two strings within ``d`` edits (insert, delete, substitute, swap neighbours)
share a string reachable from each by at most ``d`` deletions. Every query term
and vocabulary term emits its deletion variants; an equi-join on the variant
yields every candidate pair, and an exact optimal-string-alignment check (a
Pandas UDF over the candidates only) keeps the true matches. Lengths that can
never match are pruned before variants are generated, and terms too long for
variants to stay small are paired by a join on length instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from docweave.functions.edits import osa_distance

# Terms up to this length are matched through deletion variants (at most
# n * (n - 1) / 2 per term); longer ones through a join on length.
LONG_TERM = 24


def allowed_edits_col(length: Column) -> Column:
    """0 edits for 1 or 2 characters, 1 for 3 to 5, 2 beyond."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


@pandas_udf(IntegerType())
def osa_udf(a: pd.Series, b: pd.Series, limit: pd.Series) -> pd.Series:
    return pd.Series([osa_distance(x, y, int(k)) for x, y, k in zip(a, b, limit)], dtype="int32")


def deletion_variants(s: Column, max_dels: Column) -> Column:
    """Array of (variant, dels): ``s`` with 0, 1 or 2 characters removed."""
    n = F.char_length(s)
    big = F.lit(1 << 20)
    zero = F.array(F.struct(s.alias("variant"), F.lit(0).alias("dels")))
    one = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, big)).alias("variant"),
                           F.lit(1).alias("dels")),
    )
    two = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(
                    F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, j - i - 1), s.substr(j + 1, big)).alias(
                        "variant"
                    ),
                    F.lit(2).alias("dels"),
                ),
            ),
        )
    )
    empty = F.array().cast("array<struct<variant:string,dels:int>>")
    return F.concat(
        zero,
        F.when((max_dels >= 1) & (n >= 1), one).otherwise(empty),
        F.when((max_dels >= 2) & (n >= 2), two).otherwise(empty),
    )


def fuzzy_candidates(query_terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(query_term, term, edits, weight) for every vocabulary term within the allowed edits.

    ``query_terms`` has a ``query_term`` column and ``vocab`` a ``term`` column.
    weight = 1 - edits / min(len(query_term), len(term)).
    """
    q = query_terms.select("query_term").distinct().withColumn("qlen", F.char_length("query_term"))
    q = q.withColumn("allow", allowed_edits_col(F.col("qlen")))
    t = vocab.select("term").distinct().withColumn("tlen", F.char_length("term"))
    longest_query = q.agg(F.max("qlen")).first()[0]
    if longest_query is None:
        return query_terms.sparkSession.createDataFrame(
            [], "query_term string, term string, edits int, weight double"
        )
    # A term more than two characters longer than every query term matches nothing.
    t = t.where(F.col("tlen") <= longest_query + 2)
    short_q, short_t = q.where(F.col("qlen") <= LONG_TERM), t.where(F.col("tlen") <= LONG_TERM)
    qv = short_q.select("query_term", "qlen", "allow",
                        F.inline(deletion_variants(F.col("query_term"), F.col("allow"))).alias("variant", "qdels"))
    t_dels = F.when(F.col("tlen") >= 6, 2).when(F.col("tlen") >= 2, 1).otherwise(0)
    tv = short_t.select("term", "tlen", F.inline(deletion_variants(F.col("term"), t_dels)).alias("variant", "tdels"))
    tv = tv.where((F.col("tdels") < 2) | (F.char_length("variant") >= 4))
    by_variant = (
        qv.join(tv, "variant")
        .where((F.col("qdels") <= F.col("allow")) & (F.col("tdels") <= F.col("allow"))
               & (F.abs(F.col("qlen") - F.col("tlen")) <= F.col("allow")))
        .select("query_term", "term", "qlen", "tlen", "allow")
    )
    # Pairs with a term longer than LONG_TERM: only lengths within two can
    # match, so they join on length and go straight to the exact check.
    shifted = q.select("query_term", "qlen", "allow", F.explode(F.sequence(F.col("qlen") - 2, F.col("qlen") + 2)).alias("tlen"))
    by_length = (
        shifted.join(t, "tlen")
        .where(((F.col("qlen") > LONG_TERM) | (F.col("tlen") > LONG_TERM))
               & (F.abs(F.col("qlen") - F.col("tlen")) <= F.col("allow")))
        .select("query_term", "term", "qlen", "tlen", "allow")
    )
    cand = by_variant.unionByName(by_length).distinct()
    scored = cand.withColumn("edits", osa_udf("query_term", "term", "allow")).where(F.col("edits") <= F.col("allow"))
    scored = scored.withColumn(
        # An ending alone, such as a lone "s", stems to an empty term, which only equals itself.
        "weight", 1.0 - F.col("edits") / F.greatest(F.least("qlen", "tlen"), F.lit(1))
    )
    return scored.select("query_term", "term", F.col("edits").cast("int"), "weight")


def cap_expansions(candidates: DataFrame, max_expansions: int | None = None,
                   per=("query_term",)) -> DataFrame:
    """All rows, or the best ``max_expansions`` per query term (per ``per`` columns), by weight then term."""
    if max_expansions is None:
        return candidates
    w = Window.partitionBy(*per).orderBy(F.desc("weight"), F.asc("term"))
    return candidates.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= max_expansions).drop("__r")


def fuzzy_expand(query_terms: DataFrame, vocab: DataFrame, max_expansions: int | None = None) -> DataFrame:
    """(query_term, term, edits, weight): near spellings per query term, all or the best ``max_expansions``."""
    return cap_expansions(fuzzy_candidates(query_terms, vocab), max_expansions)
