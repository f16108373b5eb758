"""Quality rules for documents whose cutoffs are proven not to reject many good ones.

Fixed rules drop texts that are short or repeat themselves. Further rules compare a measure of the text with a
cutoff. Labelled documents decide, for each language, how strict such a cutoff may be.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.session import new_work_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
WINDOW = 3
# Of the good documents of a language, all rules together reject at most this share, ...
FALSE_REJECTIONS = 0.05
# ... except with this probability, which holds for all rules and languages at once.
RISK = 0.05
# Measure of each rule (the higher, the worse) and its possible cutoffs, strictest first.
RULES = {
    "symbols": ("n_symbols / n_words", [i / 20 for i in range(1, 41)]),
    "long_words": ("word_chars / n_words", [5 + i / 4 for i in range(61)]),
    "short_words": ("-word_chars / n_words", [-5 + i / 4 for i in range(17)]),
    "repeated_lines": ("n_dup_lines / n_lines", [i / 20 for i in range(1, 20)]),
    "repeated_words": ("n_repeat_words / n_words", [i / 50 for i in range(1, 25)]),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in a window of three that is found twice or more, the first one included.

    Windows meet by a 64-bit hash. Only texts with a repeated window have their windows sorted by it.
    """
    def covered(starts: Column) -> Column:
        reach = lambda start, i: F.least(F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)), F.lit(WINDOW))
        return F.aggregate(F.transform(starts, reach), F.lit(0), lambda total, words: total + words)

    def count(windows: Column) -> Column:
        def starts(order: Column) -> Column:
            same = lambda one, i: (F.get(order, i - 1)["hash"] == one["hash"]) | (F.get(order, i + 1)["hash"] == one["hash"])
            return F.sort_array(F.transform(F.filter(order, same), lambda one: one["start"]))

        placed = F.transform(windows, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("start")))
        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeated, _with(F.sort_array(placed), lambda order: _with(starts(order), covered))).otherwise(0)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(WINDOW))))

    return _with(words, lambda w: F.when(F.size(w) >= WINDOW, _with(windows(w), count)).otherwise(0))


def measured(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, and the counts that the rules are about; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))
    distinct = lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))
    rows = docs.select(
        *(F.col(c) for c in docs.columns if c != "text"),
        _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), sizes).alias("words"),
        _with(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), distinct).alias("lines"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    found = {"n_words": "words.n", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_lines": "lines.n",
             "n_dup_lines": "lines.repeated", "n_repeat_words": "words.repeated"}
    rows = rows.select(*(c for c in docs.columns if c != "text"), *(F.col(path).cast("long").alias(c) for c, path in found.items()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of ``k`` or fewer hits in ``n`` draws that each hit with probability ``p``; 1 from the mean on.

    Exact: walks from no hit to ``k``, with the logarithm of the last term and the sum as a multiple of it.
    """
    start = F.struct((n * math.log1p(-p)).cast("double").alias("log"), F.lit(1.0).alias("sum"))

    def add(so_far: Column, i: Column) -> Column:
        growth = (n - i + 1) * p / (i * (1 - p))
        longer = F.struct((so_far["log"] + F.log(growth)).alias("log"), (so_far["sum"] / growth + 1).alias("sum"))
        return F.when(i == 0, so_far).otherwise(longer)

    total = F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, add, lambda x: F.exp(x["log"]) * x["sum"])
    return F.when(k < n * p, total).otherwise(1.0)


def safe_cutoffs(rows: DataFrame, rules: dict = RULES, false_rejections: float = FALSE_REJECTIONS, risk: float = RISK) -> DataFrame:
    """For each ``stratum`` and rule, the ``cutoff`` that rejects most bad documents among those proven safe.

    ``rows`` are labelled documents with the measures of the rules and ``good``. A cutoff is safe when so few good
    ones are rejected that, were its true share of false rejections above the limit, this would have a chance below
    the risk. Each rule gets an equal part of the limit, each stratum and rule an equal part of the risk. Cutoffs
    are tested from the mildest to the first that fails, so their number needs no further correction. Strata with
    too few good documents, and rules that find no bad ones, get no cutoff.
    """
    tests = len(rules) * max(1, rows.select("stratum").distinct().count())
    limit = false_rejections / len(rules)
    scored = F.array(*(
        F.struct(F.lit(name).alias("rule"), F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda x: F.expr(score) > x)).alias("passed"))
        for name, (score, cutoffs) in rules.items()
    ))
    # How many cutoffs reject a document; those are the strictest ones. Level 0 stands for all documents.
    passed = rows.select("stratum", "good", F.inline(scored)).groupBy("stratum", "rule", "passed").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    levels = passed.select("stratum", "rule", "good", "bad", F.explode(F.sequence(F.lit(0), "passed")).alias("level"))
    levels = levels.groupBy("stratum", "rule", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    all_good = F.max("good").over(Window.partitionBy("stratum", "rule"))
    tested = levels.withColumn("chance", chance_of_at_most(F.col("good"), all_good, limit))
    safe = tested.where((F.col("level") > 0) & (F.col("chance") <= risk / tests) & (F.col("bad") > F.col("good")))
    best = safe.groupBy("stratum", "rule").agg(F.max_by("level", F.struct(F.col("bad") - F.col("good"), "level")).alias("level"))
    grid = F.create_map(*(x for name, (_, cutoffs) in rules.items() for x in (F.lit(name), F.array(*map(F.lit, cutoffs)))))
    return best.select("stratum", "rule", grid[F.col("rule")][F.col("level") - 1].alias("cutoff"))


def judged_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rules: dict = RULES, **limits: float) -> DataFrame:
    """Each document's counts, whether it fails the fixed rules, and whether it is ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the column ``stratum``, ``labels`` has ``doc_id`` and ``quality`` (1 for
    good documents); other columns are ignored. Documents with null or repeated ids are judged like all others but,
    as null labels, teach nothing when null. A document with differing labels counts as bad. Null is a stratum of its own.
    An empty table of labels leaves only the fixed rules.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "quality")
    measured(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")).write.parquet(f"{work}/measured")
    rows = spark.read.parquet(f"{work}/measured")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    safe_cutoffs(rows.where("NOT base_failed").join(known, "doc_id"), rules, **limits).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    ).write.parquet(f"{work}/cutoffs")
    # Written first, so Spark knows its size and broadcasts it only when it is small.
    cutoffs = spark.read.parquet(f"{work}/cutoffs").withColumnRenamed("stratum", "of")
    judged = rows.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    over = [F.coalesce(F.expr(score) > F.try_element_at("cutoffs", F.lit(name)), F.lit(False)) for name, (score, _) in rules.items()]
    rejected = F.col("base_failed")
    for one in over:
        rejected = rejected | one
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~rejected).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder, with cutoffs per language from its labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    return judged_documents(docs, labels)
