"""Searching the documents: BM25 relevance, fuzzy, nested and compound queries, facets.

A search is a function from a :class:`SearchIndex`, which is stored once and
serves any number of searches, to a DataFrame of hits. Query texts go through the same analysis chain as the
documents. Scores follow BM25 with k1 = 1.2 and b = 0.75 (b = 0 for keyword
fields), with statistics per field over the whole index:

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / avg_length))

Every step is a join or aggregation keyed by term or document, so the work
grows with the postings a query touches, not with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.operators import analysis as A
from docweave.operators.fuzzy import cap_expansions, fuzzy_candidates
from docweave.operators.joins import lookup_join, semi_join
from docweave.operators.many_searches import best_of_parts, counts_of_parts
from docweave.operators.search_index import SearchIndex
from docweave.session import checkpoint_root, written

K1 = 1.2
B = 0.75
# Fields of the five-field fuzzy search; genres is a keyword field among them.
MULTI_MATCH_TEXT_FIELDS = ("actors_names", "writers_names", "title", "description")
MULTI_MATCH_KEYWORD_FIELD = "genres"
# Top-level fields of the free-text search.
ALL_FIELDS_ANALYZED = ("title", "description", "directors_names", "actors_names", "writers_names")
ALL_FIELDS_KEYWORD = ("id", "genres", "title.raw")
FACET_SIZE = 100
TOP_K = 10
SCORE_DIGITS = 6
# Near spellings that the everyday searches try per query term and field, best weight first.
EXPANSIONS = 50


def _idf(n: Column, df: Column) -> Column:
    return F.log(1.0 + (n - df + 0.5) / (df + 0.5))


def analyze_queries(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(key, qpos, query_term): each query text through the document analysis chain."""
    vals = queries.select(
        F.col(key).alias("id"), F.lit("query").alias("field"), F.lit(0).alias("element"),
        F.col(text).alias("value"),
    ).where(F.col("value").isNotNull())
    terms = A.analyze_tokens(A.tokenize(vals))
    return terms.select(F.col("id").alias(key), F.col("position").alias("qpos"), F.col("term").alias("query_term"))


def single_query(spark: SparkSession, text: str) -> DataFrame:
    return spark.createDataFrame([("q", text)], "qkey string, text string")


def materialized_terms(qterms: DataFrame) -> DataFrame:
    """Analyzed query terms written once, so the plans that read them do not rerun the analysis."""
    checkpoint_root(qterms.sparkSession)
    return qterms.checkpoint(eager=True)


def query_terms(spark: SparkSession, text: str) -> DataFrame:
    """Analyzed terms of one query text (a handful of rows, broadcast where joined)."""
    return F.broadcast(materialized_terms(analyze_queries(single_query(spark, text), "qkey", "text")))


def expansions(index: SearchIndex, fields, qterms: DataFrame, fuzzy: bool = False, blend_df: bool = True,
               max_expansions: int | None = None) -> DataFrame:
    """The index terms that each query term stands for: ``field``, ``query_term``, ``term``, ``weight``, ``idf`` and the
    field's average length ``avg``.

    ``qterms`` has a column ``query_term``; repeats make no difference here. With ``fuzzy`` each term expands to near
    spellings weighted by 1 - edits / length, all of them or the best ``max_expansions`` per field; with ``blend_df``
    all expansions of a term in a field share their largest document frequency.
    """
    stats = [(f, float(n), avg) for f, (n, avg) in index.stats.items() if f in set(fields)]
    # One row per field: a bounded broadcast.
    field_stats = F.broadcast(index.spark.createDataFrame(stats, "field string, n double, avg double"))
    vocab = index.vocabulary(*fields)
    distinct_q = qterms.select("query_term").distinct()
    if fuzzy:
        near = fuzzy_candidates(distinct_q, vocab).select("query_term", "term", "weight").join(vocab, "term")
        exp = cap_expansions(near, max_expansions, ["field", "query_term"])
    else:
        exp = distinct_q.join(vocab, F.col("query_term") == F.col("term")).withColumn("weight", F.lit(1.0))
    if blend_df:
        exp = exp.withColumn("df", F.max("df").over(Window.partitionBy("field", "query_term")))
    exp = exp.join(field_stats, "field").withColumn("idf", _idf(F.col("n"), F.col("df")))
    # Written, so Spark knows how many there are: few are broadcast, and the entries need no shuffle.
    return written(exp.select("field", "query_term", "term", "weight", "idf", "avg"), "expansions")


def _norm(keyword: bool) -> Column:
    return F.lit(K1) if keyword else K1 * ((1 - B) + B * F.col("length") / F.col("avg"))


def term_scores(index: SearchIndex, fields, qterms: DataFrame, keyword: bool = False, **options) -> DataFrame:
    """What each term adds to each matching unit: ``field``, ``query_term``, ``term``, ``id``, ``unit``, ``weight``,
    ``tf``, ``idf``, ``norm`` and ``score``.

    All fields go through one plan, keyed by field, so a search of several fields shuffles once per step rather than
    once per field. For the options see :func:`expansions`.
    """
    exp = expansions(index, fields, qterms, **options)
    hits = index.entries_of(exp).where(F.col("field").isin(*fields)).join(exp, ["field", "term"])
    hits = hits.withColumn("norm", _norm(keyword))
    part = F.col("weight") * F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + F.col("norm"))
    return hits.select("field", "query_term", "term", "id", "unit", "weight", "tf", "idf", "norm", part.alias("score"))


def fields_scores(index: SearchIndex, fields, qterms: DataFrame, **options) -> DataFrame:
    """(qkey, field, id, unit, score) of every unit of the fields matching the query terms; see :func:`term_scores`.

    ``qterms`` holds one row per query-term occurrence (qkey, query_term), so a repeated term counts each time.
    """
    parts = term_scores(index, fields, qterms, **options)
    per_term = parts.groupBy("field", "query_term", "id", "unit").agg(F.sum("score").alias("s"))
    occ = qterms.groupBy("qkey", "query_term").agg(F.count(F.lit(1)).alias("mult"))
    joined = per_term.join(occ, "query_term")
    return joined.groupBy("qkey", "field", "id", "unit").agg(F.sum(F.col("s") * F.col("mult")).alias("score"))


def field_scores(index: SearchIndex, field: str, qterms: DataFrame, **options) -> DataFrame:
    """(qkey, id, unit, score) for one field; see :func:`fields_scores`."""
    return fields_scores(index, [field], qterms, **options).drop("field")


def _raw_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """The whole query text as one keyword term."""
    return queries.select(F.col(key).alias("qkey"), F.lit(0).alias("qpos"), F.col(text).alias("query_term")).where(
        F.col("query_term").isNotNull()
    )


def _doc_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("qkey", "id").agg(F.max("score").alias("score"))


def multi_match_scores(index: SearchIndex, queries: DataFrame, key: str = "qkey", text: str = "text",
                       max_expansions: int | None = None) -> DataFrame:
    """(qkey, id, score): best field score over the five fuzzy fields, for many queries.

    Near spellings are found once against the four text fields' combined
    vocabulary, then capped per field if asked, and the four fields are scored in one
    plan.
    """
    qterms = materialized_terms(analyze_queries(queries, key, text).withColumnRenamed(key, "qkey"))
    text_scores = fields_scores(index, MULTI_MATCH_TEXT_FIELDS, qterms, fuzzy=True, max_expansions=max_expansions)
    genre_scores = field_scores(index, MULTI_MATCH_KEYWORD_FIELD, _raw_terms(queries, key, text),
                                fuzzy=True, keyword=True, blend_df=False)
    return _doc_scores(text_scores.drop("field").unionByName(genre_scores))


def match_all(docs: DataFrame) -> DataFrame:
    return docs.withColumn("score", F.lit(1.0))


def term_lookup(docs: DataFrame, field: str = "id", value: str | None = None) -> DataFrame:
    """Stored documents whose keyword field equals ``value`` exactly."""
    if value is None:
        return docs.limit(0)
    v = F.lit(value)
    if field == "id":
        cond = F.col("id") == v
    elif field == "title.raw":
        cond = F.col("title") == v
    elif field == "genres":
        cond = F.coalesce(F.array_contains("genres", v), F.lit(False))
    elif field in ("directors.id", "actors.id", "writers.id"):
        lst = field.split(".")[0]
        cond = F.coalesce(F.exists(lst, lambda p: p["id"] == v), F.lit(False))
    else:
        raise ValueError(f"not a keyword field: {field}")
    return docs.where(cond)


def match_text(index: SearchIndex, field: str, text: str) -> DataFrame:
    """(id, matched_terms): documents whose field holds any analyzed query term."""
    q = query_terms(index.spark, text).select(F.col("query_term").alias("term")).distinct()
    p = index.entries_of(q).where(F.col("field") == field).join(q, "term")
    return p.groupBy("id").agg(F.countDistinct("term").cast("int").alias("matched_terms"))


def bm25_score(index: SearchIndex, field: str, text: str) -> DataFrame:
    s = field_scores(index, field, query_terms(index.spark, text))
    return s.groupBy("id").agg(F.sum("score").alias("score"))


def fuzzy_match(index: SearchIndex, field: str, text: str, max_expansions: int | None = None) -> DataFrame:
    s = field_scores(index, field, query_terms(index.spark, text), fuzzy=True, max_expansions=max_expansions)
    return s.groupBy("id").agg(F.sum("score").alias("score"))


def multi_match(index: SearchIndex, text: str, max_expansions: int | None = None) -> DataFrame:
    scores = multi_match_scores(index, single_query(index.spark, text), max_expansions=max_expansions)
    return scores.select("id", "score")


def hit_count(index: SearchIndex, text: str, max_expansions: int | None = None) -> DataFrame:
    hits = multi_match(index, text, max_expansions).agg(F.count(F.lit(1)).alias("hits"))
    return hits.select(F.lit(text).alias("query_text"), "hits")


def nested_match(index: SearchIndex, path: str, text: str, all_terms: bool = False) -> DataFrame:
    """(id, matched_elements, score): people of one list matching the query, averaged per film."""
    qterms = query_terms(index.spark, text)
    held = term_scores(index, [f"{path}.name"], qterms)
    occ = qterms.groupBy("query_term").agg(F.count(F.lit(1)).alias("mult"))
    scores = held.join(occ, "query_term").groupBy("id", "unit").agg(
        F.sum(F.col("score") * F.col("mult")).alias("score"), F.count(F.lit(1)).alias("n")
    )
    if all_terms:
        need = qterms.agg(F.count_distinct("query_term").alias("need"))
        scores = scores.join(F.broadcast(need), F.col("n") == F.col("need"))
    return scores.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("matched_elements"), F.avg("score").alias("score")
    )


def bool_must(clauses: list[DataFrame]) -> DataFrame:
    """Documents matched by every clause, with the sum of the clause scores."""
    out = clauses[0].select("id", F.col("score").alias("__s0"))
    for i, c in enumerate(clauses[1:], start=1):
        out = out.join(c.select("id", F.col("score").alias(f"__s{i}")), "id")
    total = sum((F.col(f"__s{i}") for i in range(len(clauses))), F.lit(0.0))
    return out.select("id", total.alias("score"))


def search_all_fields(index: SearchIndex, text: str) -> DataFrame:
    """Free-text search: analyzed top-level fields by BM25, keyword fields by whole value."""
    q = single_query(index.spark, text)
    qterms = F.broadcast(materialized_terms(analyze_queries(q, "qkey", "text")))
    analyzed = fields_scores(index, ALL_FIELDS_ANALYZED, qterms)
    raw = F.broadcast(_raw_terms(q, "qkey", "text"))
    whole = fields_scores(index, ALL_FIELDS_KEYWORD, raw, keyword=True)
    return _doc_scores(analyzed.unionByName(whole).drop("field")).select("id", "score")


def terms_facet(docs: DataFrame, size: int = FACET_SIZE) -> DataFrame:
    """(genre, doc_count, rank): the ``size`` most common genres, ties by name."""
    g = docs.select(F.explode(F.array_distinct("genres")).alias("genre")).where(F.col("genre").isNotNull())
    counts = g.groupBy("genre").agg(F.count(F.lit(1)).alias("doc_count"))
    top = counts.orderBy(F.desc("doc_count"), F.asc("genre")).limit(size)
    w = Window.orderBy(F.desc("doc_count"), F.asc("genre"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def ranked(scores: DataFrame, k: int, part: str | None = None) -> DataFrame:
    """Top ``k`` by score rounded to six digits, ties to the smaller id, with rank 1..k.

    Per partition key Spark keeps only ``k`` rows per task before the shuffle
    (window group limit), so a query with many hits stays cheap.
    """
    key = F.round("score", SCORE_DIGITS)
    if part is None:
        top = scores.orderBy(key.desc(), F.asc("id")).limit(k)
        w = Window.orderBy(F.round("score", SCORE_DIGITS).desc(), F.asc("id"))
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    w = Window.partitionBy(part).orderBy(key.desc(), F.asc("id"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_hits(index: SearchIndex, text: str, k: int = TOP_K, max_expansions: int | None = None) -> DataFrame:
    top = ranked(multi_match(index, text, max_expansions), k)
    return top.join(index.docs.select("id", "title"), "id").select("rank", "id", "score", "title")


def facet_search_hits(index: SearchIndex, text: str, size: int = FACET_SIZE, max_expansions: int | None = None) -> DataFrame:
    hits = multi_match(index, text, max_expansions).select("id")
    return terms_facet(index.docs.join(hits, "id", "left_semi"), size)


def best_candidates(lists: DataFrame, asked: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The documents that can be among the ``k`` best of each text, and the terms to score them by.

    ``asked`` has ``qkey``, ``field``, ``query_term`` and ``mult``. The score of the k-th best document of a text's
    best term is the least that a hit needs. The terms of a field are ordered by their highest score. A document whose
    last matching term is ``t`` gains at most its own score for ``t`` and the highest ones of the terms before, so
    blocks that stay below the least are skipped. No hit is lost, and ties at the end all stay.
    """
    levels = lists.groupBy("field", "query_term", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("lowest"), F.max("score").alias("highest")
    )
    blocks = written(levels, "blocks")
    down = Window.partitionBy("field", "query_term").orderBy(F.desc("block"))
    enough = F.when(F.col("upto") >= k, F.col("lowest"))
    tops = blocks.withColumn("upto", F.sum("n").over(down)).groupBy("field", "query_term").agg(
        F.max("highest").alias("top"), F.max(enough).alias("kth")
    )
    terms = asked.join(tops, ["field", "query_term"]).withColumn("top", F.col("top") * F.col("mult"))
    before = Window.partitionBy("qkey", "field").orderBy("top", "query_term").rowsBetween(Window.unboundedPreceding, -1)
    least = F.max(F.col("kth") * F.col("mult")).over(Window.partitionBy("qkey"))
    terms = written(terms.select(
        "qkey", "field", "query_term", "mult", F.coalesce(F.sum("top").over(before), F.lit(0.0)).alias("others"),
        F.coalesce(least, F.lit(0.0)).alias("least"),
    ), "asked-terms")
    reach = F.col("highest") * F.col("mult") + F.col("others")
    alive = terms.join(blocks, ["field", "query_term"]).where(reach >= F.col("least") - 10.0**-SCORE_DIGITS)
    found = alive.select("qkey", "field", "query_term", "block").join(lists, ["field", "query_term", "block"])
    return found.select("qkey", "field", "id").distinct(), terms.select("qkey", "field", "query_term", "mult")


def _weighted_texts(index: SearchIndex, search_log: DataFrame, max_expansions: int | None,
                    whole_field: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """The distinct logged texts as weighted sums of index terms, for :mod:`docweave.operators.many_searches`.

    Returns the texts (``text``, ``qkey``), their numbered terms (``field``, ``term``, ``number``), the entries of
    these terms, each text's words, and the terms of every word with their weights. The whole text is one more word, which
    is looked up among the genres. ``whole_field`` adds all terms of a field to the entries.
    """
    texts = written(search_log.select(F.col("query_text").alias("text")).distinct().withColumn("qkey", F.monotonically_increasing_id()), "texts")
    qterms = materialized_terms(analyze_queries(texts, "qkey", "text"))
    raw = _raw_terms(texts, "qkey", "text")
    near = expansions(index, MULTI_MATCH_TEXT_FIELDS, qterms, fuzzy=True, max_expansions=max_expansions)
    near_whole = expansions(index, [MULTI_MATCH_KEYWORD_FIELD], raw, fuzzy=True, blend_df=False)
    known = near.unionByName(near_whole).select("field", "term")
    if whole_field:
        known = known.unionByName(index.vocabulary(whole_field).select("field", "term"))
    numbered = written(known.distinct().withColumn("number", F.monotonically_increasing_id()), "numbered-terms")

    both = near.withColumn("whole", F.lit(False)).unionByName(near_whole.withColumn("whole", F.lit(True)))
    packed = both.join(numbered, ["field", "term"]).groupBy("query_term", "whole").agg(
        F.array_sort(F.collect_list(F.struct("number", (F.col("weight") * F.col("idf")).alias("weight")))).alias("w"))
    words = written(packed.select("query_term", "whole", F.monotonically_increasing_id().alias("word"),
                                  F.col("w.number").alias("terms"), F.col("w.weight").alias("weights")), "words")
    spoken = qterms.select("qkey", "query_term", F.lit(False).alias("whole")).unionByName(
        raw.select("qkey", "query_term", F.lit(True).alias("whole")))
    asked = spoken.join(words.select("query_term", "whole", "word"), ["query_term", "whole"]).groupBy("qkey").agg(
        F.array_sort(F.collect_list("word")).alias("words"))

    fields = (*MULTI_MATCH_TEXT_FIELDS, MULTI_MATCH_KEYWORD_FIELD)
    avg = F.create_map(*(F.lit(x) for f in fields for x in (f, index.stats.get(f, (0, 1.0))[1])))
    held = index.entries_of(numbered).where(F.col("field").isin(*fields)).join(numbered, ["field", "term"])
    norm = F.when(F.col("field") == MULTI_MATCH_KEYWORD_FIELD, _norm(True)).otherwise(_norm(False))
    share = F.col("tf") * (K1 + 1) / (F.col("tf") + norm)
    field = F.array_position(F.array(*map(F.lit, fields)), F.col("field")) - 1
    entries = held.withColumn("avg", avg[F.col("field")]).select(
        "id", field.cast("int").alias("field"), F.col("number").alias("term"), share.alias("share"))
    return texts, numbered, entries, asked, words


def _documents(index: SearchIndex) -> int:
    return index.stats.get("id", (0, 0.0))[0]


def result_pages(index: SearchIndex, search_log: DataFrame, k: int = TOP_K, max_expansions: int | None = None) -> DataFrame:
    """(query_text, rank, id, score): the ``k`` best films of each distinct logged text by five-field fuzzy search.

    Each part of the documents gives its own best ones for every text, and the page is chosen from these.
    """
    texts, _, entries, asked, words = _weighted_texts(index, search_log, max_expansions)
    best = ranked(best_of_parts(entries, asked, _documents(index), k, SCORE_DIGITS, words), k, part="qkey")
    return best.join(texts, "qkey").select(F.col("text").alias("query_text"), "rank", "id", "score")


def batch_search(index: SearchIndex, search_log: DataFrame, k: int = TOP_K, max_expansions: int | None = None) -> DataFrame:
    """Each logged query's ``k`` best films by five-field fuzzy search.

    Repeated query texts are searched once; their hits are joined back to every query id, with a
    join that stays balanced for very frequent texts.
    """
    top = result_pages(index, search_log, k, max_expansions)
    out = lookup_join(search_log.select("query_id", "query_text"), top, "query_text", "query_text", how="inner")
    return out.select("query_id", "rank", "id", "score")


def search_changes(old: SearchIndex, new: SearchIndex, search_log: DataFrame, k: int = TOP_K,
                   max_expansions: int | None = None) -> DataFrame:
    """How the result pages of the logged texts differ between two indexes.

    (query_text, id, old_rank, new_rank, searches): documents on only one of a text's two pages, or on both at
    different ranks. ``searches`` counts how often the text was asked. Equal indexes give no rows.
    """
    before, after = (
        written(result_pages(index, search_log, k, max_expansions), "pages").select("query_text", "id", F.col("rank").alias(name))
        for index, name in ((old, "old_rank"), (new, "new_rank"))
    )
    moved = before.join(after, ["query_text", "id"], "full").where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    asked = search_log.groupBy("query_text").agg(F.count(F.lit(1)).alias("searches"))
    return moved.join(asked, "query_text")


def facet_logged_searches(index: SearchIndex, search_log: DataFrame, size: int = FACET_SIZE,
                          max_expansions: int | None = None) -> DataFrame:
    """(query_text, genre, doc_count, rank): the genres among all matches of every logged text.

    Each part of the documents counts its own matches, so no text is joined to its documents.
    """
    texts, numbered, entries, asked, words = _weighted_texts(index, search_log, max_expansions, MULTI_MATCH_KEYWORD_FIELD)
    counts = counts_of_parts(entries, asked, _documents(index), len(MULTI_MATCH_TEXT_FIELDS), words)
    totals = counts.groupBy("qkey", F.col("term").alias("number")).agg(F.sum("n").alias("doc_count"))
    named = totals.join(numbered.select("number", F.col("term").alias("genre")), "number")
    order = Window.partitionBy("qkey").orderBy(F.desc("doc_count"), "genre")
    top = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return top.join(texts, "qkey").select(F.col("text").alias("query_text"), "genre", "doc_count", "rank")


def search_explain(index: SearchIndex, text: str, max_expansions: int | None = None) -> DataFrame:
    """The five-field score of every matching document, broken down by field, query term and near spelling.

    ``field_score`` sums a document's rows of one field; ``best`` marks the field that gives the document's score.
    """
    one = single_query(index.spark, text)
    qterms = query_terms(index.spark, text)
    by_term = term_scores(index, MULTI_MATCH_TEXT_FIELDS, qterms, fuzzy=True, max_expansions=max_expansions)
    raw = _raw_terms(one, "qkey", "text")
    whole = term_scores(index, [MULTI_MATCH_KEYWORD_FIELD], raw, fuzzy=True, keyword=True, blend_df=False)
    # A word of the text may equal the whole text, but only the whole text is looked up among the genres.
    times = qterms.groupBy("query_term").agg(F.count(F.lit(1)).alias("mult"))
    rows = by_term.join(times, "query_term").unionByName(whole.withColumn("mult", F.lit(1)))
    rows = rows.withColumn("score", F.col("score") * F.col("mult"))
    rows = rows.withColumn("field_score", F.sum("score").over(Window.partitionBy("id", "field")))
    shown = F.round("field_score", SCORE_DIGITS)
    rows = rows.withColumn("best", shown == F.max(shown).over(Window.partitionBy("id")))
    return rows.select("id", "field", "query_term", "term", "weight", "tf", "idf", "norm", "score", "field_score", "best")


def unanswered_searches(index: SearchIndex, search_log: DataFrame) -> DataFrame:
    """Logged texts that the five-field fuzzy search finds nothing for, with how often and when they were asked.

    A search finds a film exactly when one of its terms has a near spelling in the text fields, or the whole
    text has one among the genres. So texts meet the vocabulary only, and no film is scored.
    """
    texts = search_log.select(F.col("query_text").alias("text")).distinct().withColumn("qkey", F.col("text"))
    qterms = materialized_terms(analyze_queries(texts, "qkey", "text"))
    known = fuzzy_candidates(qterms, index.vocabulary(*MULTI_MATCH_TEXT_FIELDS)).select("query_term").distinct()
    by_term = semi_join(qterms, known, "query_term", "query_term").select("qkey")
    by_genre = fuzzy_candidates(_raw_terms(texts, "qkey", "text"), index.vocabulary(MULTI_MATCH_KEYWORD_FIELD))
    answered = by_term.union(by_genre.select("query_term")).distinct()
    asked = search_log.groupBy("query_text").agg(
        F.count(F.lit(1)).alias("searches"), F.min("issued_at").alias("first_issued"), F.max("issued_at").alias("last_issued")
    )
    with_terms = qterms.select(F.col("qkey").alias("analyzed")).distinct()
    return (
        asked.join(answered, F.col("query_text") == F.col("qkey"), "left_anti")
        .join(with_terms, F.col("query_text") == F.col("analyzed"), "left")
        .select("query_text", "searches", "first_issued", "last_issued", F.col("analyzed").isNotNull().alias("has_terms"))
    )
