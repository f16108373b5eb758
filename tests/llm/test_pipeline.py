import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    """A few made-up documents: two near copies, one benchmark passage, one without letters."""
    from tests.llm.test_language import text
    import random

    rng = random.Random(6)
    rows = [(i, text(rng, ("en", "de")[i % 2], 50), ("en", "de")[i % 2], f"s{i % 2}", 1) for i in range(40)]
    rows[7] = (7, rows[3][1], "de", "s1", 1)
    passage = text(rng, "fr", 30)
    rows[8] = (8, rows[8][1] + " " + passage, "en", "s0", 1)
    rows[9] = (9, "123 456", None, "s1", 1)
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    gone = [{9}, {7}, {8}]
    left = set(range(40))
    for (_, stage), ids in zip(corpus_pipeline.STAGES, gone):
        docs = stage(spark, docs, folder)
        left -= ids
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in docs.collect()} == left
    stored = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in stored.collect()} <= left and stored.count() > 20


def test_only_learned_languages_stay(spark):
    """Made-up texts without a label, next to labelled ones in two languages."""
    from tests.llm.test_language import text
    import random

    rng = random.Random(3)
    rows = [(i, text(rng, ("en", "de")[i % 2], 50), ("en", "de")[i % 2]) for i in range(60)]
    clean = ["the", "Cht ung!", "ing tion and th", text(rng, "en", 3), text(rng, "de", 3), text(rng, "en", 200), text(rng, "en") + " " + text(rng, "de")]
    other = [text(rng, "fr", 30), text(rng, "fr", 300), "Эти слова написаны на языке, которого нет среди размеченных текстов"]
    rows += [(100 + i, t, None) for i, t in enumerate(clean)] + [(200 + i, t, None) for i, t in enumerate(other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(60), *range(100, 100 + len(clean))}


def test_null_and_repeated_ids(spark, tmp_path):
    """Made-up texts: each row is judged by its own text, whatever its id."""
    from tests.llm.test_language import text
    import random

    rng = random.Random(12)
    a, b, c, d, e = (text(rng, "en", 60) for _ in range(5))
    passage = text(rng, "fr", 30)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, passage), (None, passage), (None, e)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    found = lambda docs: sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert found(single) == sorted([(1, a), (2, b), (None, c), (3, d), (3, passage), (None, e)], key=str)
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert found(clean) == sorted([r for r in rows if r[1] != passage], key=str)
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and found(mixed) == sorted(rows, key=str)


def test_unlabelled_and_empty_documents(spark, tmp_path):
    """Made-up texts without any language label: all with letters stay. An empty table passes every stage."""
    rows = [(1, "one text", None), (2, "12 34", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' AS source", "1L AS n_chars")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
