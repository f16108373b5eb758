import random
import re

from docweave.llm.mixing import mix_plan, mixed_documents, source_mix


def plain_targets(sizes):
    """Share the total by weight, cap at three times the source, and share what is over again."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        for s in over or open_:
            target[s] = 3 * sizes[s] if over else level * weight[s]
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over or open_
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        source = rng.choice(["a"] * 20 + ["b", "B", "é", None, "c", "c", "c"])
        rows.append((i, rng.choice(["w ", "w\t\n", "ü x "]) * rng.randrange(60), source, i))
    rows += [(5000, None, "nothing", 0), (5001, " ", "nothing", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = {r.doc_id: r for r in mix_plan(docs).collect()}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    sizes = {}
    for i, _, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + words[i]
    target = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for i, _, s, _ in rows:
        r = got[i]
        assert (r.size, r.source_size) == (words[i], sizes[s]) and abs(r.target - target[s]) < 1e-6
        assert r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 120 for s in sizes), (taken, target)
    assert sum(taken.values()) <= sum(sizes.values())
    again = {r.doc_id: r.taken for r in mix_plan(docs.repartition(5)).collect()}
    assert again == {i: r.taken for i, r in got.items()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got.values() if r.taken)


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "a")], "doc_id long, text string, source string")
    assert sorted((r.size, r.target, r.taken) for r in mix_plan(docs).collect()) == [(0, 0.0, 0)] * 2
    assert mix_plan(docs.limit(0)).collect() == []


def test_long_documents_leave_no_source_short(spark):
    """A source of one long text, one whose next text never fits, and rows that repeat."""
    rows = [(0, "w " * 1000, "a")] + [(i, "w " * (400 if i % 3 else 7), "b") for i in range(1, 60)] + [(99, "w " * 50, "c")] * 22
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mix_plan(docs).collect()
    target = {r.source_size: r.target for r in plan}
    taken = dict.fromkeys(target, 0)
    for r in plan:
        taken[r.source_size] += r.taken
        assert r.taken <= 3 * r.size
    assert len(plan) == len(rows) and all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target if s != 1000), (taken, target)
    # The long text is taken whole as often as brings its source nearest to the target.
    assert abs(taken[1000] - target[1000]) <= 510


def test_every_source_lands_near_its_target(spark, sf001):
    sources = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source")
    plan = source_mix(spark, sf001).join(sources, "doc_id").groupBy("source", "target").agg({"taken": "sum"}).collect()
    assert all(abs(r["sum(taken)"] - r.target) <= 0.05 * r.target for r in plan), plan
