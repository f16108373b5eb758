import random
from itertools import combinations

from docweave.llm.decontaminate import OVERLAP_SHARE, OVERLAP_WORDS, benchmark_overlaps

VOCABULARY = [a + b for a in "ka lo mi nu re so ta vu".split() for b in "da fe gi ho ju le".split()]


def plain(docs, items):
    """Pairs with an aligned window of enough equal words, by trying every alignment."""
    found = set()
    for doc_id, text in docs:
        for item_id, item in items:
            a, b = text.lower().split(), item.lower().split()
            need = min(OVERLAP_WORDS, len(b))
            for shift in range(-len(b), len(a)):
                same = [i for i in range(len(b)) if 0 <= i + shift < len(a) and a[i + shift] == b[i]]
                if any(sum(s <= i < s + need for i in same) >= OVERLAP_SHARE * need for s in range(max(0, -shift), min(len(b), len(a) - shift) - need + 1)):
                    found.add((doc_id, item_id))
    return found


def test_finds_passages_with_exchanged_words(spark):
    rng = random.Random(8)
    words = lambda n: rng.choices(VOCABULARY, k=n)
    items = [(i, " ".join(words(rng.randint(14, 40)))) for i in range(8)]
    docs = []
    for i in range(60):
        body = words(60)
        if i % 3:
            passage = rng.choice(items)[1].split()
            if i % 2:
                passage[5::8] = words(len(passage[5::8]))
            body[20:20] = passage if i % 5 else passage[: len(passage) // 2]
        docs.append((i, " ".join(body).title() if i % 4 else " ".join(body)))
    got = benchmark_overlaps(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == plain(docs, items)
    for r in got:
        assert r.n_equal >= OVERLAP_SHARE * OVERLAP_WORDS and r.n_equal <= r.n_words


def test_finds_short_items_with_any_words_exchanged(spark):
    rng = random.Random(5)
    items = [(n, " ".join(rng.sample(VOCABULARY, n))) for n in range(1, 14)]
    docs = []
    for n, item in items:
        for changed in [(), *combinations(range(n), 1), *combinations(range(n), 2), *combinations(range(n), 3)]:
            passage = ["other" if i in changed else word for i, word in enumerate(item.split())]
            docs.append((len(docs), " ".join(["before"] * (len(docs) % 3) + passage + ["after"] * (len(docs) % 2))))
    got = benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == plain(docs, items)


def test_odd_rows(spark):
    passage = " ".join(VOCABULARY[:20])
    docs = [(1, None), (2, ""), (3, passage), (3, passage), (None, passage), (4, "x " * 30_000 + passage)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (None, passage), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    got = sorted(tuple(r) for r in benchmark_overlaps(docs, items).collect())
    assert got == [(3, 7, 0, 20, 20), (4, 7, 30_000, 20, 20)]
    assert benchmark_overlaps(docs.limit(0), items).collect() == []
    assert benchmark_overlaps(docs, items.limit(0)).collect() == []
