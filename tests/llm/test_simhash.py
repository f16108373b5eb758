import random

import xxhash

from docweave.operators.graph import components
from docweave.llm import simhash


def plain_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most three bits, by comparing everything."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_groups_match_plain_comparison(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("lorem ipsum dolor sit amet Ünder ÀB x1 the of and".split()) + str(rng.randrange(40))
    texts = [None, "", " \n\t", "one", "one two", "ONE two"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 40, 300, 700]))]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            texts += ["  ".join(copy), " ".join(copy)]
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_print(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_links_connect_what_plain_comparison_connects(spark, monkeypatch):
    """Dense clusters, also when subtrees are small enough to be cut into branches."""
    rng = random.Random(9)
    prints = set()
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(25):
            near = base
            for _ in range(rng.randrange(5)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", 4)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = {r.node: r.root for r in components(links).collect()}
    want = plain_groups({p: p % (1 << 64) for p in signed})
    assert {p: roots.get(p, p) for p in signed} == want


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(rows).collect()) == [(0, 7), (7, 7), (7, 7)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 50).selectExpr("id u", "id - 1 v")
    assert {r.root for r in components(chain).collect()} == {0}
