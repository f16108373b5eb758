import random

from docweave.llm.substrings import without_repeats
from docweave.llm.suffix_order import suffix_array


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        text = [rng.randint(1, rng.choice([1, 2, 5, 90])) for _ in range(rng.randrange(40))] * rng.choice([1, 1, 3]) + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain(rows, length=50):
    seen, out = {}, []
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            seen[part] = min(doc_id, seen.get(part, doc_id))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] < doc_id:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def test_matches_plain_windows(spark):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choices("ab é\nxyz", k=n))
    shared = [noise(rng.choice([49, 50, 51, 90, 300])) for _ in range(12)] + ["ab" * 60, "a" * 130]
    rows = [(i * 2 + 1, "".join(rng.choice([noise(rng.randrange(60)), rng.choice(shared), rng.choice(shared)[7:]]) for _ in range(6))) for i in range(90)]
    rows += [(500, None), (501, ""), (502, rows[3][1]), (503, rows[3][1]), (504, "a" * 49), (0, "\0" * 70), (505, "\0" * 60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, low int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect())
    assert got == plain(rows)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x y z " * 20), (3, "x y z " * 20), (3, "x y z " * 20)], "doc_id long, text string")
    assert [r.n_removed for r in without_repeats(docs).collect()] == [0, 0, 0]
    assert without_repeats(docs.limit(0)).collect() == []
