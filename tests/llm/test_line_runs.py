import random
import re

from docweave.llm.line_runs import drop_common_lines


def test_matches_plain_counts(spark):
    rng = random.Random(3)
    lines = [f"Line {i}" for i in range(40)] + ["", " \t", "\x0b", "É", "é", "x" * 5000]
    forms = lambda s: rng.choice([s, s.upper() if s.isascii() else s, f" {s}\r", f"\t{s}  "])
    rows = [(i, "\n".join(forms(rng.choice(lines[: rng.choice([5, 46])])) for _ in range(rng.randrange(9))), i) for i in range(200)]
    rows += [(300, None, 0), (301, "", 0), (None, "Line 1\nonly here", 0), (302, "\n\n", 0)]
    key = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s.strip(" \t\n\x0b\x0c\r"))
    seen = {}
    for _, text, _ in rows:
        for k in {key(s) for s in (text or "").split("\n")} - {""}:
            seen[k] = seen.get(k, 0) + 1
    want = []
    for doc_id, text, _ in rows:
        own = (text or "").split("\n")
        kept = [s for s in own if seen.get(key(s), 0) < 10]
        want.append((doc_id or -1, len(own), len(own) - len(kept), "\n".join(kept)))
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string, lines long")).collect()
    assert sorted((r.doc_id or -1, *r[1:]) for r in got) == sorted(want)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
