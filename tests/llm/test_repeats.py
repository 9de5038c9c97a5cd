"""Removal of repeated passages and substrings against brute force."""

import hashlib
import random
from collections import Counter

from fleetwatch.llm import passage_dedup, substring_dedup
from fleetwatch.llm.merge import common, front_code, merge_runs

SCHEMA = "doc_id long, text string, n_words string"  # n_words clashes with a result column


def texts() -> list[tuple]:
    random.seed(5)
    word = lambda: random.choice("ab cd efg hijk é ñandú xyz q".split()) + str(random.randint(0, 40))
    passage = " ".join(word() for _ in range(30))
    out = [" ".join(word() for _ in range(random.randint(0, 60))) for _ in range(25)]
    out += [f"{out[i]} {passage} {out[i + 1]}\n" for i in range(6)] + [out[3]] * 3
    out += ["", " ", None, "a " * 90, "lone", "x" * 400, passage]
    return [(3 * i, t, "x") for i, t in enumerate(out)]


def test_passages(spark):
    window, docs = 9, texts()
    words = {i: (t or "").encode().split() for i, t, _ in docs}
    count = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if count[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    got = passage_dedup.without_repeats(spark.createDataFrame(docs, SCHEMA).repartition(5), window, gram=4).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_substrings(spark):
    window, docs = 25, texts()
    seen, want = set(), {}
    for i, t, _ in docs:
        data, gone = (t or "").encode(), set()
        for k in range(len(data) - window + 1):
            if data[k:k + window] in seen:
                gone.update(range(k, k + window))
            seen.add(data[k:k + window])
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want[i] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    got = substring_dedup.without_earlier(spark.createDataFrame(docs, SCHEMA).repartition(5), window, gram=8).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "one two three four", ""), (1, "one two three four", ""), (None, "one two three four", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = passage_dedup.without_repeats(docs, 3, gram=2).collect()
    assert len(got) == 3 and {r["n_removed"] for r in got} == {4}
    got = substring_dedup.without_earlier(docs, 10, gram=4).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 18), (1, 18)]
    assert passage_dedup.without_repeats(docs.limit(0)).count() == 0
    assert substring_dedup.without_earlier(docs.limit(0)).count() == 0


def test_merge():
    random.seed(1)
    for _ in range(300):
        runs = [sorted(bytes(random.choices(b"ab", k=random.randint(0, 7))) for _ in range(random.randint(0, 6)))
                for _ in range(random.randint(1, 6))]
        left = [iter(r) for r in runs]
        order = list(merge_runs([front_code(r) for r in runs]))
        merged = [next(left[r]) for r, _ in order]
        assert merged == sorted(sum(runs, []))
        assert [n for _, n in order][1:] == [common(a, b) for a, b in zip(merged, merged[1:])]
