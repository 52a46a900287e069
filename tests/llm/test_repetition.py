"""Repeated strings, spelling variants and periodic runs against brute force.  All texts are made up for the tests."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scribeflow.llm import repeats, runs, spelling

SCHEMA = "doc_id long, text string, kept string, runs int, collapsed int, n_bytes int"      # with clashing names


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def without_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = {}
    for n, r in enumerate(raw):
        gone = {j for i in range(len(r) - length + 1) if seen[r[i:i + length]] > 1 for j in range(i, i + length)}
        out[n] = (bytes(b for j, b in enumerate(r) if j not in gone), len(r), len(gone), len([j for j in gone if j - 1 not in gone]))
    return out


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 500)      # longer texts are worked on in portions
    pick = random.Random(3)
    shared = ["".join(pick.choices("abé ", k=pick.randint(20, 90))) for _ in range(12)]
    texts = ["".join(pick.choice([pick.choice(shared), "".join(pick.choices("abcdefgh", k=30))]) for _ in range(pick.randint(1, 12)))
             for _ in range(60)]
    texts += [None, "", "short", "x" * 900, "ab" * 400, texts[0], texts[1] + "!", "漢字" * 30, "".join(pick.choices("xyz", k=2000))]
    docs = frame(spark, texts)
    found = repeats.drop_repeats(docs, 40)
    assert found.columns == ["doc_id", "text", "runs", "collapsed", "kept", "n_bytes", "n_removed", "n_spans"]
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()}
    assert got == without_repeats(texts, 40)


def test_repeated_rows_lose_all_strings(spark):
    docs = spark.createDataFrame([(1, "abcdefghij" * 3), (1, "abcdefghij" * 3), (None, "0123456789abcdefghijk"), (2, "own text of this row")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.drop_repeats(docs, 16).collect())
    assert got == [(0, 0), (1, 30), (1, 30), (2, 0)]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def is_near(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def test_variants_equal_brute_force(spark):
    pick = random.Random(8)
    words = {"".join(pick.choices("abÀç", k=pick.randint(4, 9))) for _ in range(500)} | {"q" * 80, "q" * 81, "q" * 70 + "z" + "q" * 10}
    counted = {w: pick.randint(1, 40) for w in sorted(words)}
    said = [w for w, n in counted.items() for _ in range(n)]
    pick.shuffle(said)
    texts = [" ".join(said[i:i + 50]).replace(" ", pick.choice([" ", "-", "3 ", "漢"])) for i in range(0, len(said), 50)] + [None, "", "ABABA ababA"]
    counted["ababa"] = counted.get("ababa", 0) + 2
    n = {w: c for w, c in counted.items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and v != w and is_near(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    for size in (spelling.HELD, 40):        # with few and with many letters in the outer grams
        got = spelling.group_variants(frame(spark, texts), dictionary=size).select("word", "n", "n_near", "form", "form_n", "root")
        assert {tuple(r) for r in got.collect()} == want
    assert spelling.group_variants(frame(spark, texts).limit(0)).count() == 0


def runs_by_brute_force(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length, part = i - start + period, words[start:i + period]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if length >= max(least, 2 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_equal_brute_force(least):
    pick = random.Random(least)
    for _ in range(800):
        words = pick.choices("abcde"[:pick.choice([1, 2, 3, 5])], k=pick.randint(0, 50))
        at = pick.randint(0, len(words))
        words = words[:at] + words[at:at + pick.randint(1, 9)] * pick.randint(0, 4) + words[at:]
        found, left = runs.text_runs(" ".join(words), least)
        want = runs_by_brute_force(words, least)
        assert [tuple(r.values()) for r in found] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert left == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_documents(spark):
    texts = ["na " * 20 + "batman", "a b\tc\n" * 6, None, "", " ", "one two three"]
    found = runs.collapse_runs(frame(spark, texts))
    assert found.columns == ["doc_id", "text", "kept", "n_bytes", "runs", "collapsed"]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {0: ([(0, 20, 1)], "na batman"), 1: ([(0, 12, 2)], "a b c"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], "one two three")}


def test_long_repetitive_text_takes_seconds():
    begun = time.time()
    found, left = runs.text_runs("the same five words again " * 20_000, 12)
    assert [tuple(r.values()) for r in found] == [(0, 100_000, 5)] and left == "the same five words again"
    assert time.time() - begun < 60
