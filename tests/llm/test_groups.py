"""Searches, links, rules and mixtures against brute force.  All rows are made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scribeflow.llm import jaccard, mixing, search, urls, vectors
from scribeflow.llm.groups import connected
from scribeflow.llm.tables import CLEANUP, scratch, stored


def reach(n, links):
    """The smallest index each of ``n`` items reaches."""
    low = list(range(n))
    while True:
        new = [min([low[i], *(low[j] for j in range(n) if links[i][j])]) for i in range(n)]
        if new == low:
            return low
        low = new


def test_connected_follows_long_chains(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (200, 101)]
    found = {r["item"]: r["group"] for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 100}


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(260, 16))
    x[60:140] = x[0] + rng.normal(size=(80, 16)) * 0.03      # a group wider than any window
    x[140:150] = x[1]
    rows = [(i, v.tolist(), int(i % 90 == 5)) for i, v in enumerate(x)]
    odd = [(300, None, 0), (301, [], 0), (302, [None] * 16, 0), (303, [math.nan] * 16, 0), (304, [0.0] * 16, 0),
           (305, x[0].tolist(), None), (306, [1.0, 2.0], 0), (307, [math.inf] * 16, 0)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), x


def test_top_k_equals_brute_force(embeddings, monkeypatch):
    df, x = embeddings
    monkeypatch.setattr(search, "TILE", 20)
    monkeypatch.setattr(search, "FAN_IN", 3)
    ids = [*range(260), 304, 305]
    whole = np.floor(256 * np.vstack([x, np.zeros(16), x[0]])).astype(int)
    want = []
    for i in [i for i in range(len(ids)) if ids[i] % 50 == 0]:
        best = sorted((-int(whole[i] @ whole[j]), ids[j]) for j in range(len(ids)) if j != i)[:5]
        want += [(ids[i], rank, vec, -score) for rank, (score, vec) in enumerate(best, 1)]
    found = search.top_k(df.union(df.where("vec_id < 9")), F.col("vec_id") % 50 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_top_k_does_not_copy_vectors_for_every_pair_of_blocks(embeddings, monkeypatch):
    monkeypatch.setattr(search, "TILE", 20)
    plan = search.top_k(embeddings[0], F.col("vec_id") % 5 == 0)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(query_id" in shuffles[0], plan      # only the short lists of each query


def test_top_k_of_equal_and_huge_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100 + i, [1e12 * (i + 1), 0.5]) for i in range(4)] + [(200, [3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in search.top_k(df, F.col("vec_id").isin(0, 7, 100, 200), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    near = [(103 - i, 256 * 256 * 10 ** 12 * (4 - i) + 512 * 128) for i in range(4)]
    assert found == {0: [*near, (1, 5 * 65536)], 7: [*near, (0, 5 * 65536)],
                     100: [(101, search.LARGEST), (102, search.LARGEST), (103, search.LARGEST), (0, near[3][1]), (1, near[3][1])]}


def test_vector_links_equal_brute_force(embeddings):
    df, x = embeddings
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(260) % 90 == 5
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(links, False)
    want = {i: (int(n), low) for i, (n, low) in enumerate(zip(links.sum(axis=1), reach(260, links)))}
    want |= {i: (0, i) for i in range(300, 308)}
    found = vectors.near_duplicates(df, window=8).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want


def test_copies_linked_only_through_their_original(spark):
    x = 0.985 * np.eye(401)[0] + math.sqrt(1 - 0.985 ** 2) * np.eye(401)     # two copies have a cosine of 0.97
    x[0] = np.eye(401)[0]
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicates(df).collect()}
    assert found == {0: (400, 0)} | {i: (1, 0) for i in range(1, 401)}


def test_document_links_equal_brute_force(spark):
    pick = random.Random(2)
    texts = []

    def word():
        return "".join(pick.choices("abcdefgh", k=5))

    for _ in range(12):
        base = [word() for _ in range(120)]
        for _ in range(10):
            near = list(base)
            for _ in range(pick.randint(0, 4)):
                near[pick.randrange(120)] = word()
            texts.append(" ".join(near))
    texts += [texts[0], texts[0].upper(), "two words", "two  words", "", None, " "]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    links = [[i != j and bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    want = {i: (sum(row), low) for i, (row, low) in enumerate(zip(links, reach(len(texts), links)))}
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string").withColumn("item", F.lit(1))
    found = {r["doc_id"]: (r["n_links"], r["class_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert found.pop(None) == (0, None)
    assert found == want
    kept = {r["doc_id"] for r in jaccard.keep_first_of_class(docs).collect()}
    assert kept == {None} | {i for i, (_, low) in want.items() if i == low}


def test_longest_rule_wins(spark):
    rules = spark.sql("""SELECT * FROM VALUES ('com', '/', 'allow'), ('a.com', '/x', 'block'), ('b.a.com', '/xy/', 'allow'),
        ('net', '/q/', 'block'), (null, '/', 'block') AS r (host, path, verdict)""")
    want = {"http://A.com/xyz": ("a.com", "/xyz", "a.com/x", "block"), "//a.com/": ("", "", None, "allow"),
            "ftp://c.b.a.com/xy/?q": ("c.b.a.com", "/xy/", "b.a.com/xy/", "allow"), None: ("", "", None, "allow"),
            "http://aa.com/x#://net/q/": ("aa.com", "/x", "com/", "allow"), "http://com?": ("com", "", None, "allow"),
            "s://x.NET/q/": ("x.net", "/q/", "net/q/", "block"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([*enumerate(want), (0, next(iter(want)))], "page_id long, url string").withColumn("host", F.lit(1))
    found = sorted(urls.judge_urls(pages, rules).collect())
    assert [r["page_id"] for r in found] == [0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert {r["page_id"]: tuple(r)[1:] for r in found} == dict(enumerate(want.values()))


@pytest.mark.parametrize("sent_blocks", [urls.SENT_BLOCKS, 10])
def test_thousands_of_rules_equal_trying_each(spark, sent_blocks):
    draw = random.Random(5)

    def host():
        return ".".join(draw.choices("abcdefgh", k=draw.randint(1, 4)))

    def path():
        return "/" + "".join(draw.choices("xyz/", k=draw.randint(0, 5)))

    rules = {(host(), path()): draw.choice(["allow", "block"]) for _ in range(4000)}
    pages = [(i, host(), path()) for i in range(400)] + [(400, "i", "/")]

    def judged(at, under):
        fits = [(len(h) + len(p), len(h), h + p, verdict) for (h, p), verdict in rules.items()
                if f".{at}".endswith(f".{h}") and under.startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")

    found = urls.judge_urls(spark.createDataFrame([(i, f"http://{h}{p}?q") for i, h, p in pages], "page_id long, url string"),
                            spark.createDataFrame([(*key, v) for key, v in rules.items()], "host string, path string, verdict string"),
                            sent_blocks=sent_blocks)
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {i: judged(h, p) for i, h, p in pages}


def test_scratch_tables_are_removed_once_their_result_is_stored(spark):
    before = spark.conf.get(CLEANUP, None)
    with scratch(spark, "halves") as keep:
        half = keep(spark.range(10).groupBy((F.col("id") % 2).alias("odd")).count(), "half")
        folder = half.inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0]
        assert os.path.isdir(folder)
        result = stored(half.groupBy().agg(F.sum("count").alias("n")), "whole")
    assert result.first().n == 10
    assert not os.path.exists(folder)
    assert spark.conf.get(CLEANUP, None) == before


def test_mixture_keeps_all_and_repeats_small_sources(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"),
                                    F.expr("CASE WHEN id < 4000 THEN 'large' WHEN id < 5500 THEN 'middle' END").alias("source"),
                                    F.lit(0).alias("block"))
    mixed = mixing.mix(docs, max_repeats=2.0, block_tokens=4000).toPandas()
    times = mixed.groupby("doc_id").size()
    assert len(times) == 6000 and times.max() == 2
    per_source = mixed["source"].fillna("none").value_counts()
    assert per_source["large"] == 4000 and abs(per_source["none"] - 1000) <= 1
    in_blocks = mixed.groupby(["block", mixed["source"].fillna("none")])["n_tokens"].sum().unstack()
    share = in_blocks.div(in_blocks.sum(axis=1), axis=0)
    assert (share - per_source / len(mixed)).abs().max().max() < 0.1
    assert mixing.mix(docs.limit(0)).count() == 0
    flat = mixing.mix(docs, max_repeats=100, target_entropy=1.0).groupBy("source").count().toPandas()["count"]
    assert flat.max() - flat.min() <= 100
