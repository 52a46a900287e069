"""Search results equal those of scoring every text for every query."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from scribeflow.operators import ranking
from scribeflow.operators.ranking import best_matches, term_counts


def _all_scores(texts, query, k):
    found_in = Counter(t for words in texts.values() for t in set(words))
    mean = sum(map(len, texts.values())) / len(texts)
    scores = []
    for key, words in texts.items():
        f = Counter(words)
        hits = [t for t in query if f[t]]
        if hits:
            scores.append((-round(sum(math.log(1 + (len(texts) - found_in[t] + .5) / (found_in[t] + .5)) * 2.2 * f[t]
                                      / (f[t] + 1.2 * (.25 + .75 * len(words) / mean)) for t in hits), 9), key))
    return [key for _, key in sorted(scores)[:k]]


def test_best_matches_equal_scoring_everything(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    # "the" is in every text, low numbers are frequent, and some texts are equal
    texts = {i: ["the"] * rng.randint(1, 4) + [words[int(30 * rng.random() ** 3)] for _ in range(rng.randint(0, 12))]
             for i in range(400)}
    texts |= {400 + i: texts[i] for i in range(40)}
    queries = [["the"], ["the", "w0"], ["the", "w0", "w1", "w29"], ["w28"], ["missing", "w3"], ["missing"],
               *(sorted(set(rng.choices([*words, "the"], k=rng.randint(1, 6)))) for _ in range(30))]
    rows = spark.createDataFrame(list(texts.items()), "id long, terms array<string>")
    asked = spark.createDataFrame([(" ".join(q), q) for q in queries], "query string, terms array<string>").distinct()
    counts = term_counts(rows, ["id"], asked.select(F.explode("terms").alias("term")).distinct())
    mean = sum(map(len, texts.values())) / len(texts)
    for k in (1, 5):
        got = {}
        for r in best_matches(asked, counts, ["id"], len(texts), mean, k).orderBy("query", "rank").collect():
            got.setdefault(r.query, []).append(r.id)
        for q in queries:
            assert got.get(" ".join(q), []) == _all_scores(texts, q, k), q


def test_pairs_of_queries_and_texts_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 3)
    monkeypatch.setattr(ranking, "BLOCKS_HELD", 2)
    texts = {i: ["the"] * (1 + i % 3) + [f"w{i % 7}", f"w{i % 5}"] for i in range(300)}
    queries = [["the", f"w{i}"] for i in range(7)]
    asked = spark.createDataFrame([(" ".join(q), q) for q in queries], "query string, terms array<string>")
    counts = term_counts(spark.createDataFrame(list(texts.items()), "id long, terms array<string>"), ["id"],
                         asked.select(F.explode("terms").alias("term")).distinct())
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "10")     # several blocks of texts in each task
    try:
        best = best_matches(asked, counts, ["id"], len(texts), sum(map(len, texts.values())) / len(texts), 4)
        plan = best._jdf.queryExecution().executedPlan().toString()
        got = [(r["query"], r["id"]) for r in best.orderBy("query", "rank").collect()]
    finally:
        spark.conf.set(batch, before)
    assert got == [(" ".join(q), i) for q in queries for i in _all_scores(texts, q, 4)]
    assert "Exchange" not in plan[plan.index("MapInPandas"):plan.index("CartesianProduct")], plan     # cut to the best before any shuffle
