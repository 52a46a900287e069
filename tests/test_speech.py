"""Telling phrases and likely speakers against plain Python.  Small texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scribeflow.operators.speech import likely_speakers, telling_phrases


def test_phrases_match_brute_force(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["ann", "bea", "unknown", None]), " ".join(pick.choices("aa bb cc dd ee,".split(), k=pick.randint(0, 40))))
            for _ in range(60)] + [("cas", None), ("cas", "one"), ("dan", "Only ONCE said!")]
    own, of_all = defaultdict(Counter), Counter()
    for speaker, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        pairs = [" ".join(p) for p in zip(words, words[1:])]
        own[speaker].update(pairs)
        of_all.update(pairs)
    want = set()
    for speaker in set(own) - {"unknown", None}:
        scored = []
        for phrase, a in own[speaker].items():
            e = own[speaker].total() * of_all[phrase] / of_all.total()
            b = of_all[phrase] - a
            if a > e:
                score = 2 * (a * math.log(a / e) + (b * math.log(b / (of_all[phrase] - e)) if b else 0))
                scored.append((-round(score, 6), phrase, a))
        want |= {(speaker, i, phrase, a, -score) for i, (score, phrase, a) in enumerate(sorted(scored)[:5], 1)}
    found = telling_phrases(spark.createDataFrame(rows, "speaker string, transcript string"), k=5).collect()
    assert {(*r[:4], round(r.score, 6)) for r in found} == want and want


def test_held_out_talks_get_their_speaker_back(spark, data_root):
    talks = spark.read.parquet(os.path.join(data_root, "sf0.1", "speaker_talks.parquet")).where("speaker is not null")
    hidden = F.pmod(F.xxhash64("talk_id"), F.lit(5)) == 0
    found = likely_speakers(talks.withColumn("speaker", F.when(~hidden, F.col("speaker"))))
    known = talks.withColumnRenamed("speaker", "truth").where(F.size(F.split("text", r"\s+")) >= 100)
    right, n = defaultdict(int), defaultdict(int)
    for r in found.join(known, "talk_id").collect():
        n[r.truth] += 1
        right[r.truth] += r.speaker == r.truth
    assert len(n) >= 10 and sum(right[s] / n[s] for s in n) / len(n) >= 0.8


def test_odd_talks(spark):
    rows = [(1, "ann", "river stone river"), (2, "bea", "lamp fire lamp"), (3, "ann", None), (4, None, "River, STONE!"),
            (5, None, "river stone"), (6, None, None), (7, None, " .. 12 "), (8, None, "elsewhere")]
    talks = spark.createDataFrame(rows, "talk_id long, speaker string, text string")
    found = {r.talk_id: (r.speaker, r.confidence) for r in likely_speakers(talks).collect()}
    assert found.keys() == {4, 5, 6, 7, 8} and found[4] == found[5] and found[4][0] == "ann" and 0.5 < found[4][1] <= 1
    assert found[6] == found[7] == (None, None) and found[8] == ("ann", 2 / 3)
    assert {tuple(r)[1:] for r in likely_speakers(talks.where("speaker is null")).collect()} == {(None, None)}
