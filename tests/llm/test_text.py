"""Encoding, token counts, scores and shared lines against libraries and plain Python.

All texts are made up for the tests.
"""

import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scribeflow.llm import bpe, lines, quality, token_counts, toxicity

ODD = ["", " ", "  a  b ", "a\n\n b\t", "it's 12½ 漢字 é", "<|endoftext|>x<|endoftext|>", "</s><s> ▁a", "\r\n\x1c\x85\u3000.",
       "aaaaaaaaaaaaa", "word " * 5000, "x" * 20000]
SCHEMA = "doc_id long, text string, ids string"      # with a column whose name an operator uses too


def rows(texts):
    return [(i, t, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*rows(ODD), (None, "no id", None), (50, None, None), (1, " ", None)], SCHEMA)


def test_ids_and_texts_match_the_library(docs):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    found = bpe.encode_and_decode(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(found) == len(ODD) + 2
    for r in found:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_codec_on_random_texts():
    library, codec, pick = Tokenizer.from_file(bpe.default_tokenizer()), bpe.codec(bpe.default_tokenizer()), random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "b", " ", "\n", "the", "'s", "é", "漢", "½", "!!", "\xa0", "aaaa"], k=12))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_match_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs).collect()}
    assert found == {i: (len(t.encode()), len(library.encode(t))) for i, t in [*enumerate(ODD), (None, "no id"), (50, "")]}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (bpe.encode_and_decode(empty), token_counts.count_tokens(empty), lines.drop_shared_lines(empty),
                   quality.score_quality(empty, labels), toxicity.score_toxicity(empty, labels)):
        assert result.count() == 0


def test_shared_lines_go_everywhere(spark):
    texts = [f"own {i}\n  Shared LINE\t\nÉcole\n\nlast {i}" for i in range(3)] + ["shared line\nshared line", "école", None, ""]
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumn("n_lines", F.lit("clash"))
    keys = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            keys[line.strip().lower() if line.isascii() else line].add(i)
    want = {}
    for i, t in enumerate(texts):
        all_lines = (t or "").split("\n")
        left = [x for x in all_lines if not x or len(keys[x.strip().lower() if x.isascii() else x]) < 3]
        want[i] = ("\n".join(left), len(all_lines), len(all_lines) - len(left))
    found = lines.drop_shared_lines(docs.union(docs.where("doc_id = 0")), min_documents=3).collect()
    assert len(found) == len(texts) + 1
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == want


def labelled(spark, bad, label, value):
    pick = random.Random(1)
    plain = [" ".join("".join(pick.choices("aeiostrnl", k=pick.randint(3, 7))) for _ in range(60)) for _ in range(400)]
    texts = [bad(t) if i % 4 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame([*rows(texts), (900, None, ""), (901, "", ""), (902, "!" * 5000, "")], SCHEMA)
    labels = spark.createDataFrame([(i, value if i % 4 == 0 else 1 - value) for i in range(200)] + [(300, None)],
                                   f"doc_id long, {label} int")
    return docs, labels


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda t: " | ".join(t.split()), "quality", 0)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 4 != 0) for i in range(200, 400))


def test_long_clean_text_scores_like_its_passages(spark):
    docs, labels = labelled(spark, lambda t: " ".join(t.split()[:6] * 10), "quality", 0)
    pick = random.Random(5)
    long = " ".join("".join(pick.choices("aeiostrnl", k=pick.randint(3, 7))) for _ in range(170_000))
    more = [long, *(long[i:i + 1000] for i in range(0, len(long), 50_000))]
    docs = docs.union(spark.createDataFrame(rows(more), SCHEMA).withColumn("doc_id", F.col("doc_id") + 1000))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).where("doc_id >= 1000").collect()}
    whole = scores.pop(1000)
    assert len(long) > 1_000_000 and whole >= 0.3
    assert abs(whole - np.mean(list(scores.values()))) < 0.1


def test_toxicity_sees_through_disguise(spark):
    docs, labels = labelled(spark, lambda t: t.replace(" ", " blockhead ", 1), "toxic", 1)
    disguised = spark.createDataFrame(rows(["you bl0ckhead", "a b l o c k h e a d", "bloooockhead!", "b.l.o.c.k.h.e.a.d", "a road"]),
                                      SCHEMA).withColumn("doc_id", F.col("doc_id") + 1000)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.union(disguised), labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(200, 400))
    assert [scores[1000 + i] >= 0.3 for i in range(5)] == [True, True, True, True, False]


def test_toxicity_finds_spaced_words_in_sentences(spark):
    docs, labels = labelled(spark, lambda t: t.replace(" ", " blockhead ", 1), "toxic", 1)
    spaced = ["oh a b l o c k h e a d!", 'tale "b l o c k h e a d", said', "(b l o c k h e a d).", "t a l e b l o c k h e a d",
              "a n o t e b l o c k h e a d s a i l s", "x " * 300 + "b l o c k h e a d", "t a l e s a i l", "1 2 3 4 5 6!"]
    more = spark.createDataFrame(rows(spaced), SCHEMA).withColumn("doc_id", F.col("doc_id") + 1000)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.union(more), labels).collect()}
    assert [scores[1000 + i] >= 0.3 for i in range(8)] == [True] * 6 + [False] * 2
