"""The queries over whole tables and the pipeline, and ids beside nulls."""

import hashlib
import time
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scribeflow.llm import bpe, jaccard, lines, queries, token_counts, toxicity
from scribeflow.llm.tables import table

LARGE = (1 << 60) + 1       # not a whole number as a float


def test_ids_stay_exact_beside_null_ids(spark):
    docs = spark.createDataFrame([(LARGE, "some words of text"), (None, "other words")], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (bpe.encode_and_decode(docs), token_counts.count_tokens(docs), toxicity.score_toxicity(docs, labels),
                  jaccard.similar_documents(docs)):
        assert {r["doc_id"] for r in found.collect()} == {LARGE, None}


def test_repeated_rows_and_shared_ids(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), "a text of its own with other words"
    docs = spark.createDataFrame([(1, text), (1, text), (2, near)], "doc_id long, text string")
    assert [(r.class_id, r.n_links) for r in jaccard.similar_documents(docs).collect()] == [(1, 2)] * 3
    docs = spark.createDataFrame([(1, text), (1, other), (2, near)], "doc_id long, text string")
    assert {tuple(r) for r in jaccard.keep_first_of_class(docs).collect()} == {(1, text), (1, other)}


def test_many_shared_lines_take_seconds(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.concat(F.lit(text + "\nown "), "id").alias("text"))
    begun = time.time()
    found = lines.drop_shared_lines(docs).select("doc_id", "text", "n_dropped").collect()
    assert {tuple(r) for r in found} == {(i, f"own {i}", 100_000) for i in range(10)}
    assert time.time() - begun < 120


@pytest.mark.parametrize("word", ["a" * 300_000 + "-" * 300_000, "-" * 300_000 + "a", "ab" * 300_000, "a1" * 50_000])
def test_long_words_take_seconds(word):
    begun = time.time()
    toxicity.Scorer(toxicity.np.zeros(toxicity.N ** 3)).score(word)
    assert time.time() - begun < 20


def test_queries_return_a_row_for_each_row(spark, small_dir):
    n_docs, n_vectors, n_pages = (table(spark, small_dir, t).count() for t in ("documents", "embeddings", "pages"))
    for query, n in ((queries.encoded_documents, n_docs), (queries.toxic_documents, n_docs), (queries.document_quality, n_docs),
                     (queries.documents_without_shared_lines, n_docs), (queries.document_token_counts, n_docs),
                     (queries.documents_without_repeats, n_docs), (queries.near_duplicate_documents, n_docs),
                     (queries.near_duplicate_vectors, n_vectors), (queries.page_verdicts, n_pages)):
        assert query(spark, small_dir).count() == n, query.__name__


def test_classifiers_hold_out_by_hash_of_the_id(spark, small_dir):
    for query, parts, part in ((queries.toxic_documents, 4, 2), (queries.document_quality, 5, 0)):
        for r in query(spark, small_dir).collect():
            assert r.held_out == (crc32(str(r.doc_id).encode()) % parts == part)
            assert r.predicted == (r.score >= 0.3)


def test_pipeline_keeps_one_of_each_text_and_encodes_it(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns, name
    found = corpus_pipeline.run(spark, small_dir).collect()
    assert 0 < len({r.doc_id for r in found}) < docs.count()
    assert all(hashlib.sha256(bytes(r.ids)).hexdigest() == r.ids_sha256 for r in found)
