"""Queries that apply the operators to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.llm import bpe, jaccard, lines, mixing, quality, repeats, search, token_counts, toxicity, urls, vectors
from scribeflow.llm.tables import table

URL_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules (host, path, verdict)"""
TOKEN_LIMIT = 4096
LIKELY = 0.3        # documents from this score on count as having the label


def text_hash(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: by a hash of its id, one of ``parts`` parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Numbers of tokens and hashes of token ids and decoded texts, and columns named in ``more``."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), text_hash(F.col("decoded")).alias("decoded_sha256"), *more)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as hashes."""
    return digests(bpe.encode_and_decode(table(spark, data_dir, "documents")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    labels = table(spark, data_dir, "labels").where(~held_out(4, 2))
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more share, as a hash."""
    return lines.drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", text_hash(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    labels = table(spark, data_dir, "labels").where(~held_out(5, 0))
    scores = quality.score_quality(table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with the same label and a cosine of 0.98 or more."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return urls.judge_urls(table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of documents whose five-word sequences are alike by 0.8 or more."""
    return jaccard.similar_documents(table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading order of all documents, with small sources read up to twice."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once, as a hash."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.drop_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
