"""Jobs that cut transcripts and documents into chunks, and reports over chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.functions.hashing import digest
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.jobs.transcripts import legacy_transcripts
from scribeflow.operators.chunking import explode_word_chunks
from scribeflow.operators.evaluation import spread
from scribeflow.operators.contracts import CHUNK_CONTRACT, validate
from scribeflow.plans.chunks import build_word_chunks


def legacy_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-window chunks of the legacy transcript table, as a lazy plan."""
    return build_word_chunks(legacy_transcripts(spark, data_dir))


def chunks_words_from_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chunk table (256 words, overlap 30) and report contract violations."""
    out = JobOutput(spark, "chunks_words_from_transcripts")
    return out.store_checked("chunks", legacy_chunks(spark, data_dir), CHUNK_CONTRACT, "report")


def validate_chunk_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the chunk contract per column and rule, without failing."""
    return validate(legacy_chunks(spark, data_dir), CHUNK_CONTRACT)


def speaker_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos, chunks and tokens of the chunk corpus per speaker."""
    c = legacy_chunks(spark, data_dir)
    g = c.groupBy("speaker").agg(F.count_distinct("video_id").alias("n_videos"),
                                 F.count("*").alias("n_chunks"), F.sum("token_count").alias("total_tokens"))
    return g.select("speaker", F.col("n_videos").cast("bigint"), "n_chunks", "total_tokens",
                    (F.col("total_tokens") / F.col("n_chunks")).alias("avg_tokens"))


def duplicate_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk texts held by two or more chunks, with their sorted chunk ids.

    Chunks are grouped by a digest of the text; the text itself travels only
    inside the aggregation buffer, one copy per group and map task.
    """
    c = legacy_chunks(spark, data_dir).select("chunk", "chunk_id", digest(F.col("chunk")).alias("__d"))
    g = c.groupBy("__d").agg(F.first("chunk").alias("chunk"), F.count("*").alias("n_chunks"),
                             F.sort_array(F.collect_list("chunk_id")).alias("chunk_ids"))
    return g.where(F.col("n_chunks") >= 2).select("chunk", "n_chunks", "chunk_ids")


def chunk_documents_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared documents corpus cut into 256-word windows with overlap 30."""
    docs = spread(Archive(spark, data_dir).table("documents", ["doc_id", "text"]))
    return explode_word_chunks(docs, "text", ["doc_id"])


def usable_documents_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable documents per source (null is its own group) with their lengths."""
    docs = Archive(spark, data_dir).table("documents", ["doc_id", "text", "source"])
    usable = docs.where(F.col("text").isNotNull() & (F.col("text") != ".") & (F.length("text") > 5))
    keyed = usable.select("doc_id", "source", digest(F.col("text")).alias("__d"),
                          F.length("text").cast("bigint").alias("n"))
    w = keyed.groupBy("__d").agg(F.min(F.struct("doc_id", "source", "n")).alias("r"))
    first = w.select("r.source", "r.n")
    return first.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("n").alias("total_chars"), F.min("n").alias("min_chars"),
        F.max("n").alias("max_chars"), F.avg("n").alias("avg_chars"))
