"""Search over the chunk corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.jobs.chunks import legacy_chunks
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.operators.evaluation import evaluate_once
from scribeflow.operators.ranking import best_matches, term_counts, terms
from scribeflow.plans.chunks import chunk_key
from scribeflow.session import shuffles_removed

CHUNK_KEY = ["video_id", "chunk_number"]


def search_transcript_chunks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-matching transcript chunks of every search query.

    Queries with the same set of terms are answered once, so they get equal results.
    """
    out = JobOutput(spark, "search_transcript_chunks")
    asked = (Archive(spark, data_dir).table("search_queries")
             .withColumn("terms", F.array_sort(F.array_distinct(terms(F.col("text")))))
             .select("query_id", "terms", F.array_join("terms", " ").alias("query")).distinct())
    queries = asked.select("query", "terms").distinct()
    wanted = queries.select(F.explode("terms").alias("term")).distinct()
    with shuffles_removed(spark):
        chunks = out.store("terms", evaluate_once(legacy_chunks(spark, data_dir).select(*CHUNK_KEY, "chunk"),
                                                  terms=terms(F.col("chunk"))).drop("chunk"))
        counts = out.store("term_counts", term_counts(chunks, CHUNK_KEY, wanted))
        n_chunks, mean_terms = chunks.agg(F.count("*"), F.avg(F.size("terms"))).first()
        best = best_matches(queries, counts, CHUNK_KEY, n_chunks, mean_terms or 1.0, k)
    return asked.join(best, "query").select(
        "query_id", "rank", chunk_key(F.col("video_id"), F.col("chunk_number")).alias("chunk_id"), "video_id", "score")
