"""Jobs that build the transcript table from the legacy dump, and reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.functions.captions import captions_to_text
from scribeflow.functions.text import code_points
from scribeflow.jobs.captions import LEGACY_ORDER, legacy
from scribeflow.jobs.common import JobOutput
from scribeflow.operators.chunking import word_window_array
from scribeflow.operators.evaluation import evaluate_once
from scribeflow.operators.contracts import TRANSCRIPT_CONTRACT, validate
from scribeflow.plans.transcripts import build_transcripts


def legacy_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transcript table of the legacy dump, as a lazy plan (nothing stored)."""
    return build_transcripts(legacy(spark, data_dir), "ingest_seq", LEGACY_ORDER, one_per_video=True)


def transcripts_from_legacy(spark: SparkSession, data_dir: str, on_error: str = "report") -> DataFrame:
    """Build, store and validate the deduplicated transcript table of the legacy dump."""
    out = JobOutput(spark, "transcripts_from_legacy")
    return out.store_checked("transcripts", legacy_transcripts(spark, data_dir), TRANSCRIPT_CONTRACT, on_error)


def validate_transcript_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the transcript contract per column and rule, zeros included."""
    return validate(legacy_transcripts(spark, data_dir), TRANSCRIPT_CONTRACT)


def section_transcript_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable distinct transcripts per section with their lengths in code points."""
    t = legacy_transcripts(spark, data_dir).select("section", code_points(F.col("transcript")).alias("n"))
    return t.groupBy("section").agg(
        F.count("*").alias("n_transcripts"), F.sum("n").alias("total_chars"),
        F.min("n").alias("min_chars"), F.max("n").alias("max_chars"), F.avg("n").alias("avg_chars"))


def approx_transcript_length_quantiles(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile transcript length per section.

    percentile_approx keeps a bounded sketch per group (rank error about
    n / accuracy) and merges partial sketches, so a huge section never needs
    its lengths in one place.
    """
    t = legacy_transcripts(spark, data_dir).select("section", code_points(F.col("transcript")).alias("n"))
    q = t.groupBy("section").agg(F.count("*").alias("n_transcripts"),
                                 F.percentile_approx("n", [0.5, 0.9], accuracy).alias("q"))
    return q.select("section", "n_transcripts", F.col("q")[0].cast("bigint").alias("p50_chars"),
                    F.col("q")[1].cast("bigint").alias("p90_chars"))


def split_transcript_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every caption file's transcript as its ordered list of 256-word windows (overlap 30)."""
    df = legacy(spark, data_dir, ["ingest_seq", "vtt"])
    df = evaluate_once(df, transcript=captions_to_text(F.col("vtt")))
    return word_window_array(df, "transcript", "chunks").select("ingest_seq", "chunks")
