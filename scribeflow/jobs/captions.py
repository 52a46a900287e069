"""Jobs over the legacy dump's caption files: cues, text, URLs, dedup steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.functions.captions import captions_to_text, collapse_repeats, parse_cues
from scribeflow.functions.hashing import digest, fingerprint
from scribeflow.functions.text import code_points
from scribeflow.functions.urls import derive_media_urls
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.operators.dedup import keep_first
from scribeflow.operators.evaluation import evaluate_once, spread
from scribeflow.plans.transcripts import (narrow_rows, transcript_outcomes, urls_ok, usable_content,
                                          with_media_urls)

LEGACY_ORDER = ["video_id", "ingest_seq"]


def legacy(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The legacy dump; spread over enough tasks when caption files will be parsed."""
    df = Archive(spark, data_dir).table("legacy_transcripts", columns)
    return spread(df) if columns is None or "vtt" in columns else df


def parse_caption_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caption file as its ordered list of cue texts (null when not WebVTT)."""
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "vtt"])
    return df.select("ingest_seq", "video_id", parse_cues(F.col("vtt")).alias("cues"))


def collapse_repeated_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cues without those equal to the cue just before them."""
    df = legacy(spark, data_dir, ["ingest_seq", "vtt"])
    return df.select("ingest_seq", collapse_repeats(parse_cues(F.col("vtt"))).alias("cues"))


def captions_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain transcript text of every caption file."""
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "vtt"])
    return df.select("ingest_seq", "video_id", captions_to_text(F.col("vtt")).alias("transcript"))


def _derived(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    df = legacy(spark, data_dir, ["ingest_seq", "mp4_url"])
    mp3, vtt = derive_media_urls(F.col("mp4_url"), mode)
    return df.select("ingest_seq", "mp4_url", mp3.alias("mp3_url"), vtt.alias("vtt_url"))


def derive_media_urls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio and caption URLs with the first 'mp4' of the media URL replaced."""
    return _derived(spark, data_dir, "first")


def derive_media_urls_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio and caption URLs with only a trailing 'mp4' replaced."""
    return _derived(spark, data_dir, "suffix")


def filter_media_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose media, audio and caption URLs are all well formed."""
    df = with_media_urls(legacy(spark, data_dir, ["ingest_seq", "mp4_url"]))
    return df.where(urls_ok()).select("ingest_seq", "mp4_url", "mp3_url", "vtt_url")


def filter_usable_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose captions and transcript carry real content."""
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "vtt"])
    df = evaluate_once(df, transcript=captions_to_text(F.col("vtt")))
    return df.where(usable_content()).select("ingest_seq", "video_id", "transcript")


def fingerprint_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-bit fingerprint of every non-null transcript."""
    df = legacy(spark, data_dir, ["ingest_seq", "vtt"])
    df = evaluate_once(df, transcript=captions_to_text(F.col("vtt")))
    return (df.where(F.col("transcript").isNotNull())
              .select("ingest_seq", "transcript", fingerprint(F.col("transcript")).alias("transcript_hash")))


def dedup_transcripts_by_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per media URL: the smallest (video_id, ingest_seq)."""
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "mp4_url"]).where(F.col("mp4_url").isNotNull())
    return keep_first(df, ["mp4_url"], LEGACY_ORDER).select("mp4_url", "ingest_seq", "video_id")


def dedup_transcripts_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact transcript text: the smallest (video_id, ingest_seq).

    Texts are grouped by their SHA-256 digest so the shuffle moves 32 bytes
    per row instead of the transcript.
    """
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "vtt"])
    df = evaluate_once(df, t=captions_to_text(F.col("vtt")))
    df = df.where(F.col("t").isNotNull()).select(
        "ingest_seq", "video_id", digest(F.col("t")).alias("__d"), code_points(F.col("t")).alias("transcript_chars"))
    return keep_first(df, ["__d"], LEGACY_ORDER).select("ingest_seq", "video_id", "transcript_chars")


def transcript_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every legacy row, whether the transcript table keeps it or the step that drops it."""
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "mp4_url", "vtt"])
    rows = JobOutput(spark, "transcript_drop_reasons").store("rows", narrow_rows(df, "ingest_seq", LEGACY_ORDER))
    return transcript_outcomes(rows, "ingest_seq", LEGACY_ORDER)


def media_url_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media file URLs shared by two or more videos, with the sorted video ids.

    (mp4_url, video_id) pairs are made distinct first, with a map-side partial
    aggregation, so a hot URL reaches its final task once per distinct video.
    """
    pairs = legacy(spark, data_dir, ["mp4_url", "video_id"]).where(F.col("mp4_url").isNotNull()).distinct()
    grouped = pairs.groupBy("mp4_url").agg(F.count("*").alias("n_videos"),
                                           F.sort_array(F.collect_list("video_id")).alias("video_ids"))
    return grouped.where(F.col("n_videos") >= 2).select("mp4_url", "n_videos", "video_ids")


def duplicate_transcript_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more videos whose captions reduce to the same non-empty transcript."""
    df = evaluate_once(legacy(spark, data_dir, ["video_id", "vtt"]), t=captions_to_text(F.col("vtt")))
    df = df.where(F.col("t").isNotNull() & (F.col("t") != ""))
    pairs = df.select(digest(F.col("t")).alias("__d"), code_points(F.col("t")).alias("transcript_chars"),
                      "video_id").distinct()
    grouped = pairs.groupBy("__d").agg(
        F.sort_array(F.collect_list("video_id")).alias("video_ids"),
        F.count("*").alias("n_videos"),
        F.first("transcript_chars").alias("transcript_chars"))
    return grouped.where(F.col("n_videos") >= 2).select("video_ids", "n_videos", "transcript_chars")


def conflicting_reingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos ingested more than once, and whether their transcripts disagree."""
    df = legacy(spark, data_dir, ["ingest_seq", "video_id", "vtt"]).select(
        "ingest_seq", "video_id", digest(captions_to_text(F.col("vtt"))).alias("__d"))
    grouped = df.groupBy("video_id").agg(
        F.count("*").alias("n_ingests"),
        F.count_distinct("__d").alias("n_transcripts"),
        F.min("ingest_seq").alias("first_ingest_seq"))
    return (grouped.where(F.col("n_ingests") >= 2)
            .select("video_id", "n_ingests", F.col("n_transcripts").cast("bigint").alias("n_transcripts"),
                    "first_ingest_seq", (F.col("n_transcripts") >= 2).alias("conflicting")))


def load_legacy_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy dump under its declared schema, without rows that miss a value.

    A missing or differently typed column fails the job (SchemaMismatch).  Rows
    with a null go to a stored quarantine table with the name of their first
    null column; the complete rows are stored and returned.
    """
    from scribeflow.jobs.common import JobOutput
    from scribeflow.sources.tables import SCHEMAS

    df = Archive(spark, data_dir).table("legacy_transcripts")
    names = [f.name for f in SCHEMAS["legacy_transcripts"].fields]
    first_null = F.lit(None).cast("string")
    for name in reversed(names):
        first_null = F.when(F.col(name).isNull(), F.lit(name)).otherwise(first_null)
    out = JobOutput(spark, "load_legacy_checked")
    staged = evaluate_once(df, null_column=first_null)
    out.store("quarantine", staged.where(F.col("null_column").isNotNull()))
    return out.store("legacy_transcripts", staged.where(F.col("null_column").isNull()).select(*names))
