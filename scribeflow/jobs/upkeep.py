"""The catalog's history, the chunk table kept in line with it, and reports on how speakers talk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.functions.urls import canonical_page_url
from scribeflow.jobs.catalog import LINK_KEY
from scribeflow.jobs.chunks import chunks_words_from_transcripts
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.jobs.corpus import unified_transcript_corpus
from scribeflow.jobs.stored import utc_date
from scribeflow.operators.speech import likely_speakers, telling_phrases
from scribeflow.plans.history import catalog_periods, synced_chunks

GONE = (404, 410)       # answers that mean a page was withdrawn


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each video's catalog entry over all scrapes: when it was listed, changed, dropped and listed again.

    Each UTC day with link records is one scrape.
    """
    archive = Archive(spark, data_dir)
    links = archive.table("link_records").withColumn("scrape_day", utc_date(F.col("scraped_at")))
    return JobOutput(spark, "catalog_history").store("history", catalog_periods(links, archive.catalog_rules(), "scrape_day", LINK_KEY))


def withdrawn_videos(videos: DataFrame, crawl: DataFrame) -> DataFrame:
    """The videos whose page was gone when it was last fetched; response bodies are not read."""
    latest = crawl.groupBy("url").agg(F.max_by("status", "fetched_at").alias("status")).where(F.col("status").isin(*GONE))
    pages = videos.select("video_id", canonical_page_url(F.col("video_id")).alias("url")).distinct()
    return pages.join(latest, "url").select("video_id")


def sync_chunks_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored chunk table after videos were relabelled by the catalog's history and withdrawn ones removed."""
    chunks = chunks_words_from_transcripts(spark, data_dir)
    crawl = Archive(spark, data_dir).table("crawl_responses", ["url", "fetched_at", "status"])
    synced = synced_chunks(chunks, catalog_history(spark, data_dir), withdrawn_videos(chunks, crawl))
    return JobOutput(spark, "sync_chunks_with_archive").store("chunks", synced)


def speaker_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty two-word phrases that most set each speaker's talks apart from everyone else's."""
    return telling_phrases(unified_transcript_corpus(spark, data_dir))


def name_unattributed_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely speaker of each partner talk that names none, learned from those that do."""
    return likely_speakers(Archive(spark, data_dir).table("speaker_talks"))
