"""Incremental maintenance of stored catalog, chunk and crawl tables.

All updates are single commits of a stored table, so a run that stops part way
leaves the previous table, and running it again gives the completed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.plans.storage import FolderTable, KeyedTable
from scribeflow.session import stored
from scribeflow.sources.crawl import latest_responses


def append_new_videos(table: FolderTable, catalog: DataFrame) -> DataFrame:
    """Append catalog rows whose video_id the table does not hold yet.

    Ids already stored count as ingested, so a rerun over the same input
    appends nothing and a restarted run never duplicates a video.
    """
    held = table.read().select(F.col("video_id").alias("__stored"))
    new = catalog.join(held, F.col("video_id") == F.col("__stored"), "left_anti")
    return table.append(new)


def insert_new_chunks(table: FolderTable, chunks: DataFrame) -> DataFrame:
    """Merge on chunk_id, insert only: chunks of videos the table lacks are added,
    stored chunks are never updated."""
    stored_videos = table.read().select(F.col("video_id").alias("__v")).distinct()
    new = chunks.join(stored_videos, F.col("video_id") == F.col("__v"), "left_anti")
    stored_ids = table.read().select(F.col("chunk_id").alias("__c"))
    new = new.join(stored_ids, F.col("chunk_id") == F.col("__c"), "left_anti")
    return table.append(new)


def replace_video_chunks(table: KeyedTable, chunks: DataFrame) -> DataFrame:
    """For every video in ``chunks``, replace all its stored chunks with the new ones;
    other videos keep theirs.  ``table`` is keyed by video_id."""
    return table.replace(chunks.select("video_id").distinct(), chunks)


def merge_latest(table: KeyedTable, fetch_log: FolderTable, rows: DataFrame,
                 token: str | None = None) -> DataFrame:
    """Merge raw crawl rows into a stored latest-response table.

    ``table`` holds fetch_latest_responses rows, keyed by url; ``fetch_log`` holds the
    distinct (url, fetched_at) keys merged so far.  The new keys are appended
    to the log first (once per ``token``), then the URLs the rows touch are
    recomputed: the newer of stored and arriving latest response, and attempts
    recounted from the log.  Repeated, late or already-merged rows therefore
    change nothing, and a merge stopped between the two commits is repaired by
    running it again.  Of the stored responses, only buckets with touched URLs are read
    and written.
    """
    fetch_log.append(rows.select("url", "fetched_at").distinct(), token)
    arriving = stored(latest_responses(rows), "arriving_responses")
    touched = arriving.select("url")
    counts = (fetch_log.read().join(touched, "url", "left_semi")
              .groupBy("url").agg(F.count_distinct("fetched_at").cast("bigint").alias("attempts")))
    candidates = table.read(touched).drop("attempts").unionByName(arriving)
    newest = candidates.groupBy("url").agg(
        F.max(F.struct("fetched_at", "status", "content_type", "body")).alias("r"))
    return table.replace(touched, newest.join(counts, "url").select("url", "r.*", "attempts"))
