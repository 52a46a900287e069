"""Crawl snapshot: every fetch of a detail page or caption file, resolved per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_success(status) -> F.Column:
    return (status >= 200) & (status <= 299)


def latest_responses(crawl: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch (largest fetched_at).

    Rows equal in (url, fetched_at) are copies, so the maximum of a struct led
    by fetched_at picks the latest response deterministically.  That
    aggregation is partial before its shuffle, so a URL fetched very often is
    reduced on the map side, and the response bodies cross the network once.
    ``body`` is kept only when the latest status is 2xx.
    """
    latest = crawl.groupBy("url").agg(F.max(F.struct("fetched_at", "status", "content_type", "body")).alias("r"))
    return latest.select(
        "url",
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.status").alias("status"),
        F.col("r.content_type").alias("content_type"),
        F.when(is_success(F.col("r.status")), F.col("r.body")).alias("body"),
    )


def with_attempts(latest: DataFrame, crawl: DataFrame) -> DataFrame:
    """Add ``attempts``, the number of distinct fetch times of each URL, counted on narrow keys."""
    attempts = (crawl.select("url", "fetched_at").groupBy("url")
                .agg(F.count_distinct("fetched_at").cast("bigint").alias("attempts")))
    return latest.join(attempts, "url")


def responses_for(urls: DataFrame, crawl: DataFrame, url_col: str) -> DataFrame:
    """The latest responses of the URLs in ``url_col`` alone; other bodies are not shuffled."""
    wanted = urls.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    return latest_responses(crawl.join(wanted, "url", "left_semi"))


def fetch_bodies(df: DataFrame, url_col: str, latest: DataFrame, prefix: str) -> DataFrame:
    """Left-join each row's URL to its latest response, adding ``<prefix>_status``
    and ``<prefix>_body`` (null unless 2xx).  No row is removed or repeated."""
    right = latest.select(
        F.col("url").alias(f"__{prefix}_url"),
        F.col("status").alias(f"{prefix}_status"),
        F.col("body").alias(f"{prefix}_body"),
    )
    return df.join(right, F.col(url_col) == F.col(f"__{prefix}_url"), "left").drop(f"__{prefix}_url")
