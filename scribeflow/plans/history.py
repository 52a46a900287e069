"""How each video's catalog entry changed from scrape to scrape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scribeflow.operators import catalog as ops
from scribeflow.operators.dedup import keep_first
from scribeflow.plans.catalog import CatalogRules, keyed_links

ENTRY = ["section", "speaker", "title"]


def entries_by_scrape(links: DataFrame, rules: CatalogRules, scrape: str, order_by: Sequence[str]) -> DataFrame:
    """The catalog that each scrape's records alone would give, ingested videos included."""
    keyed = keyed_links(links, rules, [*order_by, scrape]).where("video_id is not null")
    first = keep_first(keyed, ["video_id", scrape], order_by)
    return ops.resolve_speakers(ops.attach_speaker(first, rules.lookup), rules.aliases).select("video_id", scrape, *ENTRY)


def catalog_periods(links: DataFrame, rules: CatalogRules, scrape: str = "scrape_day",
                    order_by: Sequence[str] = ("listing_id", "pos")) -> DataFrame:
    """One row per video and period: a longest run of successive scrapes with the same entry.

    ``scrape`` is the date column that tells scrapes apart.  Scrapes are numbered in order, whether
    or not anything of theirs reaches a catalog, so a video missing from one starts a new period.
    There are as many numbers as days, and a video has one entry a day at most, so no window is large.
    """
    days = links.select(scrape).where(F.col(scrape).isNotNull()).distinct()
    numbered = days.withColumn("number", F.row_number().over(Window.orderBy(scrape)))
    newest = numbered.agg(F.max("number").alias("newest"))
    entry = F.struct(*ENTRY)
    order = Window.partitionBy("video_id").orderBy("number")
    steps = (entries_by_scrape(links, rules, scrape, order_by).join(numbered, scrape)
             .select("video_id", scrape, "number", entry.alias("entry"))
             .withColumn("gap", F.col("number") - F.lag("number").over(order))
             .withColumn("same", F.col("entry").eqNullSafe(F.lag("entry").over(order)) & (F.col("gap") == 1)))
    began = F.when(F.col("gap").isNull(), "new").when(F.col("gap") == 1, "edited").otherwise("relisted")
    periods = (steps.withColumn("period", F.sum(F.when(F.col("same"), 0).otherwise(1)).over(order))
               .groupBy("video_id", "period").agg(
                   F.min_by(F.struct("entry", began.alias("began")), "number").alias("first"),
                   F.min(scrape).alias("first_scrape"), F.max(scrape).alias("last_scrape"), F.max("number").alias("last")))
    return periods.crossJoin(F.broadcast(newest)).select(       # one row
        "video_id", *[F.col(f"first.entry.{name}").alias(name) for name in ENTRY], "first_scrape", "last_scrape",
        F.col("first.began").alias("began"), (F.col("last") == F.col("newest")).alias("is_current"))


def synced_chunks(chunks: DataFrame, history: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The chunk table with each video's latest catalog entry, and without ``withdrawn`` videos.

    ``relabelled`` marks chunks whose section, speaker or title changed.  A video without any entry keeps its labels.
    """
    latest = history.groupBy("video_id").agg(F.max_by(F.struct(*ENTRY), "last_scrape").alias("latest"))
    stored, entry = F.struct(*ENTRY), F.coalesce("latest", F.struct(*ENTRY))
    labelled = (chunks.join(withdrawn.select("video_id").distinct(), "video_id", "left_anti").join(latest, "video_id", "left")
                .withColumn("relabelled", ~stored.eqNullSafe(entry)).withColumn("entry", entry))
    return labelled.select(*[F.col(f"entry.{c}").alias(c) if c in ENTRY else c for c in chunks.columns], "relabelled")
