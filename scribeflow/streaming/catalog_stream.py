"""The catalog maintained from link records arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.operators import catalog as ops
from scribeflow.operators.contracts import CATALOG_CONTRACT
from scribeflow.plans.catalog import CatalogRules, keyed_links
from scribeflow.plans.storage import KeyedTable
from scribeflow.session import stored
from scribeflow.sources.tables import SCHEMAS

LINK_KEY = ["listing_id", "pos"]


def catalog_rows(winners: DataFrame, rules: CatalogRules, known: DataFrame) -> DataFrame:
    """Catalog rows of per-video winning records (video_id plus the record's fields)."""
    new = ops.skip_ingested(winners, known)
    attributed = ops.resolve_speakers(ops.attach_speaker(ops.canonicalize(new), rules.lookup), rules.aliases)
    return attributed.select(*CATALOG_CONTRACT.names())


def run_catalog_stream(spark: SparkSession, source_dir: str, rules: CatalogRules, known: DataFrame,
                       table: KeyedTable, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process all files now in ``source_dir`` and return the stored catalog.

    The per-video choice (smallest (listing_id, pos)) is a streaming
    aggregation whose state Spark checkpoints; each batch emits the videos
    whose winner changed, and their catalog rows are recomputed: written when
    the new winner is catalogued, removed when it is not (ingested or
    unmapped).  Late rows take part like any other; copies change nothing.
    ``table`` is keyed by video_id, and only buckets with changed videos are rewritten.
    """
    reader = spark.readStream.schema(SCHEMAS["link_records"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    keyed = keyed_links(reader.parquet(source_dir), rules, LINK_KEY).where(F.col("video_id").isNotNull())
    winners = keyed.groupBy("video_id").agg(
        F.min(F.struct("listing_id", "pos", "section", "title")).alias("w"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        changed = stored(batch.select("video_id", "w.*"), "changed_videos")
        table.replace(changed, catalog_rows(changed, rules, known))

    query = (winners.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
