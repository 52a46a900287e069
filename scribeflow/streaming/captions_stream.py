"""Latest transcript text per caption URL, kept current as crawl responses stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from scribeflow.functions.captions import captions_to_text
from scribeflow.functions.urls import is_detail_page
from scribeflow.operators.evaluation import evaluate_once
from scribeflow.plans.storage import KeyedTable
from scribeflow.session import stored
from scribeflow.sources.crawl import is_success
from scribeflow.sources.tables import SCHEMAS

LATEST_TEXT_SCHEMA = StructType([
    StructField("url", StringType()), StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()), StructField("transcript", StringType())])


def run_caption_text_stream(spark: SparkSession, source_dir: str, table: KeyedTable, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process all crawl files now in ``source_dir``; return url, fetched_at, status, transcript.

    The latest response per caption URL is a streaming max without a
    watermark, so however late a row arrives it is compared by fetched_at and
    never dropped.  Only the changed URLs' bodies are parsed in each batch.
    ``table`` is keyed by url, and only buckets with changed URLs are rewritten.
    """
    reader = spark.readStream.schema(SCHEMAS["crawl_responses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_dir).where(~is_detail_page(F.col("url")))
    latest = rows.groupBy("url").agg(F.max(F.struct("fetched_at", "status", "body")).alias("r"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.select("url", "r.fetched_at", "r.status", "r.body")
        changed = evaluate_once(changed, transcript=F.when(is_success(F.col("status")),
                                                           captions_to_text(F.col("body"))))
        changed = stored(changed.select("url", "fetched_at", "status", "transcript"), "changed_texts")
        table.replace(changed, changed)

    query = (latest.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
