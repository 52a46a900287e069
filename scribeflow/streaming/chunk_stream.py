"""Chunks of legacy transcripts arriving as a stream, kept equal to a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scribeflow.operators.contracts import CHUNK_CONTRACT
from scribeflow.plans.chunks import build_word_chunks
from scribeflow.plans.storage import FolderTable, KeyedTable
from scribeflow.plans.transcripts import finish, measured, surviving_keys
from scribeflow.session import stored
from scribeflow.sources.tables import SCHEMAS

ORDER = ["video_id", "ingest_seq"]

STORED_CHUNK_SCHEMA = StructType([StructField(c.name, c.dtype, True) for c in CHUNK_CONTRACT.columns]
                                 + [StructField("ingest_seq", LongType(), True)])


def chunk_stream_tables(spark: SparkSession, root: str) -> tuple[FolderTable, KeyedTable]:
    """The tables a stream keeps under ``root``: received rows with their measures, and chunks by source row."""
    received = measured(spark.createDataFrame([], SCHEMAS["legacy_transcripts"])).schema
    return (FolderTable(spark, f"{root}/received", received),
            KeyedTable(spark, f"{root}/chunks", STORED_CHUNK_SCHEMA, "ingest_seq"))


def run_chunk_stream(spark: SparkSession, source_dir: str, received: FolderTable, chunks: KeyedTable,
                     checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process all legacy files now in ``source_dir``; return the chunk table rows.

    Each batch is parsed, measured and appended once (keyed by its epoch) to the
    table of received rows.  The transcript choices are then re-run on the keys
    and measures of all received rows: chunks of rows that lost their place are
    deleted, chunks of newly winning rows are cut and inserted, all in one commit
    that rewrites only their buckets.  The stored chunks carry their source row's
    ingest_seq for that bookkeeping.  ``chunk_stream_tables`` makes both tables.
    """
    reader = spark.readStream.schema(SCHEMAS["legacy_transcripts"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = received.append(measured(batch), token=f"e{epoch_id}")
        winners = surviving_keys(rows, "ingest_seq", ORDER).withColumn("wins", F.lit(True))
        held = chunks.read().select("ingest_seq").distinct().withColumn("held", F.lit(True))
        changed = stored(winners.join(held, "ingest_seq", "full").where("wins is null or held is null")
                         .select("ingest_seq", "wins"), "changed_transcripts")
        fresh = rows.join(changed.where("wins"), "ingest_seq", "left_semi")
        chunks.replace(changed, build_word_chunks(finish(fresh, ["ingest_seq"]), extra=("ingest_seq",)))

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return chunks.read().drop("ingest_seq")
