"""Jobs that maintain stored tables: catalog updates, chunk tables, crawl snapshot,
the day-by-day backfill and the whole chain from listing pages to chunks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scribeflow.jobs.catalog import LINK_KEY
from scribeflow.jobs.chunks import legacy_chunks
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.jobs.crawl import crawl, transcripts_plan
from scribeflow.jobs.pages import catalog_of_pages, fetched_pages
from scribeflow.operators import catalog as ops
from scribeflow.operators.contracts import (CATALOG_CONTRACT, CHUNK_CONTRACT, TRANSCRIPT_CONTRACT,
                                            validate)
from scribeflow.operators.dedup import keep_first
from scribeflow.plans.catalog import build_catalog, keyed_links
from scribeflow.plans.chunks import build_word_chunks
from scribeflow.plans.incremental import append_new_videos, merge_latest
from scribeflow.plans.storage import FolderTable, KeyedTable
from scribeflow.sources.tables import SCHEMAS


def update_catalog_table(spark: SparkSession, data_dir: str, table: FolderTable) -> DataFrame:
    """One incremental catalog run: ids already in ``table`` count as ingested,
    and only the remaining new videos are appended."""
    a = Archive(spark, data_dir)
    known = a.table("ingested_videos", ["video_id"]).unionByName(table.read().select("video_id"))
    catalog = build_catalog(a.table("link_records"), a.catalog_rules(), known, LINK_KEY)
    return append_new_videos(table, catalog)


def catalog_table(spark: SparkSession, path: str) -> FolderTable:
    return FolderTable(spark, path, _schema(CATALOG_CONTRACT))


def chunk_table(spark: SparkSession, path: str) -> FolderTable:
    return FolderTable(spark, path, _schema(CHUNK_CONTRACT))


def keyed_catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _schema(CATALOG_CONTRACT), "video_id")


def keyed_chunk_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _schema(CHUNK_CONTRACT), "video_id")


def latest_table(spark: SparkSession, path: str) -> tuple[KeyedTable, FolderTable]:
    """The stored latest-response table and its fetch log."""
    crawl_schema = SCHEMAS["crawl_responses"]
    latest = StructType(list(crawl_schema.fields) + [StructField("attempts", LongType(), True)])
    log = StructType([crawl_schema["url"], crawl_schema["fetched_at"]])
    return KeyedTable(spark, path, latest, "url"), FolderTable(spark, path + "_fetch_log", log)


def merge_crawl_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Merge raw crawl rows into the latest-response table stored at ``path``."""
    table, log = latest_table(spark, path)
    return merge_latest(table, log, rows, token=uuid.uuid4().hex)


def _schema(contract) -> StructType:
    return StructType([StructField(c.name, c.dtype, True) for c in contract.columns])


def chunk_table_housekeeping(spark: SparkSession, data_dir: str, table_name: str | None = None) -> DataFrame:
    """Create the chunk table if absent, load the chunks, count them, drop the table.

    The table is registered in the session catalog with its files in a fresh
    folder of the work root; that folder is removed after the drop.  An existing
    table must be empty, and stays.
    """
    out = JobOutput(spark, "chunk_table_housekeeping")
    name = table_name or f"chunks_{uuid.uuid4().hex[:12]}"
    location = os.path.join(out.root, "chunk_table")
    existed = spark.catalog.tableExists(name)
    if existed and not spark.table(name).isEmpty():
        raise ValueError(f"table {name} holds rows already")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CHUNK_CONTRACT.schema_ddl()}) "
              f"USING parquet LOCATION '{location}'")
    legacy_chunks(spark, data_dir).select(*CHUNK_CONTRACT.names()).write.insertInto(name)
    n = spark.table(name).count()
    if existed:
        return spark.createDataFrame([(n,)], "chunk_rows bigint")
    spark.sql(f"DROP TABLE {name}")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out.root)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return spark.createDataFrame([(n,)], "chunk_rows bigint")


def utc_date(time: F.Column) -> F.Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def backfill_catalog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scrape history by UTC day: each day catalogues only videos not catalogued before.

    Whether a video is catalogued on a day depends only on its own history, so
    all days are computed in one pass instead of a loop of jobs: per (video,
    day) the day's winning record is found, the days on which that record
    would be catalogued (mapped section, not ingested) are kept, and the first
    of them is the video's catalogue day.  The catalog table is written with
    one folder per day, so each day's new videos form their own append.
    """
    a = Archive(spark, data_dir)
    rules = a.catalog_rules()
    links = a.table("link_records").withColumn("scrape_day", utc_date(F.col("scraped_at")))
    keyed = keyed_links(links, rules, [*LINK_KEY, "scrape_day"]).where(F.col("video_id").isNotNull())
    daily = keep_first(keyed, ["video_id", "scrape_day"], LINK_KEY)
    daily = ops.skip_ingested(daily, a.table("ingested_videos", ["video_id"]))
    mapped = ops.resolve_speakers(ops.attach_speaker(ops.canonicalize(daily), rules.lookup), rules.aliases)
    first = keep_first(mapped, ["video_id"], ["scrape_day"])
    out = JobOutput(spark, "backfill_catalog_by_day")
    path = os.path.join(out.root, "catalog_by_day")
    first.select(*CATALOG_CONTRACT.names(), "scrape_day").write.partitionBy("scrape_day").parquet(path)
    written = spark.read.parquet(path)
    new = written.groupBy("scrape_day").agg(F.count("*").alias("new_videos"))
    records = links.select(*LINK_KEY, "scrape_day").dropDuplicates(LINK_KEY) \
        .groupBy("scrape_day").agg(F.count("*").alias("records"))
    days = records.join(new, "scrape_day", "left").fillna(0, ["new_videos"])
    running = Window.orderBy("scrape_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("scrape_day", "records", F.col("new_videos").cast("bigint"),
                       F.sum("new_videos").over(running).cast("bigint").alias("total_videos"))


def archive_to_chunk_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                           on_error: str = "report") -> DataFrame:
    """The whole chain: fetched listing pages -> catalog -> transcripts -> stored chunk table.

    Each stage is stored and checked against its contract before the next one
    reads it.  The chunk table at ``table_path`` (default: a fresh folder of the
    work root) is replaced in one commit, so running again over the same
    inputs leaves identical rows.
    """
    out = JobOutput(spark, "archive_to_chunk_table")
    catalog = out.store_checked("catalog", catalog_of_pages(spark, data_dir, fetched_pages(spark, data_dir)),
                                CATALOG_CONTRACT, on_error)
    transcripts = out.store_checked("transcripts", transcripts_plan(catalog, crawl(spark, data_dir), out),
                                    TRANSCRIPT_CONTRACT, on_error)
    chunks = build_word_chunks(transcripts)
    table = chunk_table(spark, table_path or os.path.join(out.root, "chunk_table"))
    stored = table.overwrite(chunks)
    out.store("chunk_table_contract_report", validate(stored, CHUNK_CONTRACT))
    return stored
