"""Streams give the batch result, whatever the split into batches and however late rows arrive."""

import os

from pyspark.sql import functions as F

from scribeflow.plans.catalog import build_catalog
from scribeflow.plans.storage import KeyedTable
from scribeflow.session import job_dir
from scribeflow.streaming.catalog_stream import run_catalog_stream
from scribeflow.operators.contracts import CATALOG_CONTRACT

from tests import neutral


def _write_batches(df, folder, keys):
    for i, part in enumerate(keys):
        df.where(F.col("pos").isin(part)).coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))


def test_stream_catalog_equals_batch(spark):
    links, _, _, _, _, known = neutral.frames(spark)
    links = links.withColumn("scraped_at", F.current_timestamp())
    # a late copy of video 9 with a smaller key arrives in the last batch and must win
    late = spark.createDataFrame([(0, 0, "panels", "late winner", "?id=9")],
                                 "listing_id long, pos long, section string, title string, video_url string") \
        .withColumn("scraped_at", F.current_timestamp())
    root = job_dir(spark, "test_stream")
    source = os.path.join(root, "incoming")
    _write_batches(links, source, [[1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11, 12, 13]])
    late.write.parquet(os.path.join(source, "batch=9"))
    table = KeyedTable(spark, os.path.join(root, "catalog"),
                        spark.createDataFrame([], CATALOG_CONTRACT.schema_ddl()).schema, "video_id")
    got = run_catalog_stream(spark, source, neutral.rules_of(spark), known, table,
                             os.path.join(root, "checkpoint"), files_per_batch=1)
    want = build_catalog(links.unionByName(late), neutral.rules_of(spark), known)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.video_id: r.title for r in got.collect()}[9] == "late winner"
    # restarting from the checkpoint with no new files changes nothing
    again = run_catalog_stream(spark, source, neutral.rules_of(spark), known, table,
                               os.path.join(root, "checkpoint"), files_per_batch=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
