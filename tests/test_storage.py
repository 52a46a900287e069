"""Folder tables: commits, appends once per token, merges."""

import os

import pytest
from pyspark.sql import functions as F

from scribeflow.jobs.stored import latest_table
from scribeflow.plans.incremental import insert_new_chunks, merge_latest, replace_video_chunks
from scribeflow.plans.storage import FolderTable, KeyedTable
from scribeflow.session import job_dir
from scribeflow.sources.tables import SCHEMAS


def test_overwrite_append_and_tokens(spark):
    t = FolderTable(spark, os.path.join(job_dir(spark, "test"), "t"), SCHEMAS["blocked_sections"])
    assert t.read().count() == 0
    t.overwrite(spark.createDataFrame([("a",)], "section string"))
    t.append(spark.createDataFrame([("b",)], "section string"), token="e1")
    t.append(spark.createDataFrame([("b",)], "section string"), token="e1")
    assert sorted(r.section for r in t.read().collect()) == ["a", "b"]
    t.overwrite(spark.createDataFrame([("c",)], "section string"))
    assert [r.section for r in t.read().collect()] == ["c"]


def test_uncommitted_part_is_ignored(spark):
    path = os.path.join(job_dir(spark, "test"), "t")
    t = FolderTable(spark, path, SCHEMAS["blocked_sections"])
    t.overwrite(spark.createDataFrame([("a",)], "section string"))
    # a part folder without _SUCCESS, as an aborted write leaves it
    spark.createDataFrame([("zzz",)], "section string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path + "/g000001-p000001-" + "0" * 32)
    assert [r.section for r in t.read().collect()] == ["a"]


def _chunks(spark, rows):
    ddl = ("video_id long, section string, speaker string, title string, video_url string, mp4_url string, "
           "chunk_id string, chunk_number long, chunks_count long, token_count long, chunk string")
    return spark.createDataFrame([(v, "s", "p", "t", "u", "m", f"{v}_{n}", n, 1, 1, c) for v, n, c in rows], ddl)


def test_insert_only_and_replace(spark):
    a = _chunks(spark, [(1, 1, "old one"), (2, 1, "old two")])
    b = _chunks(spark, [(1, 1, "new one"), (1, 2, "new one b"), (3, 1, "three")])
    t = FolderTable(spark, os.path.join(job_dir(spark, "test"), "c"), a.schema)
    t.overwrite(a)
    inserted = {r.chunk_id: r.chunk for r in insert_new_chunks(t, b).collect()}
    assert inserted == {"1_1": "old one", "2_1": "old two", "3_1": "three"}
    t2 = KeyedTable(spark, os.path.join(job_dir(spark, "test"), "c2"), a.schema, "video_id")
    t2.overwrite(a)
    replaced = {r.chunk_id: r.chunk for r in replace_video_chunks(t2, b).collect()}
    assert replaced == {"1_1": "new one", "1_2": "new one b", "2_1": "old two", "3_1": "three"}


def test_merge_latest_is_idempotent(spark):
    crawl = spark.createDataFrame([
        ("u1", "2026-01-01 00:00:00", 200, "text/vtt", "a"),
        ("u1", "2026-02-01 00:00:00", 500, "text/html", ""),
        ("u1", "2026-02-01 00:00:00", 500, "text/html", ""),
        ("u2", "2026-03-01 00:00:00", 200, "text/vtt", "b"),
        ("u2", "2026-01-05 00:00:00", 404, "text/html", "x"),
    ], "url string, fetched_at string, status int, content_type string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    table, log = latest_table(spark, os.path.join(job_dir(spark, "test"), "latest"))
    early = F.col("fetched_at") < F.lit("2026-01-31").cast("timestamp")
    merge_latest(table, log, crawl.where(early), token="a")
    merge_latest(table, log, crawl.where(~early), token="b")
    merge_latest(table, log, crawl, token="c")
    got = {r.url: (r.status, r.body, r.attempts) for r in table.read().collect()}
    assert got == {"u1": (500, None, 2), "u2": (200, "b", 2)}


def _files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(path) for f in names}


def test_replace_rewrites_touched_buckets_only(spark):
    path = os.path.join(job_dir(spark, "test"), "keyed")
    rows = spark.createDataFrame([(i, f"old {i}") for i in range(200)] + [(None, "old none")], "id long, v string")
    t = KeyedTable(spark, path, rows.schema, "id", buckets=16)
    assert t.read().count() == 0
    t.overwrite(rows)
    before = _files(path.removeprefix("file:"))
    new = spark.createDataFrame([(3, "new 3"), (3, "new 3 b"), (None, "new none"), (500, "new 500")], rows.schema)
    t.replace(spark.createDataFrame([(3,), (4,), (None,), (500,)], "id long"), new)
    want = {(i, f"old {i}") for i in range(200) if i not in (3, 4)} | {tuple(r) for r in new.collect()}
    assert sorted(map(tuple, t.read().collect()), key=str) == sorted(want, key=str)
    after = _files(path.removeprefix("file:"))
    assert before.items() <= after.items()                  # stored files stay as they are
    folders = {f.split("bucket_of_16=")[1].split("/")[0] for f in after.keys() - before.keys() if "bucket_of_16=" in f}
    assert 1 <= len(folders) <= 4                           # a bucket for each key at most
    assert {tuple(r) for r in t.read(new.select("id")).collect()} == {tuple(r) for r in new.collect()}


def test_bucket_left_empty_and_wrong_count(spark):
    path = os.path.join(job_dir(spark, "test"), "keyed")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    t = KeyedTable(spark, path, rows.schema, "id", buckets=4)
    t.replace(rows, rows)
    t.replace(rows, rows.limit(0))
    assert t.read().count() == 0 and t.exists()
    t.replace(rows.limit(0), rows.limit(0))
    assert t.read().count() == 0
    with pytest.raises(ValueError):
        KeyedTable(spark, path, rows.schema, "id", buckets=8).read()
