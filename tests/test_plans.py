"""Plan shapes that matter at scale: no Python where none is needed, pruned scans,
filters pushed down, map-side group limits, broadcast rule tables."""

from scribeflow.jobs.captions import captions_text, dedup_transcripts_by_media
from scribeflow.jobs.catalog import catalog_plan
from scribeflow.jobs.transcripts import legacy_transcripts
from scribeflow.operators.evaluation import spread


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_plan_is_native_with_broadcast_rules(spark, small_dir):
    p = plan(catalog_plan(spark, small_dir))
    assert "Python" not in p and "ArrowEval" not in p
    assert "BroadcastExchange" in p or "BroadcastHashJoin" in p
    assert "WindowGroupLimit" in p


def test_transcript_plan_is_native(spark, small_dir):
    p = plan(legacy_transcripts(spark, small_dir))
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("WindowGroupLimit") >= 6  # partial and final for each of three choices


def test_caption_text_needs_no_shuffle_beyond_spreading(spark, small_dir):
    p = plan(captions_text(spark, small_dir))
    assert "hashpartitioning" not in p


def test_scan_is_pruned_and_filter_pushed(spark, small_dir):
    p = plan(dedup_transcripts_by_media(spark, small_dir))
    assert "ReadSchema: struct<ingest_seq:bigint,video_id:bigint,mp4_url:string>" in p
    assert "IsNotNull(mp4_url)" in p


def test_spread_splits_single_partition_inputs_only(spark):
    target = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, numPartitions=1)
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == target
    assert sorted(r.id for r in spread_one.collect()) == list(range(1000))
    wide = spark.range(0, 1000, numPartitions=target)
    assert spread(wide) is wide
    shuffled = one.groupBy((one.id % 7).alias("k")).count()
    assert spread(shuffled) is shuffled
