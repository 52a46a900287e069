"""Sketch-based reports stay within their error bounds of the exact answers."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scribeflow.functions.text import code_points
from scribeflow.functions.urls import video_id_from_href
from scribeflow.jobs.catalog import approx_distinct_videos_per_section, links
from scribeflow.jobs.transcripts import approx_transcript_length_quantiles, legacy_transcripts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_videos_within_relative_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = defaultdict(set)
    rows = links(spark, d).select("section", video_id_from_href(F.col("video_url")).alias("v")).collect()
    for r in rows:
        ids = exact[r.section]
        if r.v is not None:
            ids.add(r.v)
    got = {r.section: r.approx_videos for r in approx_distinct_videos_per_section(spark, d).collect()}
    assert set(got) == set(exact)
    for section, ids in exact.items():
        assert abs(got[section] - len(ids)) <= 0.03 * len(ids), section


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accuracy = 10_000
    lengths = defaultdict(list)
    for r in legacy_transcripts(spark, d).select("section", code_points(F.col("transcript")).alias("n")).collect():
        lengths[r.section].append(r.n)
    got = approx_transcript_length_quantiles(spark, d, accuracy).collect()
    assert {r.section for r in got} == set(lengths)
    for r in got:
        values = [x for x in lengths[r.section] if x is not None]
        assert r.n_transcripts == len(lengths[r.section])
        m = len(values)
        for p, v in ((0.5, r.p50_chars), (0.9, r.p90_chars)):
            if m == 0:
                assert v is None
                continue
            assert v in values
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            slack = m / accuracy + 1
            assert below <= p * m + slack and at_or_below >= p * m - slack, (r.section, p)
