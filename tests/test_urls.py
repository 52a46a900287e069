"""Video ids, canonical URLs and media URL checks."""

import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from scribeflow.config import MEDIA_URL_PATTERN
from scribeflow.functions.urls import (canonical_page_url, derive_media_urls, media_url_ok,
                                       video_id_from_href)

PY_MEDIA = re.compile(MEDIA_URL_PATTERN.replace("{suffix}", "mp4")[:-1] + r"\Z")


def test_video_ids(spark):
    cases = {"?id=7": 7, "watch?id=007": 7, "?vid=3&id=9": 3, "#t=90": None, "/watch?id=": None,
             "?id=99999999999999999999": None, "/about": None, "/watch?id=12#t=9": 12,
             "?lang=en&id=244": 244, "?id=9223372036854775807": 9223372036854775807}
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r.h: r.id for r in df.select("h", video_id_from_href(F.col("h")).alias("id")).collect()}
    assert got == cases


def test_canonical_url(spark):
    df = spark.createDataFrame([(7,), (None,)], "id long")
    got = [r.u for r in df.select(canonical_page_url(F.col("id")).alias("u")).collect()]
    assert got == ["https://media.example.org/watch?id=7", None]


def test_derive_first_and_suffix(spark):
    df = spark.createDataFrame([("/mp4/a.mp4",), ("a.mp3",), (None,), ("x.MP4",)], "u string")
    first = derive_media_urls(F.col("u"), "first")
    suffix = derive_media_urls(F.col("u"), "suffix")
    rows = df.select(first[0].alias("f3"), first[1].alias("fv"), suffix[0].alias("s3"),
                     suffix[1].alias("sv")).collect()
    assert [tuple(r) for r in rows] == [
        ("/mp3/a.mp4", "/vtt/a.mp4", "/mp4/a.mp3", "/mp4/a.vtt"),
        ("a.mp3", "a.mp3", "a.mp3", "a.mp3"),
        (None, None, None, None),
        ("x.MP4", "x.MP4", "x.MP4", "x.MP4")]


FIXED = ["https://cdn.example.org/a.mp4", "cdn3.example.net:8080/media/x.mp4", "https://cdn/a.mp4",
         "http://a.b.cc/x.mp4?t=1", "a.MP4", "www.example.com/mp4/a.mp4", "https://a..b.com/x.mp4",
         "https://a.com:123456/x.mp4", "https://a.com/x\nmp4", "https://a.com/x\rmp4", "a.commp4",
         "https://a-b.example.org/a/b/c.mp4", "-a.com/x.mp4", "a.com-/x.mp4", "a.c0m/x.mp4",
         "https://www.x.co.uk:80/p?q=1&r=mp4", "x" * 40000 + ".com/a.mp4", "", "mp4"]


def _check(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r.u: r.ok for r in df.select("u", media_url_ok(F.col("u"), "mp4").alias("ok")).collect()}
    for u in urls:
        assert got[u] == bool(PY_MEDIA.match(u)), repr(u[:80])


def test_media_pattern_fixed_cases(spark):
    _check(spark, FIXED)


URL_ALPHABET = st.sampled_from(list("ab0.-:/?=wh tps\nM4mp") + ["mp4", "www.", "https://", ".com", ":80"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(URL_ALPHABET, max_size=12).map("".join), min_size=1, max_size=30))
def test_media_pattern_matches_regex(spark, urls):
    _check(spark, [u + "mp4" for u in urls] + urls)


def test_null_media_url_fails(spark):
    df = spark.createDataFrame([(None,)], "u string")
    assert df.select(media_url_ok(F.col("u"), "mp4").alias("ok")).first().ok is False
