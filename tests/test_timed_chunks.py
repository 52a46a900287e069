"""Time spans of chunks, and caption files with long runs of white space.  Caption files are made up for the tests."""

import time

from pyspark.sql import functions as F

from scribeflow.functions.captions import captions_to_text, milliseconds, parse_timed_cues
from scribeflow.functions.text import strip_ws
from scribeflow.plans.chunks import build_timed_chunks, build_word_chunks

CAPTIONS = """WEBVTT

NOTE 00:00.000 --> 00:09.000

1
00:01.000 --> 00:02.500 align:start
one <b>two</b>

00:02.500 --> 00:04.000
one two

01:00:03.000 --> 01:00:05.250
three
four

00:06.000 --> 00:07.000


100:00:00.000 --> 100:00:01.000
five""".replace("\n", "\r\n")


def test_chunks_carry_the_times_of_their_words(spark):
    row = (1, "s", "p", "t", "u", "m", CAPTIONS)
    df = spark.createDataFrame([row, (2, *row[1:6], "WEBVTT")], "video_id long, section string, speaker string, title string, "
                               "video_url string, mp4_url string, vtt string").withColumn("transcript", captions_to_text(F.col("vtt")))
    found = build_timed_chunks(df, size=3, overlap=1)
    got = [(r.chunk, r.start_ms, r.end_ms) for r in found.orderBy("chunk_number").collect()]
    assert got == [("one two three", 1000, 3_605_250), ("three four five", 3_603_000, 360_001_000)]     # the repeated cue is left out
    plain = build_word_chunks(df, size=3, overlap=1)
    assert sorted(found.drop("start_ms", "end_ms").collect()) == sorted(plain.collect())


def test_times(spark):
    times = {"00:01.000": 1000, " 2:03:04.005 line:1": 7_384_005, "00:01.0005": None, "1:02.000": None, "": None, None: None}
    df = spark.createDataFrame([*enumerate(times)], "i long, t string").select("i", milliseconds(F.col("t")).alias("ms"))
    assert [r.ms for r in df.orderBy("i").collect()] == list(times.values())


def test_cue_with_a_million_spaces(spark):
    spaces = F.repeat(F.lit(" "), 1_000_000)
    vtt = F.concat(F.lit("WEBVTT\n\n00:01.000 --> 00:02.000\n"), F.lit("a"), spaces, F.lit("b"), spaces)
    begun = time.time()
    row = spark.range(1).select(captions_to_text(vtt).alias("text"), F.size(parse_timed_cues(vtt)).alias("n")).first()
    assert row.text == "a" + " " * 1_000_000 + "b" and row.n == 1
    assert time.time() - begun < 10


def test_all_white_space_is_stripped(spark):
    white = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    df = spark.createDataFrame([(white + "a" + white + "b" + white,), (white,), ("",), (None,)], "t string")
    assert [r.t for r in df.select(strip_ws(F.col("t")).alias("t")).collect()] == ["a" + white + "b", "", "", None]
