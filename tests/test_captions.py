"""WebVTT parsing, repeat collapsing and transcript text."""

import pytest
from pyspark.sql import functions as F

from scribeflow.functions.captions import captions_to_text, collapse_repeats, parse_cues


def vtt(*cues, crlf=False, ids=False, note=False, settings=False):
    parts = ["WEBVTT"]
    if note:
        parts.append("NOTE a note\nline two")
    for i, cue in enumerate(cues):
        head = (f"{i + 1}\n" if ids else "") + f"00:00:0{i}.000 --> 00:00:0{i + 1}.000"
        head += " align:start position:10%" if settings else ""
        parts.append(head + ("\n" + cue if cue is not None else ""))
    text = "\n\n".join(parts) + "\n"
    return text.replace("\n", "\r\n") if crlf else text


GOLDEN = [
    (["a", "a", "b", "a"], "a b a"),
    ([None, "a", None, "a"], "a  a"),
    (["<v Ann>hi</v>", "hi"], "hi"),
    (["one two", "two three"], "one two two three"),
    (["x\ny"], "x\ny"),
    ([], ""),
]
STYLES = [{}, {"crlf": True}, {"ids": True}, {"note": True}, {"settings": True},
          {"crlf": True, "ids": True, "note": True, "settings": True}]


@pytest.mark.parametrize("style", STYLES)
def test_golden_transcripts(spark, style):
    rows = [(vtt(*cues, **style), expected) for cues, expected in GOLDEN]
    df = spark.createDataFrame(rows, "v string, expected string")
    got = df.select("expected", captions_to_text(F.col("v")).alias("t")).collect()
    assert [(r.t, r.expected) for r in got if r.t != r.expected] == []


def test_not_webvtt_gives_null(spark):
    df = spark.createDataFrame([("<html><body>404</body></html>",), (None,), ("",)], "v string")
    got = df.select(parse_cues(F.col("v")).alias("c"), captions_to_text(F.col("v")).alias("t")).collect()
    assert all(r.c is None and r.t is None for r in got)


def test_cues_keep_repeats_and_empty(spark):
    df = spark.createDataFrame([(vtt(None, "a", "a", "<i>b</i>"),)], "v string")
    row = df.select(parse_cues(F.col("v")).alias("c")).first()
    assert row.c == ["", "a", "a", "b"]


def test_collapse_compares_first_with_empty(spark):
    df = spark.createDataFrame([(["", "a", "a", "b", "a"],), ([],), (None,)], "c array<string>")
    got = [r.k for r in df.select(collapse_repeats(F.col("c")).alias("k")).collect()]
    assert got == [["a", "b", "a"], [], None]


def test_header_only_and_header_with_text(spark):
    df = spark.createDataFrame([("WEBVTT",), ("WEBVTT - captions\nKind: captions\n\n",)], "v string")
    got = [r.t for r in df.select(captions_to_text(F.col("v")).alias("t")).collect()]
    assert got == ["", ""]


def test_identifier_that_looks_like_text(spark):
    text = "WEBVTT\n\nintro\n00:00:00.000 --> 00:00:01.000\nhello\n\nNOTE 00:00 is not a cue\n"
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_cues(F.col("v")).alias("c")).first().c == ["hello"]


def test_load_checked_rejects_wrong_types(spark, tmp_path):
    from scribeflow.sources.tables import SCHEMAS, SchemaMismatch, check_schema
    df = spark.createDataFrame([(1, "x")], "ingest_seq int, video_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SCHEMAS["legacy_transcripts"], "legacy_transcripts")
