"""Inputs that once broke a step: blank lines, comment blocks, long alias lists, equal vectors."""

import random
import subprocess
import sys

from pyspark.sql import functions as F

from scribeflow.functions.captions import parse_cues
from scribeflow.operators.catalog import resolve_speakers
from scribeflow.operators.quality import gibberish_flags

TIMING = "00:01.000 --> 00:02.000"

FRESH_JVM = """
from pyspark.sql import functions as F
from scribeflow.functions.captions import parse_cues
from scribeflow.session import build_session
spark = build_session(master="local[1]")
vtt = "WEBVTT" + "\\n" * 100_000 + "00:01.000 --> 00:02.000\\nhello" + "\\n \\t" * 100_000
print(spark.createDataFrame([(vtt,)], "vtt string").select(parse_cues(F.col("vtt")).alias("c")).first()["c"])
"""


def test_many_blank_lines_in_a_fresh_jvm():
    out = subprocess.run([sys.executable, "-c", FRESH_JVM], capture_output=True, text=True, timeout=300)
    assert out.stdout.split("\n")[-2:] == ["['hello']", ""], out.stderr[-2000:]


def test_comment_style_and_region_blocks_are_no_cues(spark):
    blocks = [f"{kind}\n{TIMING}\nnot a cue" for kind in ("NOTE", "NOTE about this", "STYLE", "REGION ")]
    vtt = "\n\n".join(["WEBVTT", *blocks, f"NOTES\n{TIMING}\nfirst", f"{TIMING}\nsecond"])
    assert spark.createDataFrame([(vtt,)], "v string").select(parse_cues(F.col("v"))).first()[0] == ["first", "second"]


def test_thousands_of_aliases(spark):
    aliases = [(f"name{i:04d}", f"Speaker {i}") for i in range(5000)]
    df = spark.createDataFrame([("s", "evaluate", "talk by name4999 and name0007"), ("s", "evaluate", "nobody")],
                               "section string, speaker string, title string")
    assert [r["speaker"] for r in resolve_speakers(df, aliases).collect()] == ["Speaker 7", "unknown"]


def test_other_scripts_and_dots_are_no_gibberish(spark):
    texts = ["Это обычное предложение о погоде", "And then ...... he went home again", "xkcd qwrt pfgh zxcv bnmm"]
    flags = gibberish_flags(spark.createDataFrame([(t,) for t in texts], "chunk string")).collect()
    assert [r["is_gibberish"] for r in flags] == [False, False, True]
