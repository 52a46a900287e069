"""Transcripts -> chunk table rows with their parent's metadata and a chunk key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.config import CHUNK_OVERLAP, CHUNK_SIZE
from scribeflow.functions.captions import collapse_timed_repeats, parse_timed_cues
from scribeflow.functions.text import words
from scribeflow.functions.windows import window_token_count, word_windows
from scribeflow.operators.chunking import explode_word_chunks
from scribeflow.operators.contracts import CHUNK_CONTRACT
from scribeflow.operators.evaluation import evaluate_once, spread

CHUNK_COLUMNS = CHUNK_CONTRACT.names()
PARENT_COLUMNS = ["video_id", "section", "speaker", "title", "video_url", "mp4_url"]


def chunk_key(video_id: F.Column, chunk_number: F.Column) -> F.Column:
    """'<video_id>_<chunk_number>'; concat keeps a null part visible as a null key."""
    return F.concat(video_id.cast("string"), F.lit("_"), chunk_number.cast("string"))


def build_word_chunks(transcripts: DataFrame, size: int = CHUNK_SIZE,
                      overlap: int = CHUNK_OVERLAP, extra: tuple[str, ...] = ()) -> DataFrame:
    """Word-window chunks of every transcript, with metadata and chunk_id.

    Only the parent columns and the transcript are read: the captions and
    the derived URLs are pruned before the windows are cut (and before a
    narrowly split input is spread).  Duplicate chunk texts are kept (the
    contract check reports them).
    """
    keep = PARENT_COLUMNS + list(extra)
    narrow = spread(transcripts.select(*dict.fromkeys([*keep, "transcript"])))
    exploded = explode_word_chunks(narrow, "transcript", keep, size, overlap)
    return exploded.withColumn("chunk_id", chunk_key(F.col("video_id"), F.col("chunk_number"))) \
                   .select(*CHUNK_COLUMNS, *extra)


def build_timed_chunks(transcripts: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """The same chunks with ``start_ms`` and ``end_ms``: when the cue of a chunk's first word starts and that of its last word ends.

    A transcript is its cues' texts joined by spaces, so its words can be counted off against the cues.
    """
    rows = evaluate_once(transcripts.select(*PARENT_COLUMNS, "transcript", "vtt"), w=words(F.col("transcript")),
                         cues=collapse_timed_repeats(parse_timed_cues(F.col("vtt"))))
    cue_of_word = F.flatten(F.transform("cues", lambda c, i: F.array_repeat(i, F.size(words(c["text"])))))
    rows = evaluate_once(rows.select(*PARENT_COLUMNS, "w", "cues"), n=F.size("w"), cut=word_windows(F.col("w"), size, overlap), at=cue_of_word)

    def timed(chunk: F.Column, i: F.Column) -> F.Column:
        first, last = i * (size - overlap), F.least(i * (size - overlap) + size, F.col("n")) - 1
        return F.struct(chunk.alias("chunk"), F.get("cues", F.get("at", first))["start_ms"].alias("start_ms"),
                        F.get("cues", F.get("at", last))["end_ms"].alias("end_ms"))

    pieces = rows.select(*PARENT_COLUMNS, "n", F.size("cut").cast("bigint").alias("chunks_count"),
                         F.posexplode(F.transform("cut", timed)).alias("pos", "piece"))
    numbered = pieces.select("*", (F.col("pos") + 1).cast("bigint").alias("chunk_number"), "piece.*",
                             window_token_count(F.col("n"), F.col("pos"), size, overlap).alias("token_count"))
    return numbered.withColumn("chunk_id", chunk_key(F.col("video_id"), F.col("chunk_number"))).select(*CHUNK_COLUMNS, "start_ms", "end_ms")
