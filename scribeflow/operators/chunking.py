"""Chunking of transcripts: fixed word windows (native) and token-bounded chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.config import CHUNK_OVERLAP, CHUNK_SIZE
from scribeflow.functions.text import words
from scribeflow.functions.windows import window_token_count, word_windows
from scribeflow.operators.evaluation import evaluate_once


def word_window_array(df: DataFrame, text_col: str, name: str = "chunks",
                      size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Add the ordered list of word windows of a text; empty for null or blank text."""
    staged = evaluate_once(df, __w=words(F.col(text_col)))
    windows = F.coalesce(word_windows(F.col("__w"), size, overlap), F.array().cast("array<string>"))
    return staged.withColumn(name, windows).drop("__w")


def explode_word_chunks(df: DataFrame, text_col: str, keep: Sequence[str],
                        size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per window: ``keep`` columns plus chunk_number (1-based),
    chunks_count, token_count (words) and chunk.

    The windows are built inside each row from its word array (split once)
    and exploded with their position, so a document's metadata is carried
    along without any join or shuffle, and its words are never copied into
    each chunk row.  Null or word-less text gives no rows.
    """
    staged = evaluate_once(df.select(*keep, text_col), __w=words(F.col(text_col)))
    staged = evaluate_once(staged.select(*keep, "__w"), __n=F.size("__w"),
                           __chunks=word_windows(F.col("__w"), size, overlap))
    exploded = staged.select(*keep, "__n", F.size("__chunks").cast("bigint").alias("chunks_count"),
                             F.posexplode_outer("__chunks").alias("__pos", "chunk"))
    return exploded.where(F.col("__pos").isNotNull()).select(
        *keep,
        (F.col("__pos") + 1).cast("bigint").alias("chunk_number"),
        "chunks_count",
        window_token_count(F.col("__n"), F.col("__pos"), size, overlap).alias("token_count"),
        "chunk",
    )
