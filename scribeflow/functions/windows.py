"""Overlapping word windows as native array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scribeflow.config import CHUNK_OVERLAP, CHUNK_SIZE


def window_count(n_words: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """0 for no words, 1 up to ``size`` words, else 1 + ceil((n - size) / stride)."""
    stride = size - overlap
    return (F.when(n_words == 0, F.lit(0))
            .when(n_words <= size, F.lit(1))
            .otherwise(F.lit(1) + F.ceil((n_words - size) / F.lit(stride)).cast("int")))


def word_windows(word_array: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Windows of ``size`` words with stride ``size - overlap``, joined by single spaces.

    Computed inside the row, so a long transcript's words are never copied
    into each of its chunk rows.
    """
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    stride = size - overlap
    n = F.size(word_array)
    count = window_count(n, size, overlap)
    return F.when(count == 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(0), count - 1),
                    lambda j: F.array_join(F.slice(word_array, j * stride + 1, F.lit(size)), " ")))


def window_token_count(n_words: Column, position0: Column, size: int = CHUNK_SIZE,
                       overlap: int = CHUNK_OVERLAP) -> Column:
    """Words in the window at 0-based ``position0``."""
    return F.least(F.lit(size), n_words - position0 * (size - overlap)).cast("bigint")
