"""Word windows and token-bounded chunks."""

import os
import random

import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from scribeflow.operators.chunking import explode_word_chunks, word_window_array


def test_golden_word_windows(spark):
    df = spark.createDataFrame([(7, "a b c d e f g h")], "doc_id long, text string")
    rows = explode_word_chunks(df, "text", ["doc_id"], size=4, overlap=1).orderBy("chunk_number").collect()
    assert [(r.chunk_number, r.chunks_count, r.token_count, r.chunk) for r in rows] == [
        (1, 3, 4, "a b c d"), (2, 3, 4, "d e f g"), (3, 3, 2, "g h")]


def test_blank_and_null_give_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t　 "), (4, "one")], "doc_id long, text string")
    rows = explode_word_chunks(df, "text", ["doc_id"]).collect()
    assert [(r.doc_id, r.chunk) for r in rows] == [(4, "one")]


def _expected(words, size, overlap):
    n = len(words)
    if n == 0:
        return []
    count = 1 if n <= size else 1 + -(-(n - size) // (size - overlap))
    return [" ".join(words[j * (size - overlap): j * (size - overlap) + size]) for j in range(count)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "bb", "ç", " ", " ", "\n", "x\ty"]), max_size=40)
                .map("".join), min_size=1, max_size=8),
       st.integers(2, 9), st.integers(0, 8))
def test_windows_match_brute_force(spark, texts, size, overlap):
    overlap = min(overlap, size - 1)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.chunks for r in word_window_array(df, "t", "chunks", size, overlap).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected(t.split(), size, overlap)


CASES = ["", "one", " ".join(["word"] * 256), "x" * 5000, "Ça été très agréable. Überall grüne Wälder!\n" * 40,
         ("First paragraph line.\nSecond line here.\n\n" * 60)]


def _strength_brute(text, offsets, i):
    gap = text[offsets[i - 1][1]:offsets[i][0]]
    if not gap:
        return 0
    line_ends = gap.replace("\r\n", "\n").replace("\r", "\n").count("\n")
    if line_ends >= 2:
        return 4
    if line_ends == 1:
        return 3
    if offsets[i - 1][1] > 0 and text[offsets[i - 1][1] - 1] in ".!?":
        return 2
    return 1 if gap.isspace() else 0
