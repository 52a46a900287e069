"""Gibberish flags for chunks, from native text measures.

A chunk is flagged when too little of it is letters, too few of its words
in Latin script carry a vowel, its words are implausibly long, one letter or digit
repeats in a long run, or a long chunk keeps repeating the same few words.  Each measure is a
JVM expression, so the check runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scribeflow.functions.text import WS, words
from scribeflow.operators.evaluation import evaluate_once

# Vowels of the archive's languages (Latin script, with common diacritics).
VOWELS = "aeiouyàáâäãåæèéêëìíîïòóôöõøùúûüýÿœ"


@dataclass(frozen=True)
class GibberishRules:
    min_letter_ratio: float = 0.5
    min_vowel_word_ratio: float = 0.6
    max_mean_word_length: float = 20.0
    max_char_run: int = 6
    min_distinct_ratio: float = 0.2
    distinct_min_words: int = 20


def gibberish_flags(df: DataFrame, text_col: str = "chunk", rules: GibberishRules = GibberishRules()) -> DataFrame:
    """Add letter_ratio, vowel_word_ratio, distinct_word_ratio, is_gibberish and reason."""
    text = F.col(text_col)
    staged = evaluate_once(df, __w=words(text),
                           __non_space=F.length(F.regexp_replace(text, f"{WS}+", "")),
                           __letters=F.length(F.regexp_replace(text, r"[^\p{L}]+", "")))
    n_words = F.size("__w")
    vowel_words = F.size(F.filter("__w", lambda w: F.lower(w).rlike(f"[{VOWELS}]") | ~w.rlike(r"\p{IsLatin}")))
    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b)

    letter_ratio = ratio(F.col("__letters"), F.col("__non_space"))
    vowel_ratio = ratio(vowel_words, n_words)
    distinct_ratio = ratio(F.size(F.array_distinct("__w")), n_words)
    mean_len = ratio(F.col("__letters"), n_words)
    long_run = text.rlike(f"([\\p{{L}}\\p{{N}}])\\1{{{rules.max_char_run - 1},}}")
    reason = (F.when(F.coalesce(letter_ratio, F.lit(0.0)) < rules.min_letter_ratio, "few_letters")
              .when(F.coalesce(vowel_ratio, F.lit(0.0)) < rules.min_vowel_word_ratio, "few_vowels")
              .when(mean_len > rules.max_mean_word_length, "long_words")
              .when(long_run, "repeated_character")
              .when((n_words >= rules.distinct_min_words) & (distinct_ratio < rules.min_distinct_ratio),
                    "repetitive"))
    return (staged.withColumn("letter_ratio", letter_ratio)
                  .withColumn("vowel_word_ratio", vowel_ratio)
                  .withColumn("distinct_word_ratio", distinct_ratio)
                  .withColumn("reason", reason)
                  .withColumn("is_gibberish", F.col("reason").isNotNull())
                  .drop("__w", "__non_space", "__letters"))
