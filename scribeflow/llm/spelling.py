"""Grouping spelling variants with an index of variable-length grams.

Two words are near if one letter inserted, deleted or replaced turns one into the other.
Near words are found through the grams they share.  A word is cut into three: the gram
that starts it, the gram that ends it and what stands between.  Short grams such as ``th`` are in
too many words to be of use, so the outer ones grow while they are frequent; those
that must grow are kept in a dictionary of bounded size.

One edit affects one of the three grams at most, so near words share two of them in
their places.  The index therefore lists words by each two grams, which is what merging
the lists of single grams would leave, and each word reads three lists.  Who is found there is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.tables import stored

SHORTEST, LONGEST = 2, 8    # letters of the grams that start and end a word; up to a third of it
WIDE = 64                   # letters up to which words are compared many at a time
HELD = 200_000              # different words or grams counted in a task before they are passed on
PAIRS = 1 << 19             # pairs compared at once

#: Letters as Latin-1 bytes: A to Z in lower case, U+00C0 to U+00FF as they are, anything else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of Latin letters in a text, as Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for all words that are long and frequent enough; counted in each task first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()

        def found() -> pd.DataFrame:
            words = [w for w in seen if len(w) >= min_letters]
            return pd.DataFrame({"word": [w.decode("latin-1") for w in words], "n": [seen[w] for w in words]})

        for rows in batches:
            for text in rows["text"]:
                seen.update(letter_runs(text))
                if len(seen) > HELD:
                    yield found()
                    seen.clear()
        yield found()

    return (docs.select("text").mapInPandas(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def outer_grams(word: bytes, n: int) -> tuple[bytes, bytes]:
    """The first and last ``n`` letters, marked as start and end."""
    return b" " + word[:n], word[-n:] + b" "


def frequent_grams(words: DataFrame, size: int) -> set[bytes]:
    """The starts and ends of words that must grow: those in so many words that at most ``size`` of them can be."""
    least = max(16, words.count() * 2 * (LONGEST - SHORTEST) // size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            for word in rows["word"]:
                raw = word.encode("latin-1")
                for n in range(SHORTEST, min(LONGEST, longest_gram(len(raw) + 1))):
                    seen.update(outer_grams(raw, n))
            if len(seen) > HELD:
                yield pd.DataFrame({"gram": list(seen.keys()), "n": list(seen.values())})
                seen.clear()
        yield pd.DataFrame({"gram": list(seen.keys()), "n": list(seen.values())})

    grams = words.select("word").mapInPandas(run, "gram binary, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return {bytes(r["gram"]) for r in grams.where(F.col("n") > least).collect()}


def longest_gram(size: int) -> int:
    """Letters that a gram at either end of a word of ``size`` letters can have."""
    return min(LONGEST, max(1, (size + 1) // 3))


def outer_sizes(word: bytes, longest: int, frequent: set[bytes]) -> tuple[int, int]:
    """Letters of the grams that start and end a word.  Each depends on its own letters alone."""
    first = last = min(SHORTEST, longest)
    while first < longest and outer_grams(word, first)[0] in frequent:
        first += 1
    while last < longest and outer_grams(word, last)[1] in frequent:
        last += 1
    return first, last


def lists(word: bytes, frequent: set[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """The lists a word is on, and the three that it reads: list, which of the three or 0, sizes of the outer grams.

    A list belongs to words of one length, ``size``, and holds what can be near them: words up to one letter
    shorter or longer that have two grams in common with them.
    """
    def name(kind: int, size: int, letters: bytes) -> int:
        return xxhash.xxh3_64_intdigest(b"%d %d %s" % (kind, size, letters)) - (1 << 63)

    own = len(word)
    for size in (own - 1, own, own + 1):
        longest = longest_gram(size)
        first, last = outer_sizes(word, longest, frequent)
        for n in range(1, longest + 1):     # an affected gram can have had any size
            if size - n <= own:
                yield name(1, size, word[:size - n]), 0, 0, 0
                yield name(2, size, word[own - size + n:]), 0, 0, 0
        yield name(3, size, word[:first] + b" " + word[own - last:]), 0, 0, 0
        if size == own:
            yield name(1, size, word[:own - last]), 1, first, last
            yield name(2, size, word[first:]), 2, first, last
            yield name(3, size, word[:first] + b" " + word[own - last:]), 3, first, last


def listed_before(kind: int, first: int, last: int, word: bytes, other: bytes) -> bool:
    """Whether a near word is also on a list that ``word`` reads before this one, as an inserted letter can be."""
    by_start = other.startswith(word[:len(word) - last])
    return kind == 2 and by_start or kind == 3 and (by_start or other.endswith(word[first:]))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one letter inserted, deleted or replaced makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter = min(len(a), len(b))
    same = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def compare(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The same for many pairs at once: one word a row, filled up with zeros."""
    differ = a != b
    equal_size = size_a == size_b
    out = equal_size & (differ.sum(axis=1) == 1)
    rest = np.flatnonzero(~equal_size)
    a_longer = (size_a > size_b)[rest, None]
    short, long = np.where(a_longer, b[rest], a[rest]), np.where(a_longer, a[rest], b[rest])
    same = differ[rest].argmax(axis=1)
    shifted = (short[:, :-1] != long[:, 1:]) & (np.arange(short.shape[1] - 1) >= same[:, None])
    out[rest] = ~shifted.any(axis=1)
    return out


def complete(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in portions that hold all rows of their keys."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if len(rows):
            values = rows[key].to_numpy()
            last = int(np.searchsorted(values, values[-1]))
            if last or (held and held[-1][key].iloc[-1] != values[0]):
                yield pd.concat([*held, rows.iloc[:last]], ignore_index=True)
                held = []
            held.append(rows.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word and list it is looked up in, the number of near words and the most frequent one."""
    for rows in complete(batches, "list"):
        asks = rows["kind"].to_numpy() > 0
        there, asking = rows[~asks], rows[asks]
        low, high = (np.searchsorted(there["list"].to_numpy(), asking["list"].to_numpy(), side) for side in ("left", "right"))
        asking, low, many = asking[high > low], low[high > low], (high - low)[high > low]
        word, other = ([w.encode("latin-1") for w in side["word"]] for side in (asking, there))
        cut, n = asking[["kind", "first", "last"]].to_numpy().tolist(), there["n"].to_numpy()
        size, other_size = np.array([*map(len, word)], int), np.array([*map(len, other)], int)
        letters, other_letters = (np.array([w[:WIDE + 2] for w in side] or [b""], f"S{WIDE + 2}").view(np.uint8).reshape(-1, WIDE + 2)
                                  for side in (word, other))
        width = min(WIDE, int(max(size.max(initial=0), other_size.max(initial=0)))) + 2
        upto = np.cumsum(many)
        start = 0
        while start < len(many):
            end = max(start + 1, int(np.searchsorted(upto, upto[start] - many[start] + PAIRS)))
            a = np.repeat(np.arange(start, end), many[start:end])
            b = np.arange(len(a)) - np.repeat(upto[start:end] - many[start:end] - (upto[start] - many[start]), many[start:end]) + low[a]
            near = compare(letters[a, :width], other_letters[b, :width], size[a], other_size[b])
            for i in np.flatnonzero((size[a] > WIDE) | (other_size[b] > WIDE)):
                near[i] = one_edit_apart(word[a[i]], other[b[i]])
            for i in np.flatnonzero(near & (size[a] != other_size[b])):
                near[i] = not listed_before(*cut[a[i]], word[a[i]], other[b[i]])
            a, b = a[near], b[near]
            if len(a):
                found = pd.DataFrame({"word": asking["word"].to_numpy()[a], "near": there["word"].to_numpy()[b], "less": -n[b]})
                found = found.sort_values(["word", "less", "near"])
                best = found.drop_duplicates("word")
                yield best.assign(n_near=found.groupby("word").size().reindex(best["word"]).to_numpy())
            start = end


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end.  Each round doubles the steps taken."""
    steps = stored(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "forms")
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, dictionary: int = HELD) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every word of the texts.

    Words are maximal runs of the letters A to Z and U+00C0 to U+00FF with A to Z in lower case;
    those under ``min_letters`` (4 or more) or found fewer than ``min_count`` times are left out.  ``n`` counts
    occurrences in all rows, repeated ones included, and ``n_near`` the words one edit away.  ``form``
    is the most frequent of those (of equals the first in code point order) if it is at
    least twice as frequent as the word, ``form_n`` its ``n``, else both are null.  ``root`` is where
    forms lead to in the end, or the word itself.  Null and empty texts have no words.  Columns other
    than ``text`` are not read.  The index keeps at most ``dictionary`` frequent grams.
    """
    if min_letters < 4:
        raise ValueError("min_letters must be 4 or more")
    words = stored(count_words(docs, min_letters, min_count), "words")
    frequent = frequent_grams(words, dictionary)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 2000):
                part = rows.iloc[at:at + 2000]
                found = [(i, *entry) for i, w in enumerate(part["word"]) for entry in lists(w.encode("latin-1"), frequent)]
                which, name, kind, first, last = np.array(found, dtype=np.int64).reshape(-1, 5).T
                yield pd.DataFrame({"list": name, "kind": kind, "first": first, "last": last,
                                    "word": part["word"].to_numpy()[which], "n": part["n"].to_numpy()[which]})

    entries = words.mapInPandas(index, "list bigint, kind int, first int, last int, word string, n bigint")
    found = (entries.repartition("list").sortWithinPartitions("list")
             .mapInPandas(near_words, "word string, near string, less bigint, n_near bigint"))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    named = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
