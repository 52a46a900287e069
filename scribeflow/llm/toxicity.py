"""Toxicity scores that see through disguised spelling.

A writer who disguises a word swaps letters for look-alike signs, repeats
letters or sets spaces and marks between them.  Such a stretch of text is taken
as a noisy copy of a plain word: every character may stand for one of several
letters or for nothing, which gives a lattice, and the likeliest path through it
is found by the Viterbi algorithm under a character language model.  The model's
letter counts come from all documents.

The restored words are then held against a lexicon.  It is learned from labelled
documents and holds the word beginnings that appear in toxic documents far more
often than chance allows for the number of beginnings looked at.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.caches import Memo
from scribeflow.llm.tables import map_texts, sampled_labels, stored

#: Letters that a sign can stand for in disguised spelling.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou",
}
SWAP_COST, REPEAT_COST, MARK_COST = 1.5, 1.0, 0.1
#: Word breaks in spaced letters may cost this much more than the likeliest ones, as three letters tell little of words.
BREAK_DOUBT = 5.0
LONGEST, PIECE = 24, 200    # characters of a word, and of spaced letters that are split at once
#: Single characters with single spaces between them; marks may stand right before and after.
SPACED = re.compile(r"(?<!\S)[^\w\s]*(\S(?: \S){2,})[^\w\s]*(?!\S)")
LETTER, NO_LETTER, THRICE = re.compile(r"[^\W\d_]"), re.compile(r"[\W\d_]"), re.compile(r"([^\W\d_])\1\1")
SIGN_BEFORE, SIGN_AFTER = re.compile(r"[\d@$!|+€£(]"), re.compile(r"[\d@$!|+€£]")
WORD_SIGN = re.compile(r"[^\W_]")


def between(word: str, inside: re.Pattern) -> tuple[int, int]:
    """Where the first character that fits stands, and the end of the last one; both 0 without any."""
    first = inside.search(word)
    return (first.start(), len(word) - inside.search(word[::-1]).start()) if first else (0, 0)


def disguised(word: str) -> bool:
    """Whether a word has other signs among its letters or next to them, or one letter three times in a row.

    Each part looks at every character once, as words can be very long.
    """
    first, end = between(word, LETTER)
    return end > 0 and bool(NO_LETTER.search(word, first, end) or SIGN_BEFORE.search(word, 0, end)
                            or SIGN_AFTER.search(word, first) or THRICE.search(word))


def without_marks(word: str) -> str:
    """The word without marks at its ends."""
    first, end = between(word, WORD_SIGN)
    return word[first:end]


# the language model's alphabet: 0 no letter, 1 to 26 a to z, 27 any other letter
CLASSES = np.zeros(256, dtype=np.int32)
CLASSES[ord("a"):ord("z") + 1] = CLASSES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
CLASSES[128:] = 27
N = 28


def letter_triples(docs: DataFrame) -> np.ndarray:
    """How often each three classes of characters follow each other in all texts.

    Counted within each task first, so at most N ** 3 rows of each are added up.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(N ** 3, dtype=np.int64)
        for rows in batches:
            for text in rows["text"]:
                if text:
                    c = CLASSES[np.frombuffer(f" {text} ".encode(), dtype=np.uint8)]
                    total += np.bincount((c[:-2] * N + c[1:-1]) * N + c[2:], minlength=N ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    counts = docs.select("text").mapInPandas(run, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    out = np.zeros(N ** 3)
    for row in counts.collect():    # at most N ** 3 rows
        out[row["triple"]] = row["n"]
    return out


class Restorer:
    """Decodes disguised words under a character language model."""

    def __init__(self, triples: np.ndarray) -> None:
        counts = triples.reshape(N, N, N) + 0.1
        self.cost = (-np.log(counts / counts.sum(axis=2, keepdims=True))).tolist()

    def restore(self, word: str) -> str:
        """The likeliest plain word behind a lower-cased one."""
        word = without_marks(word) if not any(c in LOOK_ALIKES for c in word) else word
        parts, state, previous = [], (0, 0), ""
        for at in range(0, len(word), PIECE):       # a very long word is settled piece by piece
            piece = word[at:at + PIECE]
            for paths in self.extended(state, previous, piece):
                pass
            at_end = at + PIECE >= len(word)
            _, text, state = min((cost + self.cost[a][b][0] * at_end, text, (a, b)) for (a, b), (cost, text) in paths.items())
            parts.append(text)
            previous = piece[-1]
        return "".join(parts)

    def beginnings(self, word: str) -> Iterator[tuple[float, str]]:
        """For each beginning of ``word``, from one character on, the cost of the likeliest plain word and the word."""
        for paths in self.extended((0, 0), "", word):
            yield min((cost + self.cost[a][b][0], text) for (a, b), (cost, text) in paths.items())

    def extended(self, start: tuple[int, int], previous: str, word: str) -> Iterator[dict[tuple[int, int], tuple[float, str]]]:
        """After each character the cheapest plain texts by their last two letters, with their costs."""
        paths = {start: (0.0, "")}
        for char in word:
            steps = []                  # letter or nothing, and what it costs
            if char.isalpha():
                steps.append((char, 0.0))
                if char == previous:
                    steps.append(("", REPEAT_COST))
            else:
                steps.append(("", MARK_COST if char not in LOOK_ALIKES else SWAP_COST))
                steps += [(letter, SWAP_COST) for letter in LOOK_ALIKES.get(char, "")]
            longer: dict = {}
            for (a, b), (cost, text) in paths.items():
                for letter, extra in steps:
                    if letter:
                        c = CLASSES[ord(letter)] if ord(letter) < 128 else 27
                        state, new = (b, int(c)), (cost + extra + self.cost[a][b][c], text + letter)
                    else:
                        state, new = (a, b), (cost + extra, text)
                    if state not in longer or new < longer[state]:
                        longer[state] = new
            paths, previous = longer, char
            yield paths

    def words_within(self, run: str) -> set[str]:
        """The words on all ways to set word breaks in ``run`` that are nearly as likely as the likeliest."""
        found = {(start, end): word for start in range(len(run))
                 for end, word in enumerate(self.beginnings(run[start:start + LONGEST]), start + 1)}
        before, after = [0.0] + [math.inf] * len(run), [math.inf] * len(run) + [0.0]
        for (start, end), (cost, _) in found.items():
            before[end] = min(before[end], before[start] + cost)
        for (start, end), (cost, _) in reversed(found.items()):
            after[start] = min(after[start], cost + after[end])
        most = after[0] + BREAK_DOUBT
        return {word for (start, end), (cost, word) in found.items() if before[start] + cost + after[end] <= most}

    def plain(self, piece: str) -> str:
        piece = piece.lower()
        return self.restore(piece) if disguised(piece) else without_marks(piece)

    def spaced(self, text: str) -> set[str]:
        """Words written with spaces between their letters, one or several in a row."""
        words = set()
        for run in {hit.replace(" ", "").lower() for hit in SPACED.findall(text)}:
            words |= {self.restore(run), self.restore(run[1:])}
            if any(map(str.isalpha, run)):
                # long runs in pieces, which overlap so that each word is whole in one of them
                for start in range(0, max(1, len(run) - 2 * LONGEST), PIECE - 2 * LONGEST):
                    words |= self.words_within(run[start:start + PIECE])
        return words


def word_parts(words: set[str]) -> set[str]:
    """What a lexicon may hold of a document's words.

    How words start, whole words (with a space after them), and starts that two or
    more different words share (with a plus sign).
    """
    once, more = set(), set()
    for word in words:
        if len(word) > 2:
            once.add(word + " ")
            for n in range(4, min(len(word), 7)):
                start = word[:n]
                if start in once:
                    more.add(start + "+")
                else:
                    once.add(start)
    return once | more


#: Parts this many times as telling as needed are kept even where others explain the same documents.
COMPANION = 5


def surprise(toxic, clean, base: float):
    """How unlikely chance makes a toxic share over ``base``, as a negative logarithm."""
    n = toxic + clean
    share = np.clip(toxic / np.maximum(n, 1), 1e-9, 1 - 1e-9)
    return np.where(share > base, n * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base))), 0)


def choose_parts(parts: pd.DataFrame, toxic_docs: list[list[str]], base: float, least: float) -> dict[str, float]:
    """The lexicon: each chosen part with the toxic share among documents that hold it.

    ``parts`` has ``part``, ``toxic`` and ``clean`` document counts.  The most telling
    part is taken first and explains the toxic documents that hold it; a part whose
    remaining documents no longer speak for it was only a companion, and is left out.
    """
    names = parts["part"].tolist()
    at = {name: i for i, name in enumerate(names)}
    clean, left = parts["clean"].to_numpy(float), np.zeros(len(names))
    holders: list[list[int]] = [[] for _ in names]
    held = [[at[p] for p in doc if p in at] for doc in toxic_docs]
    for i, doc in enumerate(held):
        left[doc] += 1
        for part in doc:
            holders[part].append(i)
    explained: set[int] = set()
    chosen = set(np.flatnonzero(surprise(left, clean, base) >= COMPANION * least).tolist())
    while len(names):
        score = surprise(left, clean, base)
        best = int(np.argmax(score))
        if score[best] < least:
            break
        chosen.add(best)
        for i in set(holders[best]) - explained:
            left[held[i]] -= 1
            explained.add(i)
    return {names[i]: float((len(holders[i]) + base) / (len(holders[i]) + clean[i] + 1)) for i in sorted(chosen)}


#: Clean documents that hold a part may be this share of the toxic ones that do.
MOST_CLEAN = 1 / 7
#: Scores of documents without any telling part.
NO_EVIDENCE = 0.01


class Scorer:
    """Restores a document's words and weighs those in the lexicon."""

    def __init__(self, triples: np.ndarray, lexicon: dict[str, float] | None = None) -> None:
        self.restorer, self.lexicon = Restorer(triples), lexicon or {}
        self.plain = Memo(self.restorer.plain)

    def parts(self, text: str | None) -> set[str]:
        text = text or ""
        return word_parts({*map(self.plain.__getitem__, set(text.split())), *self.restorer.spaced(text)})

    def score(self, text: str | None) -> float:
        clean = 1 - NO_EVIDENCE
        for part in self.parts(text) & self.lexicon.keys():
            clean *= 1 - self.lexicon[part]
        return 1 - clean


def learn(labelled: DataFrame, triples: np.ndarray) -> dict[str, float]:
    """The lexicon of documents with ``text`` and ``toxic`` (0 or 1), read twice."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool, seen = Scorer(triples), (Counter(), Counter())
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                seen[toxic].update(tool.parts(text))
                seen[toxic][""] += 1        # the number of documents
        parts = list(seen[0].keys() | seen[1].keys())
        if parts:
            yield pd.DataFrame({"part": parts, "clean": [seen[0][p] for p in parts], "toxic": [seen[1][p] for p in parts]})

    counts = stored(labelled.select("text", "toxic").mapInPandas(count, "part string, clean bigint, toxic bigint")
                    .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxic_parts")
    total = counts.where(F.col("part") == "").first()
    if total is None or not total["toxic"]:
        return {}
    base = (total["toxic"] + 1) / (total["toxic"] + total["clean"] + 2)
    least = 0.6 * math.log(counts.count() + 1)
    # a part needs at least this many toxic documents to be telling, so few parts are gathered
    needed = F.greatest(F.lit(least / -math.log(base)), F.col("clean") / MOST_CLEAN)
    parts = counts.where((F.col("part") != "") & (F.col("toxic") >= needed)).toPandas().sort_values("part")
    parts = parts[surprise(parts["toxic"], parts["clean"], base) >= least].reset_index(drop=True)
    names = set(parts["part"])

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = Scorer(triples)
        for rows in batches:
            yield pd.DataFrame({"parts": [sorted(tool.parts(t) & names) for t in rows["text"]]})

    toxic = labelled.where(F.col("toxic") == 1).select("text").mapInPandas(hold, "parts array<string>")
    return choose_parts(parts, [list(r["parts"]) for r in toxic.collect()], base, least)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` (0 to 1) of every whole text.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean); rows with a null are
    left out, and of differing labels of one document the larger counts.  The
    lexicon is learned from about ``sample`` labelled documents, chosen by a hash of
    their id; letters are counted over all texts.  One row per input row, repeated
    rows included; null and empty texts get the lowest score, as do all texts when
    no label says toxic.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", "text")
    triples = letter_triples(docs)
    labelled = stored(sampled_labels(docs, labels, "toxic", sample), "toxic_sample")
    lexicon = learn(labelled, triples)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = Scorer(triples, lexicon)
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": [tool.score(t) for t in rows["text"]]})

    return map_texts(docs, run, "score double")
