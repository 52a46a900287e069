"""Finding words repeated at a fixed period, such as a phrase said over and over.

The words of a text are appended to a suffix automaton one by one.  Its states form a
tree: the way from a word's state to the root leads over all strings that end with this
word.  Each string on the way is marked with the place where it ended last.  Strings marked
with the same place lie side by side and form a segment, and the word repaints the whole
way as one segment, as access does in a link-cut tree.  If a segment's longest string is at least as
long as the distance from its last end to the new one, both occurrences touch: the text has a
square, two equal parts side by side.  The string's length tells how far back the period holds, and later
words extend it: that is a run.

The automaton is finished before the words are replayed, so its tree does not change and the segments
are kept in stacks along its heavy paths, where a link-cut tree would need splay trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The longest string and the link of each state, and the state of each beginning of ``words``."""
    length, link, after, ends, last = [0], [-1], [{}], [], 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        after.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = new
            at = link[at]
        if at >= 0:
            to = after[at][word]
            if length[to] > length[at] + 1:     # only some of its strings end here too: they get a state of their own
                part = len(length)
                length.append(length[at] + 1)
                after.append(after[to].copy())
                link.append(link[to])
                while at >= 0 and after[at].get(word) == to:
                    after[at][word] = part
                    at = link[at]
                link[to] = to = part
            link[new] = to
        ends.append(new)
        last = new
    return length, link, ends


def heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """For each state the top of its path; a path goes on to the child with the most states below it."""
    size, heavy, top = [1] * len(link), [0] * len(link), list(range(len(link)))
    by_length = np.argsort(length, kind="stable").tolist()
    for state in reversed(by_length[1:]):
        parent = link[state]
        size[parent] += size[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    for state in by_length[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def periodic_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all longest stretches that hold their period twice or more."""
    length, link, ends = suffix_automaton(words)
    top = heavy_paths(length, link)
    painted: dict[int, list[tuple[int, int]]] = {}      # by path: longest string and last end of its segments, the newest last
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends):
        seen = -1
        while state > 0:
            segments, longest = painted.setdefault(top[state], []), length[state]
            passed = []
            while segments and segments[-1][0] <= longest:
                passed.append(segments.pop())
            if segments and (not passed or passed[-1][0] < longest):
                passed.append((longest, segments[-1][1]))
            for shared, before in reversed(passed):
                if before != seen:      # else it goes on a segment whose longest string was met
                    seen = before
                    if end - before <= shared:
                        found[before - shared + 1, end - before] = end
            segments.append((longest, end))
            state = link[top[state]] if top[state] else 0
    return [(start, end - start + 1, period) for (start, period), end in found.items()]


def stretches(words: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Where runs can be: start and end of stretches that no run crosses.

    In a run of ``min_length`` words or more at least half as many successive words come again within half of
    the run, so all of a run's words are part of such a sequence.
    """
    gram = min_length - min_length // 2
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        n = end - start
        if n < min_length:
            continue
        part = words[start:end]
        names = part[:n - gram + 1].copy()
        for i in range(1, gram):
            names = (names ^ (names >> np.uint64(29))) * MIX + part[i:n - gram + 1 + i]
        order = np.argsort(names, kind="stable")
        again = (names[order[1:]] == names[order[:-1]]) & (np.diff(order) <= n // 2)
        if not again.any():
            continue
        edge = np.zeros(n + 1, np.int32)
        first = np.unique(np.concatenate([order[1:][again], order[:-1][again]]))
        edge[first] += 1
        edge[first + gram] -= 1
        inside = np.diff(np.cumsum(edge) > 0, prepend=False)
        found = (np.flatnonzero(inside) + start).reshape(-1, 2).tolist()
        if found == [[start, end]]:
            yield start, end
        else:
            todo += found


def text_runs(text: str | None, min_length: int) -> tuple[list[dict[str, int]], str]:
    """The runs of a text, and its words without the repetitions."""
    words = (text or "").encode().split()       # bytes split at ASCII white space only
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words], np.uint64)
    runs = []
    gone = np.zeros(len(words) + 1, np.int32)
    for first, end in stretches(numbers, min_length):
        for start, length, period in periodic_runs(numbers[first:end].tolist()):
            if length >= min_length:
                runs.append((first + start, length, period))
                gone[first + start + period] += 1
                gone[first + start + length] -= 1
    if runs:
        words = [w for w, out in zip(words, np.cumsum(gone).tolist()) if not out]
    return [{"start": s, "length": n, "period": p} for s, n, p in sorted(runs, key=lambda r: (r[0], r[2]))], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    Words stand between ASCII white space and are numbered from 0.  A run is a stretch of ``min_length`` (2 or more)
    words or more in which each word equals the one ``period`` words before it, ``period`` being the smallest such
    number and at most half of the stretch, and which can't be made longer on either side.  ``runs`` has their
    ``start``, ``length`` and ``period`` by start and period.  ``collapsed`` has all words but those that come after
    the first period of some run, with one space between them.  Null and empty texts have no runs and
    collapse to an empty text.  One row per input row.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("runs", "collapsed")

    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_runs(t, min_length) for t in texts], columns=["runs", "collapsed"])

    names = docs.columns
    return (docs.select(F.struct(*names).alias("columns"), find("text").alias("found"))
            .select(*[F.col("columns").getField(n).alias(n) for n in names], "found.runs", "found.collapsed"))
