"""Removing long strings that occur more than once, by refined buckets of text positions.

A suffix array would sort all positions of the corpus; to find strings of ``length`` bytes
that come again, it is enough to know which positions share a bucket of that depth.
Buckets begin with the first eight bytes of a position and are refined by the buckets
that positions have at later offsets: two positions share a bucket of twice the depth if
they share their own and the one a depth further on.  Each refinement works on the
identifiers of the one before.  Identifiers are hashes, so every task gives equal strings
the same one, and buckets are compared by counting identifiers, not by sorting suffixes.

Counting every position would be costly.  So of each string of ``length`` bytes one
position is chosen by its content, the spot with the smallest identifier of a lower
depth.  Neighbouring strings mostly choose the same spot, and a spot whose bucket holds
nothing else rules all of them out.  Strings around the other spots are counted together,
as one stretch; only where a stretch is alone are its strings counted one by one, and of
those only strings whose part right before or after the spot is found there again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.tables import scratch, stored

PIECE = 1 << 20         # bytes worked on at once
LOW = np.uint64(0xFFFFFFFF)
MIX = np.uint64(0x9E3779B97F4A7C15)
SPAN = 32               # a span of starts is one long: the first shifted by this, and the last


def refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of positions by their bucket and the bucket at a later offset."""
    x = (bucket ^ (bucket >> np.uint64(31))) * MIX + later
    return (x ^ (x >> np.uint64(32))) * MIX


def buckets(raw: np.ndarray, depth: int) -> np.ndarray:
    """An identifier of the ``depth`` bytes (8 or more) from each position on."""
    known, found = 8, np.ndarray(max(0, len(raw) - 7), "<u8", buffer=raw, strides=(1,))
    while known < depth:
        step = min(known, depth - known)
        found = refine(found[:-step], found[step:])
        known += step
    return found


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values


def pieces(texts: Iterator[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in handy portions: bytes, all starts of strings in them, and the text and offset of each start."""
    parts: list[tuple[int, int, bytes]] = []

    def portion():
        sizes = np.array([len(p) for _, _, p in parts])
        begin = np.cumsum(sizes) - sizes
        part = np.repeat(np.arange(len(parts)), sizes - length + 1)
        inside = np.arange(len(part)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        text, offset = np.array([p[:2] for p in parts]).T
        return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), begin[part] + inside, text[part], offset[part] + inside

    held = 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, PIECE):
            parts.append((i, start, text[start:start + PIECE + length - 1]))
            held += len(parts[-1][2])
            if held >= PIECE:
                yield portion()
                parts, held = [], 0
    if parts:
        yield portion()


def spot_depth(length: int) -> int:
    """Bytes of the bucket that a spot is chosen by: a power of two, at most half of ``length``."""
    return 1 << (length // 2).bit_length() - 1


def spots(texts: Iterator[bytes], length: int) -> Iterator[pd.DataFrame]:
    """For each chosen spot its bucket, and the stretch of strings that chose it.

    ``text`` counts the texts, ``first`` and ``last`` are the strings' starts, ``stretch`` identifies
    all bytes from the first string's start to the last one's end.  ``before`` and ``behind`` tell
    the buckets of the neighbouring positions, a depth away on either side.
    """
    depth = spot_depth(length)
    for raw, start, text, offset in pieces(texts, length):
        short, whole = buckets(raw, depth), buckets(raw, length)
        order = (short & ~LOW) | np.arange(len(short), dtype=np.uint64)     # the first one where identifiers are equal
        spot = smallest(order, length - depth + 1)[start] & LOW
        first = np.flatnonzero(np.diff(spot, prepend=LOW) != 0)
        last = np.append(first[1:], len(spot)) - 1
        stretch = refine(refine(whole[start[first]], whole[start[last]]), (last - first).astype(np.uint64))
        at = spot[first].astype(np.int64)
        before, behind = (short[np.clip(at + side, 0, len(short) - 1)].astype(np.uint32).view(np.int32) for side in (-depth, depth))
        yield pd.DataFrame({"text": text[first], "bucket": short[at].view(np.int64), "stretch": stretch.view(np.int64),
                            "first": offset[first], "last": offset[last], "spot": offset[first] + at - start[first],
                            "before": before, "behind": behind})


def raw_texts(texts: pd.Series) -> Iterator[bytes]:
    return (t.encode() for t in texts)


def without(text: str, spans: np.ndarray | None, length: int) -> tuple[bytes, int, int]:
    """What is left of a text without the strings that start in ``spans``, bytes removed, and gaps."""
    raw = text.encode()
    if spans is None:
        return raw, 0, 0
    edge = np.zeros(len(raw) + 1, np.int32)
    np.add.at(edge, spans >> SPAN, 1)
    np.add.at(edge, (spans & int(LOW)) + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return (np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()),
            int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))


def repeated_spans(texts: DataFrame, length: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``row``, ``check`` and ``spans``: where strings start that occur more than once in ``texts``.

    ``texts`` has ``row``, ``check`` and ``text``.  ``keep`` stores intermediate tables, which the result reads.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for found in spots(raw_texts(rows["text"]), length):
                at = found.pop("text").to_numpy()
                yield found.assign(row=rows["row"].to_numpy()[at], check=rows["check"].to_numpy()[at])

    def find_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for found in spots(raw_texts(rows["text"]), length):
                yield found[["bucket"]]

    def more_than_one(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)

    shared = keep(more_than_one(texts.select("text").mapInPandas(find_buckets, "bucket bigint"), "bucket"), "shared_buckets")
    found = texts.mapInPandas(find, "bucket bigint, stretch bigint, first int, last int, spot int, "
                              "before int, behind int, row bigint, check int")
    span = (F.shiftleft(F.col("first").cast("long"), SPAN) + F.col("last")).alias("span")
    near = keep(found.join(shared, "bucket").select("bucket", "stretch", F.struct("row", "check", span).alias("at"), "spot", "before", "behind"),
                "stretches")
    again = keep(near.groupBy("bucket", "stretch").agg(F.count("*").alias("n"), F.min("at").alias("one")).where("n > 1"),
                 "repeated_stretches")
    judged = keep(near.join(again, ["bucket", "stretch"], "left").select("bucket", "at.*", F.col("n").isNotNull().alias("again"), "spot", "before", "behind"),
                  "judged_stretches")
    lone = judged.where("not again")
    for side in ("before", "behind"):
        lone = lone.join(keep(more_than_one(near, "bucket", side).withColumn(f"same_{side}", F.lit(True)), f"same_{side}"),
                         ["bucket", side], "left")
    # a string that holds a neighbouring part which no other spot of the bucket has beside it occurs once
    depth, first, last = spot_depth(length), F.shiftright("span", SPAN), F.col("span").bitwiseAND(int(LOW))
    first = F.when(F.col("same_before"), first).otherwise(F.greatest(first, F.col("spot") - depth + 1))
    last = F.when(F.col("same_behind"), last).otherwise(F.least(last, F.col("spot") - length + 2 * depth - 1))
    alone = keep(lone.select("bucket", "row", "check", first.alias("first"), last.alias("last")).where("first <= last")
                 .select("bucket", "row", "check", span), "lone_stretches")
    # strings of a lone stretch can also occur in repeated ones of the same bucket: one of each is enough to tell
    others = again.join(alone.select("bucket").distinct(), "bucket", "left_semi").select("one.*")
    # stretches are numbered, so that the many strings carry a small number each
    open_spans = keep(alone.select("row", "check", "span").union(others).withColumn("place", F.monotonically_increasing_id()), "open_spans")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found: list[tuple[np.ndarray, int]] = []
            for text, spans, places in rows.itertuples(index=False):
                raw = np.frombuffer(text.encode(), np.uint8)
                for first, last, place in zip((spans >> SPAN).tolist(), (spans & int(LOW)).tolist(), places.tolist()):
                    found.append((buckets(raw[first:last + length], length), place))
                if len(found) > 10_000:
                    yield named(found)
                    found = []
            yield named(found)

    def named(found: list[tuple[np.ndarray, int]]) -> pd.DataFrame:
        sizes = np.array([len(names) for names, _ in found], int)
        names = np.concatenate([names for names, _ in found] or [np.zeros(0, np.uint64)])
        inside = np.arange(len(names)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return pd.DataFrame({"string": names.view(np.int64), "place": np.repeat([place for _, place in found], sizes), "inside": inside})

    of_text = open_spans.groupBy("row", "check").agg(F.collect_list(F.struct("span", "place")).alias("at"))
    single = keep(texts.join(of_text, ["row", "check"]).select("text", "at.span", "at.place").mapInPandas(
        strings, "string bigint, place bigint, inside int"), "strings")
    repeated = (single.join(keep(more_than_one(single, "string"), "repeated_strings"), "string")
                .groupBy("place").agg(F.collect_list("inside").alias("inside")))
    one_start = F.transform("inside", lambda i: (F.shiftright("span", SPAN) + i) * ((1 << SPAN) + 1))
    return (judged.where("again").select("row", "check", F.array("span").alias("spans"))
            .union(open_spans.join(repeated, "place").select("row", "check", one_start.alias("spans")))
            .groupBy("row", "check").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes.  Every byte goes that is part of a string of ``length`` bytes (16 or
    more) which also starts anywhere else, in the same text or another; such strings may
    overlap.  All are judged on the texts as they come.  ``kept`` (binary) holds the other bytes,
    ``n_spans`` counts the removed stretches.  One row per input row; repeated rows are
    copies of each other and lose all strings.  Null counts as empty, and texts under
    ``length`` bytes stay as they are.  Columns of ``docs`` with the names above are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    # rows that are equal in these two numbers are copies, which lose the same strings
    own = [F.xxhash64("doc_id", "text").alias("row"), F.hash("text", "doc_id").alias("check")]
    texts = docs.select(*own, "text").where(F.octet_length("text") >= length)
    with scratch(docs.sparkSession, "repeats") as keep:
        spans = stored(repeated_spans(texts, length, keep), "repeated_spans")

    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t, s, length) for t, s in zip(text, spans)], columns=["kept", "n_removed", "n_spans"])

    names = docs.columns
    rows = docs.select(*own, F.struct(*names).alias("columns"))
    text = F.coalesce("columns.text", F.lit(""))
    return (rows.join(spans, ["row", "check"], "left").select("columns", cut(text, "spans").alias("cut"), F.octet_length(text).alias("size"))
            .select(*[F.col("columns").getField(n).alias(n) for n in names], "cut.kept", F.col("size").cast("long").alias("n_bytes"),
                    "cut.n_removed", "cut.n_spans"))
