"""Joining documents whose word n-grams overlap, by chosen paths.

Every document is the set of its word n-grams.  Similar sets share most members, so
when sets are split by a member sampled from each, similar ones tend to go the same
way.  A split that leaves a large bucket is followed by another one inside it; small
buckets are compared by brute force.  One run of splits can part a similar pair, so
runs are repeated until the wanted recall is reached.

Sampling uses minimal hash values: the n-gram with the smallest hash under a random
function is a random member, and the same one for two sets as often as they are
similar.  Sets with equal members are one class and are compared once.  What buckets
bring together forms candidate groups; inside them links are decided and counted on
the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.caches import Memo
from scribeflow.llm.groups import connected, links_within
from scribeflow.llm.tables import stored

DEPTH = 4           # most splits on a path
SMALL = 64          # a bucket up to this size is not split again
MIX = np.uint64(0x9E3779B97F4A7C15)
COLUMNS = 4096      # n-grams counted at once when sets are compared


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the least similarity has shared a bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH))


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def ngrams(text: str | None, n: int, hashes: Memo) -> np.ndarray:
    """Hashes of a text's different word n-grams, sorted; a shorter text is one n-gram."""
    words = (text or "").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(h):
        n = min(n, len(h))
        out = h[:len(h) - n + 1].copy()
        for i in range(1, n):
            out = (out ^ (out >> np.uint64(31))) * MIX + h[i:len(h) - n + 1 + i]
        h = np.unique((out ^ (out >> np.uint64(29))) * MIX)
    return h


def samples(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each random function the smallest hash of the set, cut to 32 bits."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        least = np.minimum(least, (grams[at:at + 1024, None] * factors).min(axis=0))
    return (least >> np.uint64(24)).astype(np.uint32).view(np.int32)


def set_id(grams: np.ndarray) -> int:
    """A number that only equal sets share."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def overlap(data: list[bytes]) -> np.ndarray:
    """The Jaccard similarity of each two sets."""
    sizes = np.array([len(d) // 8 for d in data])
    _, gram, count = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1       # n-grams of one set alone are in no overlap
    owner, keep = np.repeat(np.arange(len(data)), sizes), count[gram] > 1
    owner, gram = owner[keep], shared[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(data), len(data)), dtype=np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        a, b = np.searchsorted(gram, [first, first + COLUMNS])
        held = np.zeros((len(data), COLUMNS), dtype=np.float32)
        held[owner[a:b], gram[a:b] - first] = 1
        both += held @ held.T
    return both / (sizes[:, None] + sizes[None, :] - both)


def same_samples(data: list[bytes]) -> np.ndarray:
    """The share of equal samples of each two sketches, which estimates their similarity."""
    x = np.frombuffer(b"".join(data), np.uint32).reshape(len(data), -1)
    return sum((c[:, None] == c[None, :]).astype(np.float32) for c in x.T) / x.shape[1]


def buckets(classes: DataFrame, n_runs: int) -> DataFrame:
    """``group`` and ``item``: the last bucket of every item in each run, if it has company there."""
    sample = F.slice("samples", F.col("run") * DEPTH + 1, DEPTH)
    rows = (classes.select("item", "samples", F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1))).alias("run"))
            .select("item", sample.alias("path"), F.xxhash64("run", sample[0]).alias("group")))
    last = []
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
        rows = stored(rows.join(sizes, "group"), "buckets")
        done = F.lit(True) if depth == DEPTH else F.col("n") <= SMALL
        last.append(rows.where(done).select("group", "item"))
        if depth < DEPTH:
            rows = rows.where(~done).select("item", "path", F.xxhash64("group", F.col("path")[depth]).alias("group"))
    out = last[0]
    for more in last[1:]:
        out = out.union(more)
    return out


def rows_in_classes(docs: DataFrame, n: int, min_similarity: float, recall: float) -> DataFrame:
    """Each row's ``doc_id`` and ``text_hash``, the same of the first row of its class, and its ``n_links``.

    An id can come with several texts, so rows are told apart by both.
    """
    # as a string, since pandas turns numbers beside nulls into floats
    docs = docs.select(F.col("doc_id").cast("long").cast("string").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    n_runs = runs_needed(min_similarity, recall)
    factors = np.random.default_rng(5).integers(1, 1 << 63, n_runs * DEPTH, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for rows in batches:
            sets = [ngrams(t, n, hashes) for t in rows["text"]]
            yield pd.DataFrame({"id": rows["id"], "text_hash": rows["text_hash"],
                                "item": pd.array([set_id(s) if len(s) else None for s in sets], "Int64"),
                                "samples": [samples(s, factors) if len(s) else None for s in sets]})

    sketches = stored(docs.mapInPandas(sketch, "id string, text_hash bigint, item bigint, samples array<int>")
                      .select(F.struct(F.col("id").cast("long").alias("doc_id"), "text_hash").alias("row"), "item", "samples"), "sketches")
    classes = stored(sketches.where("item is not null and row.doc_id is not null").groupBy("item").agg(
        F.min("row").alias("first"), F.count("*").alias("size"), F.any_value("samples").alias("samples")), "classes")

    # samples scatter around the true similarity, so candidates may seem this much less alike
    least = min_similarity - 4 * math.sqrt(min_similarity * (1 - min_similarity) / (n_runs * DEPTH))

    def alike(data: list) -> np.ndarray:
        return same_samples(data) >= least

    met = (buckets(classes, n_runs).join(classes.select("item", F.col("samples").alias("data")), "item")
           .withColumn("size", F.lit(1)))
    candidates = stored(connected(links_within(met, alike).selectExpr("item a", "to b")), "candidates")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for rows in batches:
            yield rows[["group", "item", "size"]].assign(data=[ngrams(t, n, hashes).tobytes() for t in rows["text"]])

    def linked(data: list[bytes]) -> np.ndarray:
        return overlap(data) >= min_similarity

    # one text stands for each class; its row can be there several times
    chosen = candidates.join(classes, "item").select("group", "item", "size", F.col("first.doc_id").cast("string").alias("id"), "first.text_hash")
    members = (docs.join(chosen, ["id", "text_hash"]).groupBy("group", "item", "size").agg(F.any_value("text").alias("text"))
               .mapInPandas(sets, "group bigint, item bigint, size bigint, data binary"))
    found = stored(links_within(members, linked), "found")
    links = found.groupBy("item").agg(F.sum("n_links").alias("to_others"))
    named = (classes.join(connected(found.selectExpr("item a", "to b")), "item", "left").join(links, "item", "left")
             .withColumn("group", F.coalesce("group", "item")))
    smallest = named.groupBy("group").agg(F.min("first").alias("class"))
    of_item = named.join(smallest, "group").select(
        "item", "class", (F.col("size") - 1 + F.coalesce("to_others", F.lit(0))).alias("n"))
    has_id = F.col("row.doc_id").isNotNull()
    return sketches.select("row", "item").join(of_item, "item", "left").select(
        "row", F.coalesce(F.when(has_id, F.col("class")), "row").alias("class"),
        F.when(has_id, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_links"))


def similar_documents(docs: DataFrame, n: int = 5, min_similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``kept`` for every document.

    Two documents are linked if the sets of their ``n``-word sequences (lower case,
    words between white space) have a Jaccard similarity of at least ``min_similarity``.
    ``n_links`` counts the other documents linked directly, copies included; ``class_id``
    is the smallest ``doc_id`` that links lead to, and ``kept`` marks the document that
    bears it.  A text under ``n`` words is one sequence; texts without words and
    documents without ``doc_id`` are linked with nothing.  One row per input row;
    repeated rows are linked with each other.  Other columns are not read.
    """
    same = F.coalesce(F.col("row.doc_id") == F.col("class.doc_id"), F.lit(True))
    return rows_in_classes(docs, n, min_similarity, recall).select(
        "row.doc_id", F.col("class.doc_id").alias("class_id"), "n_links", same.alias("kept"))


def keep_first_of_class(docs: DataFrame, n: int = 5, min_similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one document of each class of similar ones: that with the smallest ``doc_id``.

    Of repeated rows one stays.  Rows that share a ``doc_id`` but not their text count as
    documents of their own.  Documents without ``doc_id`` all stay.
    """
    names = docs.columns
    gone = rows_in_classes(docs, n, min_similarity, recall).where("row != class").select("row").distinct()
    rows = docs.select(F.struct(*names).alias("columns"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("row"))
    kept = rows.join(gone, "row", "left_anti")
    return (kept.where("row.doc_id is not null").dropDuplicates(["row"]).unionByName(kept.where("row.doc_id is null"))
            .select(*[F.col("columns").getField(name).alias(name) for name in names]))
