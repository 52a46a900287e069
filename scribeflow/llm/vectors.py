"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a row of sign bits from random projections.  Vectors at a
small angle agree in most bits, so they often share the leading ones; all that do are
compared with each other, however many they are.  Few are compared with the ``window``
next ones in the order of the bits, many in tiles of their own.  New projections in
every pass give each pair another chance, and there are as many passes as the wanted
recall needs.  Verified pairs of all passes are united into components.  All links run
inside components, so they are then counted there exactly, however large a component is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.groups import connected, links_within
from scribeflow.llm.search import usable
from scribeflow.llm.tables import stored

BITS = 62


def leading_bits(n: int, window: int) -> int:
    """So many bits that vectors sharing them are mostly fewer than ``window`` among ``n`` evenly spread ones."""
    return max(1, math.ceil(math.log2(max(2, n) / window) + 1))


def passes_needed(leading: int, min_cosine: float, recall: float) -> int:
    """Passes after which a pair at the least similarity has shared its ``leading`` bits with probability ``recall``.

    Each bit agrees with probability 1 - angle / pi, wherever other vectors lie.
    """
    agree = (1 - math.acos(min_cosine) / math.pi) ** leading
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def unit_rows(vectors: list) -> np.ndarray:
    x = np.array(vectors, dtype=float)
    x /= np.abs(x).max(axis=1, keepdims=True)      # so that no square overflows or vanishes
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def links_at(min_cosine: float) -> Callable[[list], np.ndarray]:
    """Which of some vectors have a cosine of at least ``min_cosine`` with each other."""
    def linked(data: list) -> np.ndarray:
        x = unit_rows(data)
        return x @ x.T >= min_cosine

    return linked


def close_pairs(vectors: DataFrame, window: int, min_cosine: float, recall: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all items at ``min_cosine`` or more that share their leading bits in some pass.

    ``vectors`` has ``item``, ``label``, ``width`` and ``embedding``.  Items that share a
    pass, label, width and leading bits are a run.  Short runs of all passes are sorted at
    once, over partitions cut by range between runs; long runs are compared in tiles.
    """
    leading = leading_bits(vectors.count(), window)
    n_passes = passes_needed(leading, min_cosine, recall)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width, same in rows.groupby("width"):
                x = unit_rows(same["embedding"].tolist())
                for turn in range(n_passes):
                    planes = np.random.default_rng([turn, width]).normal(size=(width, BITS))
                    bits = (x @ planes > 0) @ (1 << np.arange(BITS)[::-1])
                    yield same[["item", "label", "width"]].assign(turn=turn, lead=bits >> (BITS - leading), bits=bits)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for rows in batches:
            for _, same in rows.groupby(["turn", "label", "width"], sort=False):
                kind = tuple(same.iloc[0][["turn", "label", "width"]])
                joined = before is not None and before[0] == kind
                x, item = unit_rows(same["embedding"].tolist()), same["item"].to_numpy()
                if joined:
                    x, item = np.concatenate([before[1], x]), np.concatenate([before[2], item])
                for step in range(1, min(window, len(x) - 1) + 1):
                    near = (x[:-step] * x[step:]).sum(axis=1) >= min_cosine
                    if near.any():
                        yield pd.DataFrame({"a": item[:-step][near], "b": item[step:][near]})
                before = (kind, x[-window:], item[-window:])

    run = ["turn", "label", "width", "lead"]
    label = vectors.schema["label"].dataType.simpleString()
    placed = stored(vectors.mapInPandas(
        project, f"item bigint, label {label}, width int, turn int, lead bigint, bits bigint"), "vector_signs")
    long_runs = stored(placed.groupBy(*run).agg(F.count("*").alias("n")).where(F.col("n") > window)
                       .select(*run, F.xxhash64(*run).alias("group")), "long_runs")
    data = vectors.select("item", "embedding")
    short = (placed.join(long_runs, run, "left_anti").join(data, "item")
             .repartitionByRange(*run).sortWithinPartitions("turn", "label", "width", "bits", "item")
             .mapInPandas(compare, "a bigint, b bigint"))
    members = (placed.join(long_runs, run).join(data, "item")
               .select("group", "item", F.lit(1).alias("size"), F.col("embedding").alias("data")))
    return short.union(links_within(members, links_at(min_cosine)).select("item", "to"))


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.98, window: int = 16, recall: float = 0.999) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors of the same ``label`` are linked if their cosine is at least
    ``min_cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks the
    vectors that bear it.  Nothing is linked with a vector that is null, empty or zero,
    holds a null or non-finite component, or has no label or no ``vec_id``, and
    vectors of different lengths are not compared.  One row per input row; repeated
    rows are linked with each other.  Other columns are not read.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    fine = (usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
            & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # equal vectors are compared once, for all of them
    classes = stored(vectors.where(fine).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first"), F.count("*").alias("size"))
                     .withColumn("item", F.xxhash64("label", "embedding")), "vector_classes")
    distinct = classes.select("item", "label", F.size("embedding").alias("width"), "embedding")
    groups = stored(connected(close_pairs(distinct, window, min_cosine, recall)), "vector_groups")
    members = classes.join(groups, "item").select("group", "item", "size", F.col("embedding").alias("data"))
    links = links_within(members, links_at(min_cosine)).groupBy("item").agg(F.sum("n_links").alias("to_others"))
    named = classes.join(groups, "item", "left").withColumn("group", F.coalesce("group", "item"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component"))
    n_links = (F.col("size") - 1 + F.coalesce("to_others", F.lit(0))).alias("n")
    of_class = (named.join(links, "item", "left").join(smallest, "group")
                .select("label", "embedding", "component", n_links))
    component = F.coalesce("component", "vec_id")
    return vectors.join(of_class, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
