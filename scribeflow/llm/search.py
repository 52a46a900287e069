"""Exact top-k search by inner product, in tiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scribeflow.llm.tables import stored
from scribeflow.operators.blocks import Best, best_of_blocks, leave_out_own, places, vector_blocks

TILE = 4096     # vectors in a block
FAN_IN = 64     # blocks of candidates whose best are merged in one task, at most
LARGEST = (1 << 63) - 1
NONE = -LARGEST - 1     # below any score


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products of whole-valued vectors, in the fastest type that holds them; sums beyond 64 bits stay at the limit."""
    largest = np.abs(queries).max() * np.abs(rows).max() * queries.shape[1]
    if largest < 2.0 ** 24:
        return queries.astype(np.float32) @ rows.astype(np.float32).T
    if largest < 2.0 ** 53:
        return queries @ rows.T
    exact = np.array([[int(x) for x in v] for v in queries], dtype=object) @ np.array(
        [[int(x) for x in v] for v in rows], dtype=object).T
    return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)


def best_of_each(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores of each row, in no order; of equal scores the first ones."""
    if scores.shape[1] <= k:
        return tuple(i.ravel() for i in np.indices(scores.shape))
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))


def match(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Add the rows that are among the best so far; ``ids`` ascend."""
    scores = inner_products(queries, rows)
    leave_out_own(scores, query_ids, ids, NONE)
    k, least = best.scores.shape[1], best.scores[:, -1]
    query, row = best_of_each(scores, k) if (least == NONE).any() else places(scores >= least.astype(scores.dtype)[:, None])
    found = scores[query, row].astype(np.int64)
    better = (found > least[query]) | (found == least[query]) & (found > NONE) & (ids[row] < best.ids[query, -1])
    best.add(query[better], ids[row[better]], found[better])


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & fine, F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become ``floor(scale * x)``; the score is the integer inner product.
    Queries are the rows where ``is_query`` holds, candidates all rows but those with
    the query's own ``vec_id``; equal scores go to the smaller ``vec_id``.  Vectors that
    are null, empty or hold null or non-finite components take no part, nor do rows
    without ``vec_id``, and vectors of different lengths are not compared.  Repeated rows
    count once.  Other columns are not read.

    Vectors are packed into blocks and stored once.  Each task reads its share of the
    candidates and the queries from there and keeps only the best ``k`` of each query,
    so neither its memory nor what is shuffled grows with the number of pairs of blocks.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    asks = F.coalesce(is_query, F.lit(False))
    takes_part = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    n_queries, n_rows = vectors.agg(F.count_if(asks), F.count("*")).first()

    def blocks(side: DataFrame, n: int, least_parts: int) -> DataFrame:
        packed = vector_blocks(side.select("vec_id", whole.alias("vector")).distinct(), "vec_id", "vector", TILE,
                               max(least_parts, -(-n // (TILE * FAN_IN))))
        return stored(packed, "vector_blocks")

    best = best_of_blocks(blocks(vectors.where(asks & takes_part), n_queries, 1),
                          blocks(vectors.where(takes_part), n_rows, 4 * vectors.sparkSession.sparkContext.defaultParallelism),
                          match, lambda n: Best(n, k, NONE), ("query_id", "vec_id", "score"), "bigint")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
