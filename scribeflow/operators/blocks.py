"""Vectors packed into blocks, and the best matches of every query among all of them.

A search among all pairs of vectors has to bring each query together with each
candidate.  Copying the vectors for that through a shuffle writes data that grows
with the square of the table.  Here they are packed and stored once.  Each task
reads its own share of one side and a share of the other straight from the stored
blocks, and keeps only the best few candidates of each of its queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE_BYTES = 128 << 20     # of the side that each task holds in memory
QUERIES_AT_ONCE, ROWS_AT_ONCE = 256, 2048       # so that scores stay in the processor's cache


def vector_blocks(vectors: DataFrame, id_col: str, vec_col: str, block_rows: int, parts: int) -> DataFrame:
    """(block, width, ids, vectors): up to ``block_rows`` vectors of one length a row, as raw 64-bit numbers, by ascending id.

    Store them in ``parts`` files before ``best_of_blocks`` reads them, over and over.
    """
    dealt = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vector"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width, same in rows.sort_values("id").groupby(rows["vector"].map(len)):
                cuts = [same.iloc[at:at + block_rows] for at in range(0, len(same), block_rows)]
                yield pd.DataFrame({"width": width, "ids": [c["id"].to_numpy(np.int64).tobytes() for c in cuts],
                                    "vectors": [np.vstack(c["vector"].to_numpy()).tobytes() for c in cuts]})

    packed = dealt.repartition(parts).mapInPandas(pack, "width int, ids binary, vectors binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


class Best:
    """The ``k`` best candidates of each query so far, best first; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int, none: float | int) -> None:
        self.none = none        # below any score
        self.scores = np.full((n_queries, k), none)
        self.ids = np.zeros((n_queries, k), dtype=np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        k, met = self.scores.shape[1], np.unique(query)
        query = np.concatenate([np.repeat(met, k), query])
        ids = np.concatenate([self.ids[met].ravel(), ids])
        scores = np.concatenate([self.scores[met].ravel(), scores])
        order = np.lexsort((~ids, scores, query))[::-1]
        query = query[order]
        starts = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]]))
        first = order[(starts[:, None] + np.arange(k)).ravel()]
        self.ids[met[::-1]] = ids[first].reshape(-1, k)
        self.scores[met[::-1]] = scores[first].reshape(-1, k)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, candidate id and score of all matches."""
        query, place = np.nonzero(self.scores != self.none)
        return query, self.ids[query, place], self.scores[query, place]


def places(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all true cells, like ``np.nonzero`` but much faster where they are few."""
    return np.divmod(np.flatnonzero(mask), max(1, mask.shape[1]))


def leave_out_own(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, none: float | int) -> None:
    """Set each query's score with rows of its own id to ``none``; ``ids`` ascend."""
    start, end = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    for i in np.flatnonzero(end > start):
        scores[i, start[i]:end[i]] = none


def best_of_blocks(queries: DataFrame, candidates: DataFrame, match: Callable, new_best: Callable[[int], Best],
                   columns: tuple[str, str, str], score_type: str) -> DataFrame:
    """The best candidates of each query within each task, under the names ``columns`` (query, candidate, score).

    Both sides are stored tables of ``vector_blocks``.  ``match(best, query_ids, query_vectors, ids, vectors)``
    adds the matches of two blocks to ``best``, a ``Best`` made by ``new_best``.  The side with fewer
    blocks is the one that tasks hold in memory.
    """
    n_queries, n_candidates = (side.agg(F.coalesce(F.sum(F.length("vectors")), F.lit(0))).first()[0]
                               for side in (queries, candidates))
    q = queries.select("block", "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    wide, held, size = (candidates.drop("block"), q, n_queries) if n_queries < n_candidates else (q, candidates.drop("block"), n_candidates)
    tiles = wide.join(held.coalesce(max(1, math.ceil(size / SHARE_BYTES))).hint("shuffle_replicate_nl"), "width")
    query_col, id_col, score_col = columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, list[tuple[np.ndarray, Best]]] = {}
        for tile in (t for rows in batches for t in rows.itertuples(index=False)):
            if tile.block not in kept:
                all_ids = np.frombuffer(tile.query_ids, np.int64)
                cuts = (all_ids[at:at + QUERIES_AT_ONCE] for at in range(0, len(all_ids), QUERIES_AT_ONCE))
                kept[tile.block] = [(part, new_best(len(part))) for part in cuts]
            asked = np.frombuffer(tile.query_vectors).reshape(-1, tile.width)
            ids, vectors = np.frombuffer(tile.ids, np.int64), np.frombuffer(tile.vectors).reshape(-1, tile.width)
            for n, (part, best) in enumerate(kept[tile.block]):
                for at in range(0, len(ids), ROWS_AT_ONCE):
                    match(best, part, asked[n * QUERIES_AT_ONCE:][:len(part)], ids[at:at + ROWS_AT_ONCE],
                          vectors[at:at + ROWS_AT_ONCE])
        for part, best in (x for block in kept.values() for x in block):
            query, found, scores = best.found()
            yield pd.DataFrame({query_col: part[query], id_col: found, score_col: scores})

    return tiles.select("block", "width", "query_ids", "query_vectors", "ids", "vectors").mapInPandas(
        run, f"{query_col} bigint, {id_col} bigint, {score_col} {score_type}")
