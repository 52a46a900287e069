"""Best-matching texts for a batch of search queries (BM25)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scribeflow.session import stored

SATURATION, LENGTH_WEIGHT = 1.2, 0.75      # the usual k1 and b
TIE_DECIMALS = 9
SLACK = 1e-8           # more than rounding can move a score
QUERIES_AT_ONCE = 1 << 13       # in a block of queries
BLOCKS_HELD = 64                # of queries, in the memory of one task
TEXTS_PER_TASK = 1 << 17        # at most, about


def terms(text: Column) -> Column:
    """Maximal runs of letters and digits of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def term_counts(texts: DataFrame, key: Sequence[str], wanted: DataFrame) -> DataFrame:
    """Occurrences ``f`` of each ``wanted`` term in each text; ``texts`` holds ``terms`` per ``key``.

    Other terms are dropped before anything is shuffled by text.
    """
    words = texts.select(*key, F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))
    return words.join(wanted, "term", "left_semi").groupBy(*key, "n_terms", "term").agg(F.count("*").alias("f"))


def _text_blocks(texts: DataFrame) -> DataFrame:
    """Texts (``keys``, ``terms``, ``shares``) packed by the thousand: their keys in order, and all their terms' shares by term, largest first."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            keys = np.vstack(rows["keys"].to_numpy())
            order = np.lexsort(keys.T[::-1])
            rows = rows.iloc[order]
            text = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
            term, share = np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["shares"].to_numpy())
            by_term = np.lexsort((-share, term))
            yield pd.DataFrame({"keys": [keys[order].tobytes()], "text": [text[by_term].tobytes()],
                                "term": [term[by_term].tobytes()], "share": [share[by_term].tobytes()]})

    return texts.mapInPandas(pack, "keys binary, text binary, term binary, share binary")


class _Best:
    """The ``k`` best texts so far of each query in a block."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k = k
        self.least = np.full(n_queries, -np.inf)     # a text must reach this
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty((0, 0)))] * n_queries

    def add(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, keys: np.ndarray, text: np.ndarray,
            term: np.ndarray, share: np.ndarray) -> None:
        """Score the texts of a block for all queries; a query's terms follow those of the query before."""
        ends = np.cumsum(sizes)
        starts = ends - sizes
        low, high = np.searchsorted(term, terms), np.searchsorted(term, terms, "right")
        # no text scores more than all terms' largest shares give; k texts score at least what one term's k-th gives alone
        most = np.add.reduceat(np.where(high > low, weights * share[np.minimum(low, len(share) - 1)], 0.0), starts)
        kth = np.where(high - low >= self.k, weights * share[np.minimum(low + self.k - 1, len(share) - 1)], 0.0)
        least = np.maximum(self.least, np.maximum.reduceat(kth, starts)) - SLACK
        for i in np.flatnonzero((most > 0) & (most >= least)):
            spans = [(low[t], high[t], weights[t]) for t in range(starts[i], ends[i])]
            scores = np.bincount(np.concatenate([text[a:b] for a, b, _ in spans]),
                                 np.concatenate([share[a:b] * w for a, b, w in spans]))
            hits = np.flatnonzero((scores >= least[i]) & (scores > 0))
            if len(hits):
                self._keep(i, scores[hits], keys[hits])

    def _keep(self, i: int, scores: np.ndarray, keys: np.ndarray) -> None:
        if len(self.found[i][0]):
            scores, keys = np.concatenate([self.found[i][0], scores]), np.concatenate([self.found[i][1], keys])
        rounded = scores.round(TIE_DECIMALS)
        first = np.lexsort((*keys.T[::-1], -rounded))[:self.k]
        self.found[i] = scores[first], keys[first]
        if len(first) == self.k:
            self.least[i] = rounded[first[-1]]


def best_matches(queries: DataFrame, counts: DataFrame, key: Sequence[str], n_texts: int, mean_terms: float,
                 k: int) -> DataFrame:
    """The ``k`` best texts of each row of ``queries`` (query, terms), with rank and score.

    ``counts`` comes from ``term_counts``; ``key``, of whole numbers, is also the order of equal scores.

    Common terms bring most queries together with most texts, so these pairs are never written.
    Each task scores its share of the texts for all queries and keeps the ``k`` best of each;
    only those short lists are shuffled.
    """
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_terms") / F.lit(mean_terms)
    share = (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    weight = F.log(1 + (n_texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    of_term = stored(counts.groupBy("term").agg(F.count("*").alias("n")).select(
        "term", F.monotonically_increasing_id().alias("term_id"), weight.alias("weight")), "search_terms")

    parts = max(2 * counts.sparkSession.sparkContext.defaultParallelism, -(-n_texts // TEXTS_PER_TASK))
    keys = F.array(*(F.col(c).cast("long") for c in key))
    texts = (counts.dropna(subset=list(key)).select(keys.alias("keys"), "term", share.alias("share"))
             .join(of_term, "term").select("keys", "term_id", "share").repartition(parts, "keys")
             .groupBy("keys").agg(F.collect_list("term_id").alias("terms"), F.collect_list("share").alias("shares")))

    asked = stored(queries.select("query", F.explode("terms").alias("term")).join(of_term, "term").groupBy("query")
                   .agg(F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("terms"))
                   .withColumn("number", F.monotonically_increasing_id()), "search_queries")
    n_blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    query_blocks = stored(asked.groupBy(F.pmod(F.xxhash64("number"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list("number").alias("numbers"), F.collect_list(F.size("terms")).alias("sizes"),
        F.flatten(F.collect_list("terms.term_id")).alias("terms"), F.flatten(F.collect_list("terms.weight")).alias("weights")), "query_blocks")
    held = query_blocks.coalesce(-(-n_blocks // BLOCKS_HELD))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple[np.ndarray, _Best]] = {}
        for tile in (t for rows in batches for t in rows.itertuples(index=False)):
            _, best = kept.setdefault(tile.block, (tile.numbers, _Best(len(tile.numbers), k)))
            best.add(tile.sizes, tile.terms, tile.weights, np.frombuffer(tile.keys, np.int64).reshape(-1, len(key)),
                     np.frombuffer(tile.text, np.int64), np.frombuffer(tile.term, np.int64), np.frombuffer(tile.share))
        for numbers, best in kept.values():
            some = [i for i, (scores, _) in enumerate(best.found) if len(scores)]
            if some:
                found = np.concatenate([best.found[i][1] for i in some])
                yield pd.DataFrame({"number": np.repeat(numbers[some], [len(best.found[i][0]) for i in some]),
                                    **{c: found[:, n] for n, c in enumerate(key)},
                                    "score": np.concatenate([best.found[i][0] for i in some])})

    matches = _text_blocks(texts).join(held.hint("shuffle_replicate_nl")).mapInPandas(
        run, ", ".join(["number bigint", *(f"`{c}` bigint" for c in key), "score double"]))
    order = Window.partitionBy("number").orderBy(F.round("score", TIE_DECIMALS).desc(), *key)
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("number", "query"), "number").select("query", *key, "score", "rank")
