"""Groups of linked items: connected components, and links counted inside groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.tables import stored, whole_groups


def connected(pairs: DataFrame) -> DataFrame:
    """``item`` and ``group`` for every item of the pairs ``a``, ``b`` (long ids).

    ``group`` is the smallest item that can be reached.  Each round joins every item
    with one of its neighbours: the first in a random order, which is new each time.
    At least half of the items that still have links vanish into others, so the
    number of rounds grows with the logarithm of the number of items.  Neighbours are
    reduced to the first one before the shuffle, so a hub costs no more than others.
    """
    links = stored(pairs.where("a != b").select("a", "b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("item")).distinct().withColumn("at", F.col("item"))
    turn = 0
    while links.limit(1).count():
        turn += 1
        both = links.select("a", "b").union(links.select("b", "a"))
        order = F.struct(F.xxhash64("n", F.lit(turn)), F.col("n"))
        first = stored(both.select("a", F.explode(F.array("a", "b")).alias("n"))
                       .groupBy("a").agg(F.min(order).getField("n").alias("to")), "joined")
        to_a, to_b = first.toDF("a", "to_a"), first.toDF("b", "to_b")
        links = stored(links.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        labels = stored(labels.join(first.toDF("at", "to"), "at", "left")
                        .select("item", F.coalesce("to", "at").alias("at")), "labels")
    smallest = labels.groupBy("at").agg(F.min("item").alias("group"))
    return labels.join(smallest, "at").select("item", "group")


def components(linked: np.ndarray) -> np.ndarray:
    """The smallest index each row of a symmetric link matrix can reach."""
    reach = np.arange(len(linked))
    while True:
        lower = np.minimum(reach, np.where(linked, reach[None, :], len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == reach).all():
            return reach
        reach = lower


def links_within(members: DataFrame, linked: Callable[[list[bytes]], np.ndarray], block: int = 256) -> DataFrame:
    """Compare all members of each group; ``item``, ``to`` and ``n_links``.

    ``members`` has ``group`` and ``item`` (long), ``size`` (how many rows the item
    stands for) and ``data`` (binary).  ``linked`` takes the data of some members and
    returns a symmetric matrix of who is linked with whom.  A group is cut into blocks
    and each two blocks are compared in a task of their own, so no task holds more than
    two blocks, and what comes out are sums, not pairs: an item can have several rows,
    whose ``n_links`` (the sizes of linked items) add up, and whose ``to`` are items it is
    connected with.  Groups of one item have no rows.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n"))
    mine = F.pmod(F.xxhash64("item", F.lit(7)), F.col("blocks"))
    tiles = (members.join(sizes.where("n > 1"), "group").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other")).alias("tile"),
                     (F.col("mine") != F.col("other")).alias("two"), (F.col("mine") > F.col("other")).alias("second"),
                     "item", "size", "data"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "tile"):
            if len(rows) < 2:
                continue
            who, size = rows["item"].to_numpy(), rows["size"].to_numpy()
            found = linked(rows["data"].tolist())
            np.fill_diagonal(found, False)
            if rows["two"].iloc[0]:     # each block is compared with itself elsewhere
                second = rows["second"].to_numpy()
                found &= second[:, None] != second[None, :]
            if found.any():
                yield pd.DataFrame({"item": who, "to": who[components(found)], "n_links": found @ size})[found.any(axis=1)]

    return (tiles.repartition("tile").sortWithinPartitions("tile", "item")
            .mapInPandas(run, "item bigint, to bigint, n_links bigint"))
