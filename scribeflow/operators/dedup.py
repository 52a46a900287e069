"""Keep-first deduplication with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def keep_first(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first by ``order_by``, which must be a total order.

    ``row_number() == 1`` is planned as a group limit that also runs before the
    shuffle, so a key holding a large share of the rows is cut to one row per
    map task before anything moves.  Never use dropDuplicates for this: which
    row it keeps is not defined.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rank_within(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column],
                name: str = "rank") -> DataFrame:
    """Add the 1-based row number of each row within its key, by ``order_by``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    return df.withColumn(name, F.row_number().over(w))

