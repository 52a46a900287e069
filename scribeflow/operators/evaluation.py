"""Evaluation control for expensive per-row expressions.

Catalyst pushes filters through projections by substituting column
definitions, and may merge projections; for cheap expressions this is a win,
but for a parsed caption file or a split document it means evaluating the same
expensive expression again in the filter (and, inside a higher-order lambda,
once per array element).  ``evaluate_once`` computes such columns in a
generator node, which neither rule can look through, so they are evaluated
exactly once per row and later filters stay above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated once per row.

    Implemented as ``inline_outer`` of a one-element array of a struct: one
    output row per input row, and (being an outer generator) no inferred
    filter that would re-evaluate the struct below it.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline_outer(packed))


def _shuffles(plan) -> bool:
    """Whether a physical plan (a JVM object) holds an exchange.

    An adaptive plan is a leaf wrapping its stages; Spark plans it only for
    queries with exchanges or subqueries, so its presence is enough.
    """
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or "Exchange" in name:
        return True
    children = plan.children()
    return any(_shuffles(children.apply(i)) for i in range(children.size()))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work at least ``min_partitions`` tasks.

    A small Parquet file is often one row group and so one task.  Only then is
    the input spread round-robin over the cluster's default parallelism; an
    input already split into at least that many partitions is left alone, so
    at scale this adds no shuffle.  The output of a shuffle is left alone too:
    adaptive execution already sizes its partitions for the cluster, and
    counting them would run the shuffle an extra time.
    """
    if _shuffles(df._jdf.queryExecution().executedPlan()):
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
