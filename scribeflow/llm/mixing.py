"""Mixing sources by temperature.

Small sources are read more often than their size gives them.  A source's weight is
its share of all tokens to the power of an exponent: 1 leaves the mixture as it is, 0
makes all sources equal.  The exponent is bisected until the mixture meets a target
entropy, or until no source is repeated more often than allowed.

Weights become a reading order.  Each source is read in random order, as often as its
weight says, and the whole reading is cut into blocks in which every source has its
share of tokens.  No document is left out: the source repeated least is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scribeflow.llm.tables import stored

STEPS, WAYS = 4, 32     # the exponent is found to within WAYS ** -STEPS
SLICE = 100             # documents whose tokens are summed before their order is
RUN = 4096              # slices that one task puts in order


def word_count(text: Column) -> Column:
    """Words between white space; at least 1, so that every document has a place."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))).cast("long")


def sum_before(value: str, order: str, *group: str) -> Column:
    """The sum of ``value`` over all earlier rows of the group; 0 for the first."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def find_exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None) -> float:
    """The smallest exponent whose mixture keeps to the limit and is no flatter than the target.

    ``shares`` has one row per source with its ``tokens``.  The larger the exponent, the
    fewer the repeats and the lower the entropy, so the range is cut down step by step, in
    WAYS parts at once to save passes.
    """
    largest = shares.agg(F.max("tokens")).first()[0] or 1
    size, total = F.col("tokens") / F.lit(largest), F.sum("weight")
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * i / WAYS for i in range(WAYS)]
        rows = (shares.select("tokens", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
                .withColumn("weight", F.pow(size, "exponent")).groupBy("exponent").agg(
                    F.max(F.col("weight") / size).alias("repeats"), F.log(F.count("*")).alias("most"),
                    (F.log(total) - F.sum(F.col("weight") * F.log("weight")) / total).alias("entropy")))
        fits = rows.where((F.col("repeats") <= max_repeats)
                          & (F.col("entropy") <= (target_entropy or 1) * F.col("most") + 1e-9))
        first = fits.agg(F.min("exponent")).first()[0]
        if first == 0:
            return 0.0
        step = (high - low) / WAYS
        high = high if first is None else first
        low = high - step
    return high


def mix(docs: DataFrame, source: str = "source", max_repeats: float = 2.0, target_entropy: float | None = None,
        block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """``docs`` with ``n_tokens``, ``weight``, ``reading``, ``block`` and ``place``, a row for each reading.

    ``weight`` is the source's share of the mixture and ``reading`` counts from 0.  Sorted
    by ``block`` and ``place``, the rows are the mixture.  A source read 1.6 times has all
    its documents once and 0.6 of its tokens again, exact to ``SLICE`` documents.
    Tokens are words between white space; null and empty texts count as one.  Null is a
    source like others.  Repeated rows are documents of their own that are read together.
    Columns of ``docs`` with the names above are replaced.
    """
    added = ["n_tokens", "weight", "reading", "block", "place"]
    docs = docs.drop(*added)
    names = docs.columns
    # numbered columns can't clash with those added below, and unused ones are not shuffled
    numbered = [F.col(n).alias(f"column {i}") for i, n in enumerate(names)]
    rows = docs.select(*numbered, F.struct(source).alias("of"), word_count(F.col("text")).alias("n_tokens"),
                       F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash"))
    shares = stored(rows.groupBy("of").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")), "shares")
    exponent = find_exponent(shares, max_repeats, target_entropy)

    largest, = shares.agg(F.max("tokens")).first()
    repeats = F.pow(F.col("tokens") / F.lit(largest or 1), F.lit(exponent - 1))
    budgets = shares.select("of", "tokens", repeats.alias("repeats"), F.ceil(F.col("docs") / SLICE).alias("slices"))
    total = budgets.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 1
    n_blocks = max(1, round(total / block_tokens))

    readings = F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)).alias("reading")
    at = F.pmod(F.xxhash64("hash", "reading"), F.lit(1 << 40)) / (1 << 40) * F.col("slices")
    read = (rows.join(budgets, "of").select("*", readings).withColumn("at", at)
            .withColumn("slice", F.floor("at")))
    # tokens before each slice: those of earlier runs of slices, and of earlier slices in its run
    slices = stored(read.groupBy("of", "reading", "slice").agg(F.sum("n_tokens").alias("in_slice"))
                    .withColumn("run", F.floor(F.col("slice") / RUN)), "slices")
    runs = slices.groupBy("of", "reading", "run").agg(F.sum("in_slice").alias("in_run"))
    runs = runs.select("of", "reading", "run", sum_before("in_run", "run", "of", "reading").alias("before_run"))
    slices = (slices.withColumn("before_slice", sum_before("in_slice", "slice", "of", "reading", "run"))
              .join(runs, ["of", "reading", "run"])
              .select("of", "reading", "slice", "in_slice", (F.col("before_run") + F.col("before_slice")).alias("before")))
    tokens_before = F.col("before") + (F.col("at") - F.col("slice")) * F.col("in_slice")
    progress = (F.col("reading") + tokens_before / F.col("tokens")) / F.col("repeats")
    return (read.join(slices, ["of", "reading", "slice"]).withColumn("place", progress * n_blocks)
            .where(F.col("place") < n_blocks)
            .select(*[F.col(f"column {i}").alias(n) for i, n in enumerate(names)], "n_tokens",
                    (F.col("tokens") * F.col("repeats") / F.lit(total)).alias("weight"), "reading",
                    F.floor("place").alias("block"), "place"))
