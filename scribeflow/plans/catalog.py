"""Link records -> catalog of new videos with canonical URLs and speakers.

The step order fixes the result: blocked sections go before any rewrite, the
per-id choice happens before the ingested-id check and the lookup join, so a
row that wins the id choice and is dropped later is not replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.operators import catalog as ops
from scribeflow.operators.contracts import CATALOG_CONTRACT
from scribeflow.operators.dedup import keep_first
from scribeflow.sources.rules import RewriteRules, load_aliases, load_rewrite_rules

CATALOG_COLUMNS = CATALOG_CONTRACT.names()


@dataclass(frozen=True)
class CatalogRules:
    """The rule tables a catalog run needs, loaded once."""

    blocked: DataFrame
    rewrites: RewriteRules
    lookup: DataFrame
    aliases: tuple[tuple[str, str], ...]

    @staticmethod
    def load(blocked: DataFrame, rewrite_rules: DataFrame, lookup: DataFrame,
             aliases: DataFrame, normalize_keys: bool = False) -> "CatalogRules":
        rewrites = load_rewrite_rules(rewrite_rules)
        lk = lookup.select("section", "speaker")
        if normalize_keys:
            lk = ops.normalize_lookup_keys(lk, rewrites)
        return CatalogRules(blocked, rewrites, lk, load_aliases(aliases))


def keyed_links(links: DataFrame, rules: CatalogRules, order_by: Sequence[str]) -> DataFrame:
    """Blocked rows dropped, section and title rewritten, video_id extracted."""
    cols = list(dict.fromkeys([*order_by, "section", "title", "video_url"]))
    kept = ops.drop_blocked(links.select(*cols), rules.blocked)
    return ops.add_video_id(ops.apply_rewrites(kept, rules.rewrites))


def build_catalog(links: DataFrame, rules: CatalogRules, known: DataFrame,
                  order_by: Sequence[str] = ("listing_id", "pos")) -> DataFrame:
    """The catalog: one row per new video (video_id, section, speaker, title, video_url).

    Plan shape: broadcast anti join (blocked), fused rewrite projection, one
    shuffle by video_id for the keep-first choice (with a map-side group limit),
    anti join with the ingested ids, broadcast lookup join, one CASE for the
    speaker inference.  No Python runs.
    """
    keyed = keyed_links(links, rules, order_by)
    first = ops.dedup_by_id(keyed, list(order_by))
    new = ops.skip_ingested(first, known)
    attributed = ops.resolve_speakers(ops.attach_speaker(ops.canonicalize(new), rules.lookup), rules.aliases)
    return attributed.select(*CATALOG_COLUMNS)


def catalog_outcomes(links: DataFrame, rules: CatalogRules, known: DataFrame,
                     order_by: Sequence[str] = ("listing_id", "pos")) -> DataFrame:
    """For every distinct record: video_id and the step at which the catalog loses it.

    outcome is the first of 'null_section', 'blocked', 'null_id',
    'duplicate_id', 'ingested', 'unmapped_section', else 'kept'.  Each video's winning
    record is joined back by the record's key, so a video listed very often is not ranked
    in one task.
    """
    key = list(order_by)
    distinct = links.select(*key, "section", "title", "video_url").dropDuplicates(key)
    blocked = rules.blocked.select(F.col("section").alias("__b")).where(F.col("__b").isNotNull()).distinct()
    flagged = (distinct.join(blocked, F.col("section") == F.col("__b"), "left")
               .withColumn("__blocked", F.col("__b").isNotNull()).drop("__b"))
    rewritten = ops.add_video_id(ops.apply_rewrites(flagged, rules.rewrites))
    candidate = F.col("section").isNotNull() & ~F.col("__blocked") & F.col("video_id").isNotNull()
    first = keep_first(rewritten.where(candidate).select(*key, "video_id"), ["video_id"], key)
    chosen = rewritten.join(first.select(*key, F.lit(True).alias("__first")), key, "left")
    ids = known.select(F.col("video_id").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    lookup = rules.lookup.select(F.col("section").alias("__s")).distinct()
    joined = (chosen.join(ids, F.col("video_id") == F.col("__k"), "left")
                    .join(lookup, F.col("section") == F.col("__s"), "left"))
    outcome = (F.when(F.col("section").isNull(), "null_section")
               .when(F.col("__blocked"), "blocked")
               .when(F.col("video_id").isNull(), "null_id")
               .when(F.col("__first").isNull(), "duplicate_id")
               .when(F.col("__k").isNotNull(), "ingested")
               .when(F.col("__s").isNull(), "unmapped_section")
               .otherwise("kept"))
    return joined.select(*key, "video_id", outcome.alias("outcome"))
