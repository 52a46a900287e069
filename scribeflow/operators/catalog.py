"""Catalog steps over link records: filter, rewrite, key, dedup, join, attribute.

Each step is a DataFrame -> DataFrame function; plans.catalog chains them in
the order that fixes the result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scribeflow.config import PAGE_PREFIX
from scribeflow.functions.text import rewrite_chain
from scribeflow.functions.urls import canonical_page_url, video_id_from_href
from scribeflow.operators.dedup import keep_first
from scribeflow.sources.rules import RewriteRules


def drop_blocked(links: DataFrame, blocked: DataFrame, col: str = "section") -> DataFrame:
    """Drop rows whose ``col`` is null or exactly equals a blocked value.

    Runs before any rewrite.  The blocked list is a bounded rule table, so the
    anti join is a broadcast join and a hot section never meets a shuffle.
    """
    values = blocked.select(F.col("section").alias("__blocked")).where(F.col("__blocked").isNotNull())
    kept = links.where(F.col(col).isNotNull())
    return kept.join(values, F.col(col) == F.col("__blocked"), "left_anti")


def apply_rewrites(links: DataFrame, rules: RewriteRules, section_col: str = "section",
                   title_col: str = "title") -> DataFrame:
    """Apply the section rules to the section and the title rules to the title."""
    return (links.withColumn(section_col, rewrite_chain(F.col(section_col), rules.section))
                 .withColumn(title_col, rewrite_chain(F.col(title_col), rules.title)))


def add_video_id(links: DataFrame, href_col: str = "video_url") -> DataFrame:
    """Add ``video_id`` parsed from the href (null when there is none)."""
    return links.withColumn("video_id", video_id_from_href(F.col(href_col)))


def dedup_by_id(links: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """One row per video_id: the smallest by ``order_by``; null ids are dropped first."""
    return keep_first(links.where(F.col("video_id").isNotNull()), ["video_id"], order_by)


def skip_ingested(df: DataFrame, known: DataFrame, key: str = "video_id") -> DataFrame:
    """Remove rows whose key is already stored downstream (anti join).

    ``known`` grows with the archive, so it is not forced into a broadcast:
    AQE broadcasts it from run-time size when that is small and keeps a
    shuffle join otherwise.  Rows with a null key must be dropped before.
    """
    ids = known.select(F.col(key).alias("__known")).where(F.col("__known").isNotNull())
    return df.join(ids, F.col(key) == F.col("__known"), "left_anti")


def canonicalize(df: DataFrame, prefix: str = PAGE_PREFIX) -> DataFrame:
    """Rebuild video_url as the canonical page of video_id."""
    return df.withColumn("video_url", canonical_page_url(F.col("video_id"), prefix))


def attach_speaker(df: DataFrame, lookup: DataFrame, section_col: str = "section") -> DataFrame:
    """Inner equi-join of the section to the lookup; unmapped sections vanish.

    Spark broadcasts the lookup while its bytes allow, which also keeps the hot
    sections of the archive away from a skewed shuffle.
    """
    lk = lookup.select(F.col("section").alias("__lk_section"), F.col("speaker").alias("__lk_speaker"))
    joined = df.join(lk, F.col(section_col) == F.col("__lk_section"), "inner")
    return joined.withColumn("speaker", F.col("__lk_speaker")).drop("__lk_section", "__lk_speaker")


def first_alias_match(title: Column, aliases: Sequence[tuple[str, str]]) -> Column:
    """Speaker of the first alias, in list order, that occurs anywhere in the title.

    Case-sensitive; null when none occurs.  The list enters the plan as one constant
    array, so its length does not deepen the expression.
    """
    listed = F.from_json(F.lit(json.dumps([{"alias": a, "speaker": s} for a, s in aliases])),
                         "array<struct<alias:string,speaker:string>>")
    return F.get(F.filter(listed, lambda a: title.contains(a["alias"])), 0)["speaker"]


def resolve_speakers(df: DataFrame, aliases: Sequence[tuple[str, str]], evaluate: str = "evaluate",
                     default: str = "unknown") -> DataFrame:
    """On rows whose speaker is ``evaluate``: infer it from aliases in the title.

    With a match the title becomes ``speaker + ' ' + section``; without one the
    speaker becomes ``default`` and the title stays.  Other rows are unchanged.
    """
    match = first_alias_match(F.col("title"), aliases)
    is_eval = F.col("speaker") == F.lit(evaluate)
    return (df.withColumn("__match", F.when(is_eval, match))
              .withColumn("title", F.when(F.col("__match").isNotNull(),
                                          F.concat(F.col("__match"), F.lit(" "), F.col("section")))
                          .otherwise(F.col("title")))
              .withColumn("speaker", F.when(is_eval, F.coalesce(F.col("__match"), F.lit(default)))
                          .otherwise(F.col("speaker")))
              .drop("__match"))


def normalize_lookup_keys(lookup: DataFrame, rules: RewriteRules) -> DataFrame:
    """Rewrite lookup keys with the section rules so rewritten sections can reach them.

    If two rewritten keys coincide, the one whose original key is smaller in
    code-point order supplies the speaker.
    """
    rewritten = lookup.select(rewrite_chain(F.col("section"), rules.section).alias("section"),
                              F.col("section").alias("__orig"), "speaker")
    return keep_first(rewritten, ["section"], ["__orig"]).drop("__orig")
