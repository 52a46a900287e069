"""Jobs over scraped link records: the catalog, its steps and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.functions.urls import canonical_page_url, video_id_from_href
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.operators import catalog as ops
from scribeflow.operators.contracts import (CATALOG_CONTRACT, first_failed_rule, spec_of, validate)
from scribeflow.plans.catalog import build_catalog, catalog_outcomes

LINK_KEY = ["listing_id", "pos"]


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("link_records")


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (listing_id, pos); rows equal in those are copies."""
    return links(spark, data_dir).dropDuplicates(LINK_KEY)


def catalog_plan(spark: SparkSession, data_dir: str, normalize_keys: bool = False) -> DataFrame:
    """The catalog of link_records as a lazy plan (nothing stored)."""
    a = Archive(spark, data_dir)
    return build_catalog(a.table("link_records"), a.catalog_rules(normalize_keys),
                         a.table("ingested_videos", ["video_id"]), LINK_KEY)


def catalog_from_link_records(spark: SparkSession, data_dir: str, on_error: str = "report") -> DataFrame:
    """Build, store and validate the catalog of new videos from link records."""
    out = JobOutput(spark, "catalog_from_link_records")
    return out.store_checked("catalog", catalog_plan(spark, data_dir), CATALOG_CONTRACT, on_error)


def catalog_with_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with lookup keys rewritten like sections, so rewritten sections reach them."""
    out = JobOutput(spark, "catalog_with_normalized_keys")
    return out.store_checked("catalog", catalog_plan(spark, data_dir, normalize_keys=True),
                             CATALOG_CONTRACT, "report")


def validate_catalog_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the catalog contract per column and rule, zeros included."""
    return validate(catalog_plan(spark, data_dir), CATALOG_CONTRACT)


def quarantine_catalog_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store passing catalog rows as the catalog and failing ones, with a reason, as a quarantine.

    The reason is the first of 'short_section', 'short_title', 'short_speaker'
    and 'bad_video_url'.  Returns the quarantine.
    """
    c = CATALOG_CONTRACT
    reason = first_failed_rule([
        ("short_section", spec_of(c, "section"), "min_length"),
        ("short_title", spec_of(c, "title"), "min_length"),
        ("short_speaker", spec_of(c, "speaker"), "min_length"),
        ("bad_video_url", spec_of(c, "video_url"), "pattern"),
    ])
    out = JobOutput(spark, "quarantine_catalog_violations")
    staged = out.store("staged", catalog_plan(spark, data_dir).withColumn("reason", reason))
    out.store("catalog", staged.where(F.col("reason").isNull()).drop("reason"))
    return out.store("quarantine", staged.where(F.col("reason").isNotNull()).select("video_id", "reason"))


def drop_blocked_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records without those of blocked or missing sections, before any rewriting."""
    a = Archive(spark, data_dir)
    return ops.drop_blocked(a.table("link_records"), a.table("blocked_sections"))


def rewrite_sections_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link record's section and title after the ordered rewrite rules."""
    a = Archive(spark, data_dir)
    rules = a.catalog_rules().rewrites
    return ops.apply_rewrites(a.table("link_records", LINK_KEY + ["section", "title"]), rules)


def canonicalize_video_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct link's numeric video id and canonical page URL."""
    df = distinct_links(spark, data_dir).select(*LINK_KEY, video_id_from_href(F.col("video_url")).alias("video_id"))
    return df.select(*LINK_KEY, "video_id", canonical_page_url(F.col("video_id")).alias("video_url"))


def dedup_links_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw link record per video id, the earliest by (listing_id, pos)."""
    df = ops.add_video_id(links(spark, data_dir).select(*LINK_KEY, "section", "title", "video_url"))
    return ops.dedup_by_id(df, LINK_KEY).select("video_id", *LINK_KEY, "section", "title")


def skip_ingested_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct link records whose video id is known and not already stored downstream."""
    a = Archive(spark, data_dir)
    df = ops.add_video_id(distinct_links(spark, data_dir).select(*LINK_KEY, "video_url"))
    df = df.where(F.col("video_id").isNotNull())
    return ops.skip_ingested(df, a.table("ingested_videos", ["video_id"])).select(*LINK_KEY, "video_id")


def _mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    rules = a.catalog_rules()
    kept = ops.drop_blocked(distinct_links(spark, data_dir).select(*LINK_KEY, "section", "title"),
                            rules.blocked)
    return ops.attach_speaker(ops.apply_rewrites(kept, rules.rewrites), rules.lookup), rules


def attach_section_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable link records with their rewritten section's speaker label."""
    df, _ = _mapped(spark, data_dir)
    return df.select(*LINK_KEY, "section", "speaker")


def resolve_evaluated_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of 'evaluate' sections with the speaker inferred from title aliases."""
    df, rules = _mapped(spark, data_dir)
    df = df.where(F.col("speaker") == "evaluate")
    return ops.resolve_speakers(df, rules.aliases).select(*LINK_KEY, "section", "speaker", "title")


def unmatched_sections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewritten sections without a lookup key, which the catalog's inner join loses."""
    a = Archive(spark, data_dir)
    rules = a.catalog_rules()
    kept = ops.drop_blocked(distinct_links(spark, data_dir).select(*LINK_KEY, "section", "video_url"),
                            rules.blocked)
    kept = ops.add_video_id(kept.withColumn("raw_section", F.col("section")))
    kept = ops.apply_rewrites(kept.withColumn("title", F.lit(None).cast("string")), rules.rewrites)
    kept = kept.where(F.col("video_id").isNotNull())
    keys = rules.lookup.select(F.col("section").alias("__s")).distinct()
    missing = kept.join(keys, F.col("section") == F.col("__s"), "left_anti")
    return missing.groupBy("section").agg(
        F.sort_array(F.collect_set("raw_section")).alias("raw_sections"),
        F.count("*").alias("n_records"),
        F.count_distinct("video_id").cast("bigint").alias("n_videos"))


def catalog_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct link record, whether the catalog keeps it or the step that loses it."""
    a = Archive(spark, data_dir)
    return catalog_outcomes(a.table("link_records"), a.catalog_rules(),
                            a.table("ingested_videos", ["video_id"]), LINK_KEY)


def cross_listed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos listed under two or more distinct raw sections."""
    df = links(spark, data_dir).select("section", video_id_from_href(F.col("video_url")).alias("video_id"))
    pairs = df.where(F.col("video_id").isNotNull() & F.col("section").isNotNull()).distinct()
    g = pairs.groupBy("video_id").agg(F.count("*").alias("n_sections"),
                                      F.sort_array(F.collect_list("section")).alias("sections"))
    return g.where(F.col("n_sections") >= 2)


def approx_distinct_videos_per_section(spark: SparkSession, data_dir: str, log2_size: int = 14) -> DataFrame:
    """Estimated distinct video ids per raw section.

    The sketches are merged across tasks, and count small sections exactly.
    """
    df = links(spark, data_dir).select("section", video_id_from_href(F.col("video_url")).alias("video_id"))
    return df.groupBy("section").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", log2_size)), F.lit(0))
        .cast("double").alias("approx_videos"))


def orphan_ingested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested ids that no scraped link refers to any more."""
    a = Archive(spark, data_dir)
    linked = links(spark, data_dir).select(video_id_from_href(F.col("video_url")).alias("__v")) \
        .where(F.col("__v").isNotNull())
    ingested = a.table("ingested_videos")
    orphans = ingested.join(linked, F.col("video_id") == F.col("__v"), "left_anti")
    return orphans.groupBy("video_id").agg(F.count("*").alias("n_entries"),
                                           F.min("ingested_at").alias("first_ingested_at"))



def speaker_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog section: how its videos' speakers were attributed.

    by_lookup: the section names the speaker; by_alias: an 'evaluate' section
    whose title matched an alias; unresolved: an 'evaluate' section without a
    match; unknown_section: the section is mapped to 'unknown'.  Shows where the
    alias list or the section lookup needs attention.
    """
    a = Archive(spark, data_dir)
    lookup = a.catalog_rules().lookup.select(F.col("section").alias("__s"), F.col("speaker").alias("__label"))
    cat = catalog_plan(spark, data_dir)
    joined = cat.join(lookup, F.col("section") == F.col("__s"), "inner")
    label = F.col("__label")
    return joined.groupBy("section").agg(
        F.count("*").alias("n_videos"),
        F.count_if((label != "evaluate") & (label != "unknown")).alias("by_lookup"),
        F.count_if((label == "evaluate") & (F.col("speaker") != "unknown")).alias("by_alias"),
        F.count_if((label == "evaluate") & (F.col("speaker") == "unknown")).alias("unresolved"),
        F.count_if(label == "unknown").alias("unknown_section"))
