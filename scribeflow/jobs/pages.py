"""Jobs over fetched listing pages: tags, link records and the catalog built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.functions.text import normalize_section, normalize_title
from scribeflow.jobs.common import Archive, JobOutput
from scribeflow.operators.contracts import CATALOG_CONTRACT
from scribeflow.operators.html import extract_tags
from scribeflow.plans.catalog import build_catalog
from scribeflow.sources.crawl import is_success
from scribeflow.sources.html_files import scan_html_files

PAGE_KEY = ["page_id", "pos"]


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages whose fetch succeeded (status 200 to 299)."""
    pages = Archive(spark, data_dir).table("archive_pages", ["page_id", "status", "html"])
    return pages.where(is_success(F.col("status"))).select("page_id", "html")


def listing_records(pages: DataFrame) -> DataFrame:
    """Link records of pages (page_id, html): section from the nearest preceding heading
    of the same page (lower case), title lower-cased and stripped of ', \" and spaces."""
    tags = extract_tags(pages)
    anchors = tags.where(F.col("kind") == "anchor")
    return anchors.select("page_id", "pos", normalize_section(F.col("section_text")).alias("section"),
                          normalize_title(F.col("text")).alias("title"), F.col("href").alias("video_url"))


def extract_listing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings and qualifying anchors of each fetched listing page, in document order."""
    return extract_tags(fetched_pages(spark, data_dir)).select("page_id", "pos", "kind", "text", "href")


def listing_records_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched listing page scraped into link records."""
    return listing_records(fetched_pages(spark, data_dir))


def catalog_of_pages(spark: SparkSession, data_dir: str, pages: DataFrame) -> DataFrame:
    """The catalog of listing pages (page_id, html) as a lazy plan; (page_id, pos) orders."""
    a = Archive(spark, data_dir)
    return build_catalog(listing_records(pages), a.catalog_rules(),
                         a.table("ingested_videos", ["video_id"]), PAGE_KEY)


def catalog_from_archive_pages(spark: SparkSession, data_dir: str, on_error: str = "report") -> DataFrame:
    """Scrape the fetched listing pages and build, store and validate their catalog."""
    out = JobOutput(spark, "catalog_from_archive_pages")
    return out.store_checked("catalog", catalog_of_pages(spark, data_dir, fetched_pages(spark, data_dir)),
                             CATALOG_CONTRACT, on_error)


def catalog_from_html_folder(spark: SparkSession, data_dir: str, folder: str,
                             on_error: str = "report") -> DataFrame:
    """Build, store and validate the catalog of a folder of saved '<page_id>.html' files.

    ``data_dir`` supplies the rule tables and ingested ids.
    """
    out = JobOutput(spark, "catalog_from_saved_html")
    pages = scan_html_files(spark, folder).select("page_id", "html")
    return out.store_checked("catalog", catalog_of_pages(spark, data_dir, pages), CATALOG_CONTRACT, on_error)
