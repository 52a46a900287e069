"""URL expressions: video ids, canonical page URLs and media file URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scribeflow.config import PAGE_PREFIX


def video_id_from_href(href: Column) -> Column:
    """The digit run after the first 'id=' that a digit follows, as a long.

    The search is unanchored, so 'vid=3&id=9' gives 3; leading zeros drop;
    no match or a value beyond the long range gives null.
    """
    digits = F.regexp_extract(href, r"id=([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def canonical_page_url(video_id: Column, prefix: str = PAGE_PREFIX) -> Column:
    """The canonical detail page of a video; null for a null id."""
    return F.concat(F.lit(prefix), video_id.cast("string"))


def is_detail_page(url: Column, prefix: str = PAGE_PREFIX) -> Column:
    """True for canonical detail pages, false for everything else (captions)."""
    return F.coalesce(url.startswith(prefix), F.lit(False))


def replace_first_mp4(url: Column, suffix: str) -> Column:
    """Replace the first 'mp4' anywhere in the URL ('/mp4/a.mp4' gives '/mp3/a.mp4')."""
    at = F.instr(url, "mp4")
    return F.when(at > 0, F.overlay(url, F.lit(suffix), at, F.lit(3))).otherwise(url)


def replace_trailing_mp4(url: Column, suffix: str) -> Column:
    """Replace a trailing 'mp4' only ('/mp4/a.mp4' gives '/mp4/a.mp3')."""
    return F.when(
        url.endswith("mp4"), F.concat(url.substr(F.lit(1), F.length(url) - 3), F.lit(suffix))
    ).otherwise(url)


def derive_media_urls(mp4_url: Column, mode: str = "first") -> tuple[Column, Column]:
    """(mp3_url, vtt_url) from a media URL; mode 'first' or 'suffix'."""
    if mode == "first":
        return replace_first_mp4(mp4_url, "mp3"), replace_first_mp4(mp4_url, "vtt")
    if mode == "suffix":
        return replace_trailing_mp4(mp4_url, "mp3"), replace_trailing_mp4(mp4_url, "vtt")
    raise ValueError(f"unknown mode {mode!r}")


def media_url_ok(url: Column, suffix: str) -> Column:
    """Whole-string match of config.MEDIA_URL_PATTERN ending in ``suffix``; null fails.

    Evaluated as a few linear checks rather than that one regex, whose repeated
    host group recurses once per label in Java and overflows the stack on very
    long strings.  After an optional 'http://' or 'https://' the string must end
    in the suffix; the rest splits at its first '/' into host[:port] and a path
    without line feeds.  The host starts with a letter or digit, holds only
    letters, digits, '-' and '.', never two separators in a row, and ends with
    '.' plus 2 to 5 letters.  The pattern's optional 'www.' is already a host
    label, so it needs no check of its own.
    """
    rest = F.regexp_replace(url, r"^https?://", "")
    has_suffix = rest.endswith(suffix)
    stem = rest.substr(F.lit(1), F.length(rest) - len(suffix))
    head = F.substring_index(stem, "/", 1)
    host = F.substring_index(head, ":", 1)
    port_ok = (F.instr(head, ":") == 0) | F.regexp_extract(head, r":(.*)\z", 1).rlike(r"^[0-9]{1,5}\z")
    host_ok = host.rlike(r"^[a-zA-Z0-9][a-zA-Z0-9.-]*\.[a-zA-Z]{2,5}\z") & ~host.rlike(r"[-.][-.]")
    no_line_feed = F.instr(stem, "\n") == 0
    return F.coalesce(has_suffix & host_ok & port_ok & no_line_feed, F.lit(False))


def page_url_ok(url: Column, pattern: str) -> Column:
    """Whole-string match of a page URL pattern written with ^...$ anchors."""
    java = pattern[:-1] + "\\z" if pattern.endswith("$") else pattern
    return F.coalesce(url.rlike(java), F.lit(False))
