"""Caption files -> deduplicated, validated transcript table.

Steps, in the order that fixes the result: derive audio and caption URLs from
the media URL (first 'mp4' replaced), keep one row per video, keep rows whose
three URLs are well formed, drop the '.' placeholder, keep rows whose captions
and transcript are longer than 5 code points, keep one row per media URL,
then one row per exact transcript text.

The choices run on narrow rows (keys, URLs, lengths and a SHA-256 digest of
the transcript), so the three keep-first shuffles move a few dozen bytes per
row instead of whole caption files.  The caption bodies move once, when the
surviving rows are joined back by their row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.config import MIN_CONTENT_CHARS, PLACEHOLDER_TRANSCRIPTS
from scribeflow.functions.captions import captions_to_text
from scribeflow.functions.hashing import digest, fingerprint
from scribeflow.functions.urls import derive_media_urls, media_url_ok
from scribeflow.operators.contracts import TRANSCRIPT_CONTRACT
from scribeflow.operators.dedup import keep_first
from scribeflow.operators.evaluation import evaluate_once, spread
from scribeflow.session import stored

TRANSCRIPT_COLUMNS = TRANSCRIPT_CONTRACT.names()
MEASURES = ["__urls_ok", "__no_text", "__placeholder", "__long", "__digest"]


def with_media_urls(df: DataFrame, mode: str = "first") -> DataFrame:
    mp3, vtt = derive_media_urls(F.col("mp4_url"), mode)
    return df.withColumn("mp3_url", mp3).withColumn("vtt_url", vtt)


def urls_ok() -> F.Column:
    return (media_url_ok(F.col("mp4_url"), "mp4") & media_url_ok(F.col("mp3_url"), "mp3")
            & media_url_ok(F.col("vtt_url"), "vtt"))


def is_placeholder(col: F.Column) -> F.Column:
    return F.coalesce(col.isin(*PLACEHOLDER_TRANSCRIPTS), F.lit(False))


def long_enough(col: F.Column, more_than: int = MIN_CONTENT_CHARS) -> F.Column:
    return F.coalesce(F.length(col) > more_than, F.lit(False))


def usable_content() -> F.Column:
    """Transcript not null, not a placeholder, captions and transcript longer than 5."""
    return (F.col("transcript").isNotNull() & ~is_placeholder(F.col("transcript"))
            & long_enough(F.col("vtt")) & long_enough(F.col("transcript")))


def with_transcript(df: DataFrame) -> DataFrame:
    """Add the media URLs and the transcript of ``vtt``, unless ``df`` has a transcript already."""
    if "transcript" in df.columns:
        return df
    return evaluate_once(with_media_urls(df), transcript=captions_to_text(F.col("vtt")))


def measured(df: DataFrame) -> DataFrame:
    """``df`` with its transcript, derived URLs and the content measures in ``MEASURES``."""
    text = F.col("transcript")
    return with_transcript(df).select(
        "*",
        urls_ok().alias("__urls_ok"),
        text.isNull().alias("__no_text"),
        is_placeholder(text).alias("__placeholder"),
        (long_enough(F.col("vtt")) & long_enough(text)).alias("__long"),
        digest(text).alias("__digest"),
    )


def narrow_rows(df: DataFrame, row_key: str, order_by: Sequence[str]) -> DataFrame:
    """Keys, URLs and content measures of every row: what the choices need.

    Rows stored by ``measured`` are not measured again.
    """
    cols = list(dict.fromkeys([row_key, "video_id", *order_by]))
    rows = df if set(MEASURES) <= set(df.columns) else measured(df)
    return rows.select(*cols, "mp4_url", "mp3_url", "vtt_url", *MEASURES)


def surviving_keys(df: DataFrame, row_key: str, order_by: Sequence[str],
                   one_per_video: bool = True) -> DataFrame:
    """Row keys the transcript table keeps."""
    rows = narrow_rows(df, row_key, order_by)
    if one_per_video:
        rows = keep_first(rows, ["video_id"], [row_key])
    rows = rows.where(F.col("__urls_ok") & ~F.col("__no_text") & ~F.col("__placeholder") & F.col("__long"))
    rows = keep_first(rows, ["mp4_url"], list(order_by))
    rows = keep_first(rows, ["__digest"], list(order_by))
    return rows.select(row_key)


def finish(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add transcript, derived URLs and the fingerprint; conform to the contract
    (plus the ``extra`` columns, if any)."""
    out = with_transcript(df).withColumn("transcript_hash", fingerprint(F.col("transcript")))
    return out.select(*TRANSCRIPT_COLUMNS, *extra)


def build_transcripts(df: DataFrame, row_key: str, order_by: Sequence[str],
                      one_per_video: bool = True) -> DataFrame:
    """The transcript table from rows carrying catalog columns, mp4_url and vtt.

    ``row_key`` must be unique per input row; ``order_by`` (a total order) picks
    the survivor of each media URL and each transcript text, and ``row_key``
    picks the survivor of each video when ``one_per_video``.  Caption files are
    parsed once and stored with their text, which the choices and the final rows read.
    """
    df = stored(with_transcript(spread(df)), "parsed_captions")
    keys = surviving_keys(df, row_key, order_by, one_per_video)
    return finish(df.join(keys, row_key, "left_semi"))


def transcript_outcomes(rows: DataFrame, row_key: str, order_by: Sequence[str]) -> DataFrame:
    """Every row's fate: 'duplicate_id', 'bad_media_url', 'placeholder', 'too_short',
    'duplicate_media', 'duplicate_content' (first that applies) or 'kept'.

    ``rows`` come from ``narrow_rows`` and are best stored, as each choice reads them.  The
    winners of each choice are joined back by the unique row key, so the rows of a video,
    media file or text that occurs very often never meet in one task.
    """
    usable = F.col("__urls_ok") & ~F.col("__placeholder") & ~F.col("__no_text") & F.col("__long")
    by_id = keep_first(rows, ["video_id"], [row_key])
    by_media = keep_first(by_id.where(usable), ["mp4_url"], list(order_by))
    by_text = keep_first(by_media, ["__digest"], list(order_by))
    won = (by_id.select(row_key, F.lit(1).alias("__won"))
           .unionByName(by_media.select(row_key, F.lit(2).alias("__won")))
           .unionByName(by_text.select(row_key, F.lit(3).alias("__won")))
           .groupBy(row_key).agg(F.max("__won").alias("__won")))
    outcome = (F.when(F.col("__won").isNull(), "duplicate_id")
               .when(~F.col("__urls_ok"), "bad_media_url")
               .when(F.col("__placeholder"), "placeholder")
               .when(F.col("__no_text") | ~F.col("__long"), "too_short")
               .when(F.col("__won") == 1, "duplicate_media")
               .when(F.col("__won") == 2, "duplicate_content")
               .otherwise("kept"))
    return rows.join(won, row_key, "left").select(row_key, "video_id", outcome.alias("outcome"))
