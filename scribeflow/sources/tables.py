"""Declared schemas of the archive's tables and a checked reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "archive_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("status", I), ("html", S)),
    "link_records": _schema(("listing_id", L), ("pos", L), ("section", S), ("title", S),
                            ("video_url", S), ("scraped_at", TS)),
    "crawl_responses": _schema(("url", S), ("fetched_at", TS), ("status", I), ("content_type", S),
                               ("body", S)),
    "caption_refetches": _schema(("url", S), ("fetched_at", TS), ("status", I), ("content_type", S),
                                 ("body", S)),
    "search_queries": _schema(("query_id", L), ("text", S)),
    "legacy_transcripts": _schema(("ingest_seq", L), ("video_id", L), ("section", S), ("speaker", S),
                                  ("title", S), ("video_url", S), ("mp4_url", S), ("vtt", S)),
    "speaker_talks": _schema(("talk_id", L), ("speaker", S), ("text", S)),
    "ingested_videos": _schema(("video_id", L), ("ingested_at", TS)),
    "blocked_sections": _schema(("section", S),),
    "rewrite_rules": _schema(("rule_id", L), ("target", S), ("priority", L), ("pattern", S),
                             ("replacement", S)),
    "speaker_aliases": _schema(("priority", L), ("alias", S), ("speaker", S)),
    "section_speakers": _schema(("section", S), ("speaker", S)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it under another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(df: DataFrame, declared: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in order; fail on a missing or differently typed one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: {actual[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` checked against its declared schema.

    Only the declared (or requested) columns are selected, so Parquet reads just
    those columns and later filters push down into the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = SCHEMAS.get(name)
    if declared is not None:
        df = check_schema(df, declared, name)
    if columns:
        df = df.select(*columns)
    return df
