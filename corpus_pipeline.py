"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes each
result as Parquet and gives the next stage what it reads back, so a stage that fails
can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.llm import bpe, jaccard, lines, mixing, quality
from scribeflow.llm.queries import LIKELY, digests
from scribeflow.llm.tables import stored, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, table(spark, data_dir, "labels"))
    return scored.where(F.col("score") >= LIKELY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; ``n_chars`` follows the text."""
    cut = lines.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose word sequences are alike."""
    return jaccard.keep_first_of_class(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in the order of the mixture; those of small sources come up to twice."""
    return mixing.mix(docs).repartitionByRange("place").sortWithinPartitions("place").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and hashes of the ids and of the text decoded from them."""
    encoded = bpe.encode_and_decode(docs)
    return digests(encoded, "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_shared_lines),
    ("similar documents", keep_one_of_similar),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
