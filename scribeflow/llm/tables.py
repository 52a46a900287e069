"""Stored intermediate tables and complete groups from sorted batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.session import CLEANUP, job_dir, shuffles_removed


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, which cuts its lineage."""
    return written(df, job_dir(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed in the end; store what is made of them before that."""
    folder = job_dir(spark, name)
    try:
        yield lambda df, table_name: written(df, f"{folder}/{table_name}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The complete groups of rows sorted by ``key``, however batches cut them."""
    held = None
    for rows in batches:
        if held is not None:
            rows = pd.concat([held, rows], ignore_index=True)
        if rows.empty:
            continue
        values = rows[key].to_numpy()
        ends = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        for start, end in zip([0, *ends], ends):
            yield rows.iloc[start:end]
        held = rows.iloc[ends[-1]:] if ends else rows
    if held is not None:
        yield held


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """``doc_id`` and what ``run`` makes of batches of ``doc_id`` and ``text``.

    Ids travel as strings, since pandas turns numbers beside nulls into floats.
    """
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def sampled_labels(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` documents with their ``label``, chosen by a hash of their id.

    Documents are thinned out before the join, so only those chosen are shuffled.
    """
    labels = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias(label)))
    of_all = 1 << 30
    part = min(of_all, of_all * size // max(1, labels.count()))

    def chosen(df: DataFrame) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(of_all)) < part)

    return chosen(docs).join(chosen(labels), "doc_id")
