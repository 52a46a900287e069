"""Jobs that store tables: a second run, broken contracts, existing tables, days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scribeflow.jobs.common import JobOutput
from scribeflow.jobs.stored import archive_to_chunk_table, chunk_table_housekeeping, utc_date
from scribeflow.operators.contracts import CATALOG_CONTRACT, ContractViolation


def test_chain_from_pages_gives_the_same_table_twice(spark, small_dir, tmp_path):
    first = archive_to_chunk_table(spark, small_dir, str(tmp_path / "chunks")).collect()
    again = archive_to_chunk_table(spark, small_dir, str(tmp_path / "chunks")).collect()
    assert first and sorted(first) == sorted(again)


def test_a_broken_contract_stops_the_job_only_if_asked(spark):
    good = (1, "section", "speaker", "title", "https://media.example.org/watch?id=1")
    rows = spark.createDataFrame([good, good], ", ".join(f"{c.name} {c.dtype.simpleString()}"
                                                         for c in CATALOG_CONTRACT.columns))
    out = JobOutput(spark, "contract_test")
    assert out.store_checked("reported", rows, CATALOG_CONTRACT).count() == 2
    assert out.store_checked("clean", rows.limit(1), CATALOG_CONTRACT, "raise").count() == 1
    with pytest.raises(ContractViolation, match="video_id.unique=1"):
        out.store_checked("refused", rows, CATALOG_CONTRACT, "raise")


def test_housekeeping_leaves_existing_rows_alone(spark, small_dir):
    spark.sql("CREATE TABLE held_rows USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="holds rows"):
        chunk_table_housekeeping(spark, small_dir, "held_rows")
    assert spark.table("held_rows").count() == 1


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        times = spark.createDataFrame([(86_399,), (86_400,), (-1,)], "s long")
        days = [r.d for r in times.select(utc_date(F.timestamp_seconds("s")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31)]
