"""Shared plumbing of the named jobs: table access, stored outputs, contract checks."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow.operators.contracts import Contract, check, enforce
from scribeflow.plans.catalog import CatalogRules
from scribeflow.plans.storage import FolderTable
from scribeflow.session import job_dir
from scribeflow.sources.tables import read_table

log = logging.getLogger("scribeflow")


class Archive:
    """The archive's tables in one folder, read under their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    def catalog_rules(self, normalize_keys: bool = False) -> CatalogRules:
        return CatalogRules.load(self.table("blocked_sections"), self.table("rewrite_rules"),
                                 self.table("section_speakers"), self.table("speaker_aliases"),
                                 normalize_keys=normalize_keys)


class JobOutput:
    """Stored tables of one job run, under a fresh folder of the work root."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = job_dir(spark, job)

    def table(self, name: str, schema) -> FolderTable:
        return FolderTable(self.spark, os.path.join(self.root, name), schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back (lineage cut)."""
        return self.table(name, df.schema).overwrite(df)

    def store_checked(self, name: str, df: DataFrame, contract: Contract,
                      on_error: str = "report") -> DataFrame:
        """Store ``df``, then validate the stored rows against ``contract``.

        The report is stored beside the table; on_error='raise' fails the job
        on any violation, 'report' logs them and goes on.
        """
        stored = self.store(name, df)
        report = self.store(f"{name}_contract_report", check(stored, contract, "report"))
        bad = report.where(F.coalesce(F.col("n_bad"), F.lit(1)) > 0)
        if on_error == "raise":
            enforce(report, contract)
        elif bad.limit(1).count():
            log.warning("%s: %s contract violations stored in %s", name, contract.name, self.root)
        return stored
