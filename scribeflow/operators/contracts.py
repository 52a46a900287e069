"""Data contracts of the pipeline stages and a one-pass validator.

A contract lists each column with its type and row rules.  ``validate``
computes every rule in a single aggregation and returns one row per
(column, rule) with the number of offending rows; ``enforce`` raises on any.
Uniqueness is counted on a SHA-256 digest for long text so the distinct
aggregation shuffles 32 bytes per value, not the value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from scribeflow.config import MEDIA_URL_PATTERN, PAGE_URL_PATTERN
from scribeflow.functions.hashing import digest
from scribeflow.functions.urls import media_url_ok, page_url_ok

RULES = ("present", "not_null", "min_length", "unique", "pattern")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: DataType
    min_length: int | None = None
    unique: bool = False
    pattern: str | None = None   # 'page' or 'media:<suffix>'
    digest: bool = False          # compare long text by digest for uniqueness


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema_ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)


S, L = StringType(), LongType()

CATALOG_CONTRACT = Contract("catalog", (
    ColumnSpec("video_id", L, unique=True),
    ColumnSpec("section", S, min_length=3),
    ColumnSpec("speaker", S, min_length=3),
    ColumnSpec("title", S, min_length=3),
    ColumnSpec("video_url", S, unique=True, pattern="page"),
))

TRANSCRIPT_CONTRACT = Contract("transcript", CATALOG_CONTRACT.columns + (
    ColumnSpec("mp4_url", S, unique=True, pattern="media:mp4"),
    ColumnSpec("mp3_url", S, unique=True, pattern="media:mp3"),
    ColumnSpec("vtt_url", S, unique=True, pattern="media:vtt"),
    ColumnSpec("vtt", S, unique=True, min_length=5, digest=True),
    ColumnSpec("transcript", S, min_length=5),
    ColumnSpec("transcript_hash", L, unique=True),
))

CHUNK_CONTRACT = Contract("chunk", (
    ColumnSpec("video_id", L),
    ColumnSpec("section", S, min_length=3),
    ColumnSpec("speaker", S, min_length=3),
    ColumnSpec("title", S, min_length=3),
    ColumnSpec("video_url", S),
    ColumnSpec("mp4_url", S, pattern="media:mp4"),
    ColumnSpec("chunk_id", S, unique=True),
    ColumnSpec("chunk_number", L),
    ColumnSpec("chunks_count", L),
    ColumnSpec("token_count", L),
    ColumnSpec("chunk", S, unique=True, min_length=5, digest=True),
))


def pattern_ok(col, pattern: str):
    if pattern == "page":
        return page_url_ok(col, PAGE_URL_PATTERN)
    if pattern.startswith("media:"):
        return media_url_ok(col, pattern.split(":", 1)[1])
    raise ValueError(pattern)


def rule_names(spec: ColumnSpec) -> list[str]:
    out = ["present", "not_null"]
    if spec.min_length is not None:
        out.append("min_length")
    if spec.unique:
        out.append("unique")
    if spec.pattern:
        out.append("pattern")
    return out


def row_violation(spec: ColumnSpec, rule: str):
    """Boolean column: this row breaks ``rule`` of ``spec`` (row rules only)."""
    c = F.col(spec.name)
    if rule == "not_null":
        return c.isNull()
    if rule == "min_length":
        return c.isNotNull() & (F.length(c) < spec.min_length)
    if rule == "pattern":
        return c.isNotNull() & ~pattern_ok(c, spec.pattern)
    raise ValueError(rule)


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per (column, rule) with n_bad, zeros included, in one pass over ``df``.

    'present' is 1 when the column is missing or of another type; 'not_null'
    counts nulls; 'min_length' counts non-null values shorter than the minimum
    (code points); 'unique' is the non-null count minus the distinct non-null
    count; 'pattern' counts non-null values that do not match as a whole.
    Rules of a missing column report null.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    aggs, layout = [], []
    for spec in contract.columns:
        present = spec.name in actual and actual[spec.name] == spec.dtype
        for rule in rule_names(spec):
            alias = f"__{len(layout)}"
            if rule == "present":
                layout.append((spec.name, rule, F.lit(0 if present else 1).cast("bigint")))
                continue
            if spec.name not in actual:
                layout.append((spec.name, rule, F.lit(None).cast("bigint")))
                continue
            c = F.col(spec.name)
            if rule == "unique":
                key = digest(c) if spec.digest else c
                aggs.append((F.count(key) - F.count_distinct(key)).cast("bigint").alias(alias))
            else:
                aggs.append(F.count_if(row_violation(spec, rule)).cast("bigint").alias(alias))
            layout.append((spec.name, rule, F.col(alias)))
    summary = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    rows = F.array(*[F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"),
                              value.alias("n_bad")) for col, rule, value in layout])
    return summary.select(F.inline(rows))


class ContractViolation(ValueError):
    """A table broke its contract."""


def enforce(report: DataFrame, contract: Contract) -> None:
    """Raise ContractViolation when any rule has offending rows."""
    bad = [r for r in report.where(F.coalesce(F.col("n_bad"), F.lit(1)) > 0).collect()]
    if bad:
        details = ", ".join(f"{r.column}.{r.rule}={r.n_bad}" for r in bad)
        raise ContractViolation(f"{contract.name} contract broken: {details}")


def check(df: DataFrame, contract: Contract, on_error: str = "report") -> DataFrame:
    """Validate ``df``; with on_error='raise' fail on any violation, else return the report."""
    if on_error not in ("raise", "report"):
        raise ValueError("on_error must be 'raise' or 'report'")
    report = validate(df, contract)
    if on_error == "raise":
        enforce(report, contract)
    return report


def first_failed_rule(specs: list[tuple[str, ColumnSpec, str]]):
    """Reason of the first failing (reason, spec, rule) triple per row, or null."""
    out = F.lit(None).cast("string")
    for reason, spec, rule in reversed(specs):
        out = F.when(F.coalesce(row_violation(spec, rule), F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def spec_of(contract: Contract, name: str) -> ColumnSpec:
    for c in contract.columns:
        if c.name == name:
            return c
    raise KeyError(name)


__all__ = ["CATALOG_CONTRACT", "TRANSCRIPT_CONTRACT", "CHUNK_CONTRACT", "Contract", "ColumnSpec",
           "validate", "check", "enforce", "ContractViolation", "MEDIA_URL_PATTERN"]
