"""Run reference SQL in DuckDB over a folder of Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", v) if v is not None else ("n", None)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list:
    return con.sql(sql).fetchall()


def diff(spark_result: list, sql_result: list, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description."""
    a, b = normalized(spark_result), normalized(sql_result)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {str(only_a)[:1500]}\n"
            f" only sql: {str(only_b)[:1500]}")
