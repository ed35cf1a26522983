"""Helpers for checking jobs against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

TABLES = (
    "flow_log", "person_batches", "topic_records", "consumer_commits", "task_runs", "cell_pings",
    "image_blobs", "cell_stats", "cell_settings", "note_lines",
)


def duckdb_rows(sf_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``sf_dir`` registered as a view; UTC session."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_rows, sql_rows, digits: int = 6):
    """Multiset comparison; returns (ok, only_in_spark, only_in_sql) with a few examples."""
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    if a == b:
        return True, [], []
    return False, list((a - b).items())[:5], list((b - a).items())[:5]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


__all__ = ["TABLES", "compare", "duckdb_rows", "normalise", "spark_rows"]
