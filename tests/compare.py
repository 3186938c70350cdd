"""Comparison of a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = (
    "merged_data", "merged_sites", "au_information", "qc_failures", "prior_listings", "bact_data_legacy",
    "assessment_cycles",
)


def data_dir(scale: str) -> str:
    """A scale folder under TEST_DATA_DIR (no default: the variable must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 5)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, folder: str) -> None:
    """Equal column names and equal multisets of rows (floats to 5 decimals)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = normalized(s_rows), normalized(d_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} spark rows vs {sum(right.values())} sql rows; "
            f"only in spark: {only_spark}; only in sql: {only_sql}"
        )
