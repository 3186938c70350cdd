"""Report and extract writers, with read-back checks.

Reports are CSV with a header and NULL written as `NA`, as reviewers open
them in spreadsheets.  Extracts are Parquet tables.  Neither is forced into a
single file: each task writes its own part, so writing scales with the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NA"


class RoundTripError(AssertionError):
    """Rows read back from a written output differ from the rows written."""


# Values are written as they are: codes such as 'River/Stream ' keep their
# spaces, which Spark's CSV writer would otherwise trim.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Modulus that keeps a sum of per-row hashes within a long for any row count
# a table can reach.
_HASH_MODULUS = 1_000_000_007


def fingerprint(columns: list[str]) -> list[F.Column]:
    """Row count and an order-free sum of row hashes: equal for equal multisets."""
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(_HASH_MODULUS))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("hash")]


def _checked(df: DataFrame, path: str, write, read) -> DataFrame:
    """Write `df`, fingerprinting it during the write, then compare the read-back.

    The fingerprint of the written rows is collected by `observe` in the same
    job as the write, so the rows are computed once; the read-back side is an
    aggregate over the written files.
    """
    observation = Observation(f"written_{uuid.uuid4().hex}")
    write(df.observe(observation, *fingerprint(df.columns)), path)
    written = observation.get
    back = read(df.sparkSession, path).select(*df.columns)
    found = back.agg(*fingerprint(df.columns)).first().asDict()
    if (written["rows"], written["hash"]) != (found["rows"], found["hash"]):
        raise RoundTripError(f"{path}: rows read back differ from rows written ({written} vs {found})")
    return back


def write_csv_checked(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV report and return it as read back, after checking it."""
    return _checked(df, path, write_csv, lambda spark, p: read_csv(spark, p, df.schema))


def write_table_checked(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet extract and return it as read back, after checking it."""
    return _checked(df, path, write_table, read_table)
