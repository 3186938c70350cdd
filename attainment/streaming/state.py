"""Write-once outputs keyed by micro-batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attainment.sources.workspace import path_exists


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to `path` finished (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists (tables updated by partition overwrite have no root marker)."""
    return path_exists(spark, path)


def write_once(df: DataFrame, path: str) -> None:
    """Write `df` unless an earlier attempt of the same batch already did."""
    if not committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"
