"""Current results: the latest delivered version of every result ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(results: DataFrame, key: str = "ID", version: str = "LoadedAt") -> DataFrame:
    """One row per ID, the one with the greatest LoadedAt.

    Rows sharing ID and LoadedAt are copies, so any of them may be kept.
    One shuffle on ID; IDs are near-unique, so it does not skew.
    """
    order = Window.partitionBy(key).orderBy(F.col(version).desc())
    return results.withColumn("_version_rank", F.row_number().over(order)).filter("_version_rank = 1").drop(
        "_version_rank"
    )


def latest_matching(results: DataFrame, condition: Column, columns: Sequence[str], key: str = "ID",
                    version: str = "LoadedAt") -> DataFrame:
    """Latest version per ID, kept only when that version meets `condition`.

    Equal to `latest_versions(results).filter(condition).select(columns)`, but
    rows failing the condition cross the shuffle as (ID, LoadedAt, flag) only:
    they still count as newer versions, without carrying their payload.
    """
    payload = F.when(condition, F.struct(*[F.col(c) for c in columns if c != key]))
    slim = results.select(key, version, payload.alias("_row"))
    latest = latest_versions(slim, key, version).filter(F.col("_row").isNotNull())
    return latest.select(key, "_row.*").select(*columns)
