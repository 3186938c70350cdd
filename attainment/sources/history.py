"""The history of results: every version ever delivered, with its period of validity.

Deliveries are only ever added, in buckets by ranges of the ID.  Numbers,
periods and differences of versions are worked out when the table is read, so
versions may arrive in any order, cut anyhow, or twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainment.operators.current import latest_versions
from attainment.sources.results_table import IDS_PER_BUCKET, id_range
from attainment.sources.versioned import VersionedBuckets


class ResultsHistory:
    """A table of result versions at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedBuckets(spark, path)

    def merge(self, delivery: DataFrame) -> None:
        """Add the versions of a delivery."""
        ranged = delivery.withColumn("_range", id_range(IDS_PER_BUCKET)).repartition("_range").drop("_range")
        self.store.add(ranged, id_range(IDS_PER_BUCKET))

    def versions(self) -> DataFrame:
        """Every version once, with `version` (from 1), `valid_to` (NULL for the latest) and `changed_columns`."""
        # All windows below work within an ID, so one shuffle serves them all.
        rows = self.store.read().repartition("ID")
        columns = rows.columns
        by_id = Window.partitionBy("ID").orderBy("LoadedAt")
        copies = F.row_number().over(Window.partitionBy("ID", "LoadedAt").orderBy("LoadedAt"))
        before = F.lag(F.struct(*columns)).over(by_id)
        numbered = rows.withColumn("_copy", copies).filter("_copy = 1").drop("_copy").withColumns({
            "version": F.row_number().over(by_id), "valid_to": F.lead("LoadedAt").over(by_id), "_before": before})
        differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns if c != "LoadedAt"]
        return numbered.withColumn("changed_columns", F.when(F.col("version") > 1, F.concat_ws(",", *differing))).drop("_before")

    def as_of(self, moment: dt.datetime) -> DataFrame:
        """The results as they stood at a moment: the versions valid then."""
        return latest_versions(self.store.read().filter(F.col("LoadedAt") <= F.lit(moment)))
