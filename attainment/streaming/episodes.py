"""Contamination episodes of each unit, kept current as deliveries stream in.

Per micro-batch: the exceedances that its winning versions bring, and those of
the versions they replace, are recorded once; the batch is merged into the
current-results table; the exceedances of the touched units are replaced, and
their episodes formed again.  Late rows can so join episodes, and revisions
split, shorten or remove them.  Each step can be repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.operators.exceedances import episodes, limited_samples
from attainment.rules import Rules
from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.versioned import VersionedBuckets
from attainment.streaming.deliveries import delivery_stream, run_until_caught_up
from attainment.streaming.state import batch_path, write_once
from attainment.streaming.tallies import winners_and_replaced

UNIT_BUCKETS = 64
EPISODE_SCHEMA = "AU string, first_date date, last_date date, n_exceed bigint, n_stations bigint, peak_value double"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("AU"), F.lit(UNIT_BUCKETS))


def run_episodes(spark: SparkSession, source: str, sites: DataFrame, units: DataFrame, folder: str,
                 rules: Rules = Rules(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery under `source`; return the episodes as they stand."""
    results = CurrentResultsTable(spark, f"{folder}/current_results")
    exceedances, found = (VersionedBuckets(spark, f"{folder}/{name}") for name in ("exceedances", "episodes"))

    def exceeding(rows: DataFrame) -> DataFrame:
        return limited_samples(rows, sites, units, rules).filter("exceeds").drop("exceeds")

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners, replaced = winners_and_replaced(results, batch)
        changes = exceeding(winners).withColumn("holds", F.lit(True)).unionByName(exceeding(replaced).withColumn("holds", F.lit(False)))
        write_once(changes, batch_path(f"{folder}/changes", batch_id))
        results.merge(batch)
        changes = spark.read.parquet(batch_path(f"{folder}/changes", batch_id))
        touched = [r[0] for r in changes.select(_bucket()).distinct().collect()]
        if not touched:
            return
        now = changes.filter("holds").drop("holds")
        if exceedances.state():
            now = exceedances.read(touched).join(changes.select("AU", "ID"), ["AU", "ID"], "left_anti").unionByName(now)
        exceedances.replace(now, _bucket(), touched)
        found.replace(episodes(exceedances.read(touched)), _bucket(), touched)

    run_until_caught_up(delivery_stream(spark, source, max_files_per_trigger), apply, f"{folder}/_checkpoint")
    return found.read() if found.state() else spark.createDataFrame([], EPISODE_SCHEMA)
