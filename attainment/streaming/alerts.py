"""Alerts for failing 30-day geometric means, kept current as deliveries stream in.

Per micro-batch: the pairings the batch touches (of winning versions and of
the versions they replace) are recorded once; the batch is merged into the
current-results table; the failing windows of the touched pairings are
recomputed from the current table; the alerts raised and withdrawn are logged
once; and the alert table's buckets holding touched pairings are replaced.
Late rows and revisions therefore reopen exactly the windows they affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attainment.operators import geomean as gm
from attainment.operators.samples import extract_samples, within_period
from attainment.operators.tagging import tag_seasons
from attainment.rules import Rules
from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.versioned import VersionedBuckets
from attainment.streaming.deliveries import delivery_stream, run_until_caught_up
from attainment.streaming.state import batch_path, write_once
from attainment.streaming.tallies import winners_and_replaced

ALERT_COLUMNS = ("bact_pairing", "ID", "CollectionDate", "n_in_window", "roll_geo")
ALERT_BUCKETS = 32


def gm_rows(results: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules = Rules()) -> DataFrame:
    period = within_period(extract_samples(results, sites, units, rules), rules)
    tagged = tag_seasons(period, rules, small_watershed_override=False, with_instance=False)
    return gm.geomean_samples(tagged, rules)


def touched_rows(current: DataFrame, pairings: DataFrame, sites: DataFrame, units: DataFrame,
                 rules: Rules = Rules()) -> DataFrame:
    """GM rows of the touched pairings, reading only results of their units' stations."""
    units_touched = pairings.select("AU").distinct()
    stations = units.join(units_touched, "AU", "left_semi").select("StationID").distinct()
    nearby = current.join(stations, "StationID", "left_semi")
    return gm_rows(nearby, sites, units, rules).join(pairings.select("bact_pairing"), "bact_pairing", "left_semi")


def failing_windows(rows: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Failing windows (one per end sample) of the given GM rows."""
    rolled = gm.rolling_geomean(gm.span_rows(rows, rules), rules)
    return gm.failing_windows(gm.window_verdicts(rolled, rules))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("bact_pairing"), F.lit(ALERT_BUCKETS))


ALERT_SCHEMA = T.StructType([
    T.StructField("bact_pairing", T.StringType()), T.StructField("ID", T.LongType()),
    T.StructField("CollectionDate", T.DateType()), T.StructField("n_in_window", T.LongType()),
    T.StructField("roll_geo", T.DoubleType()),
])


def read_alerts(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """Current alerts; none before the first batch has written any."""
    store = VersionedBuckets(spark, path)
    return store.read(buckets) if store.state() else spark.createDataFrame([], ALERT_SCHEMA)


def run_alerts(spark: SparkSession, source: str, sites: DataFrame, units: DataFrame, folder: str,
               rules: Rules = Rules(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery under `source`; return the current alerts."""
    table = CurrentResultsTable(spark, f"{folder}/current_results")
    alerts_path, touched_path, events_path = f"{folder}/alerts", f"{folder}/touched", f"{folder}/alert_events"

    alerts = VersionedBuckets(spark, alerts_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners, replaced = winners_and_replaced(table, batch)
        touched = gm_rows(winners.unionByName(replaced), sites, units, rules).select("bact_pairing", "AU").distinct()
        write_once(touched, batch_path(touched_path, batch_id))
        table.merge(batch)
        pairings = spark.read.parquet(batch_path(touched_path, batch_id))
        fresh = failing_windows(touched_rows(table.read(), pairings, sites, units, rules), rules).checkpoint(eager=True)
        buckets = [r[0] for r in pairings.select(_bucket().alias("b")).distinct().collect()]
        held = read_alerts(spark, alerts_path, buckets)
        held_touched = held.join(pairings.select("bact_pairing"), "bact_pairing", "left_semi").select(*ALERT_COLUMNS)
        events = fresh.exceptAll(held_touched).withColumn("event", F.lit("raised")).unionByName(
            held_touched.exceptAll(fresh).withColumn("event", F.lit("withdrawn"))
        )
        write_once(events, batch_path(events_path, batch_id))
        if buckets:  # a bucket whose last alert is withdrawn becomes empty
            kept = held.join(pairings.select("bact_pairing"), "bact_pairing", "left_anti")
            alerts.replace(kept.unionByName(fresh).select(*ALERT_COLUMNS), _bucket(), buckets)

    stream = delivery_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream, apply, f"{folder}/_checkpoint")
    return read_alerts(spark, alerts_path)
