"""Streaming jobs over the results export.

The export folder holds the deliveries; here the `merged_data` table itself is
the single delivery, read as a stream and processed until caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attainment.plans.inputs import Inputs
from attainment.sources.tables import table_path
from attainment.sources.workspace import ensure_checkpoint_dir, run_dir
from attainment.streaming.alerts import run_alerts
from attainment.streaming.deliveries import ingest
from attainment.streaming.episodes import run_episodes
from attainment.streaming.tallies import run_tallies
from attainment.streaming.tally_log import run_tally_log


def export_files(base: str) -> str:
    """Stream source naming the export: a glob, as the source lists folders or patterns."""
    return table_path(base, "{merged_data}")


RESULT_COLUMNS = ("ID", "StationID", "DateSampled", "Parameter", "Result", "Qualifier", "Unit", "Usability",
                  "LoadedAt", "Comments")


def results_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the export into the current-results table; return the table."""
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "stream_ingest")
    table = ingest(spark, export_files(base), f"{folder}/current_results", f"{folder}/_checkpoint")
    return table.read().select(*RESULT_COLUMNS)


def stream_is_running_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running IS tallies per pairing after streaming the whole export."""
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, base)
    return run_tallies(spark, export_files(base), inputs.sites, inputs.units,
                       run_dir(spark, "stream_tallies"))


def stream_tally_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change log of the running IS tallies, by load date and pairing."""
    inputs = Inputs(spark, base)
    return run_tally_log(spark, export_files(base), inputs.sites, inputs.units, run_dir(spark, "tally_log"))


def stream_exceedance_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Contamination episodes of each unit after streaming the whole export."""
    inputs = Inputs(spark, base)
    return run_episodes(spark, export_files(base), inputs.sites, inputs.units, run_dir(spark, "episodes"), inputs.rules)


def stream_gm_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Current failing-window alerts after streaming the whole export."""
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, base)
    return run_alerts(spark, export_files(base), inputs.sites, inputs.units,
                      run_dir(spark, "stream_alerts"))
