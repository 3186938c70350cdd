"""Ingest jobs: current results, joined samples, cleaning and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.functions.dates import parse_sample_date
from attainment.operators import samples as smp
from attainment.operators.current import latest_versions
from attainment.operators.tagging import season_calendar as calendar
from attainment.plans.inputs import Inputs
from attainment.sources.history import ResultsHistory
from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.tables import read_table
from attainment.sources.workspace import run_dir

RESULT_COLUMNS = ("ID", "StationID", "DateSampled", "Parameter", "Result", "Qualifier", "Unit", "Usability",
                  "LoadedAt", "Comments")
# Deliveries loaded before this instant form the existing table in the merge job.
MERGE_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def sample_extract(spark: SparkSession, base: str) -> DataFrame:
    """Usable E. coli results joined to station type and unit."""
    return Inputs(spark, base).samples


def period_of_record(spark: SparkSession, base: str) -> DataFrame:
    """Joined samples with a parsed date inside the period of record."""
    return Inputs(spark, base).period


def site_type_recode(spark: SparkSession, base: str) -> DataFrame:
    """Period samples with SiteType spellings mapped to canonical names."""
    return smp.recode_site_types(Inputs(spark, base).period)


def qc_exclusion(spark: SparkSession, base: str) -> DataFrame:
    """Period samples minus units that failed distribution QC for E. coli."""
    inputs = Inputs(spark, base)
    return smp.exclude_failed_units(inputs.period, inputs.table("qc_failures"))


def legacy_normalize(spark: SparkSession, base: str) -> DataFrame:
    """The legacy positional table, bound by position and cleaned."""
    return smp.normalize_legacy(Inputs(spark, base).legacy)


def season_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Day-by-day season calendar of each assessment cycle."""
    return calendar(read_table(spark, base, "assessment_cycles"))


def results_upsert_merge(spark: SparkSession, base: str) -> DataFrame:
    """Build the current-results table from early deliveries, then merge the rest.

    The table is written under the shared folder; the result is the table as
    read back after the merge.
    """
    results = read_table(spark, base, "merged_data")
    early = F.col("LoadedAt") < F.lit(MERGE_CUTOFF)
    table = CurrentResultsTable(spark, run_dir(spark, "current_results"))
    table.create(results.filter(early))
    table.merge(results.filter(~early))
    return table.read().select(*RESULT_COLUMNS)


def results_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Build the history table from later and then earlier deliveries, and read it back."""
    results = read_table(spark, base, "merged_data")
    early = F.col("LoadedAt") < F.lit(MERGE_CUTOFF)
    history = ResultsHistory(spark, run_dir(spark, "history"))
    history.merge(results.filter(~early))
    history.merge(results.filter(early))
    return history.versions().select(*RESULT_COLUMNS, "version", "valid_to", "changed_columns")


SNAPSHOT_COLUMNS = ("ID", "StationID", "SampleDate", "Parameter", "Result", "Qualifier", "Unit", "Usability",
                    "LoadedAt", "Comments")


OUTCOME, ACCEPTED, BAD_DATE = "outcome", "accepted", "bad_date"


def load_snapshot(results: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write typed current results and quarantined rows; return both as read back.

    One write sends every row to the subfolder of its outcome, each a table of its own.
    """
    current = latest_versions(results).withColumns({
        "SampleDate": parse_sample_date(F.col("DateSampled")), "Result": smp.nan_to_null("Result")})
    sorted_out = current.withColumn(OUTCOME, F.when(F.col("SampleDate").isNull(), BAD_DATE).otherwise(ACCEPTED))
    sorted_out.write.partitionBy(OUTCOME).parquet(folder)
    written = results.sparkSession.read.schema(sorted_out.schema).parquet(folder)
    typed = written.filter(F.col(OUTCOME) == ACCEPTED).select(*SNAPSHOT_COLUMNS)
    return typed, written.filter(F.col(OUTCOME) == BAD_DATE).select(*RESULT_COLUMNS, F.col(OUTCOME).alias("reason"))


def results_snapshot_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated current results; unreadable dates go to quarantine."""
    typed, _ = load_snapshot(read_table(spark, base, "merged_data"), run_dir(spark, "snapshot"))
    return typed
