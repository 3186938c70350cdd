"""Jobs of the individual-sample method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.operators import individual as ind
from attainment.plans.inputs import Inputs
from attainment.rules import Rules

SUMMARY_COLUMNS = ("bact_pairing", "n_sample", "n_exceed", "exceed_rate", "ASSESSMENT")
TAGGED_COLUMNS = (
    "AU", "SiteID", "SiteType", "CollectionDate", "Parameter", "ResultValue", "WS_SQMI", "ORW", "ID", "Usability",
    "month_num", "month_day", "bact_season", "bact_spec_season", "bact_pairing",
)


def gated(inputs: Inputs) -> DataFrame:
    return ind.gate_individual(inputs.tagged, inputs.rules, key_bound=inputs.instance_key_bound)


def season_tagging(spark: SparkSession, base: str) -> DataFrame:
    """Samples in the period of record with season class, instance and pairing."""
    return Inputs(spark, base).tagged.select(*TAGGED_COLUMNS)


def is_sample_gate(spark: SparkSession, base: str) -> DataFrame:
    """Samples in season instances with enough data for the IS method."""
    return gated(Inputs(spark, base)).select(*TAGGED_COLUMNS)


def is_season_counts(spark: SparkSession, base: str) -> DataFrame:
    """Gated samples per season instance and pairing."""
    return ind.season_counts(gated(Inputs(spark, base)))


def summary(inputs: Inputs) -> DataFrame:
    return ind.summarize_individual(inputs.tagged, inputs.rules).select(*SUMMARY_COLUMNS)


def _summary(rules: Rules, spark: SparkSession, base: str) -> DataFrame:
    return summary(Inputs(spark, base, rules))


def is_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts, exceedance rate and IS verdict per pairing."""
    return _summary(Rules(), spark, base)


def is_summary_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The IS summary under the literal reading of the rules."""
    return _summary(Rules.as_written(), spark, base)


def is_summary_strict_gate(spark: SparkSession, base: str) -> DataFrame:
    """The IS summary where each pairing must reach the minimum on its own."""
    return _summary(Rules(strict_gate=True), spark, base)


def is_summary_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The IS summary pooled per pairing and calendar year."""
    inputs = Inputs(spark, base)
    rows = inputs.tagged.withColumn("year", F.year("CollectionDate"))
    return ind.summarize_individual(rows, inputs.rules, extra_keys=("year",)).select(*SUMMARY_COLUMNS, "year")


def is_assessment(spark: SparkSession, base: str) -> DataFrame:
    """IS verdict per pairing, tagged with the method."""
    inputs = Inputs(spark, base)
    return ind.assess_individual(inputs.tagged, inputs.rules).select("bact_pairing", "ASSESSMENT", "method")


def exceeding_samples(spark: SparkSession, base: str) -> DataFrame:
    """Gated samples above their pairing's limit, for review."""
    inputs = Inputs(spark, base)
    return ind.exceeding_samples(gated(inputs), inputs.rules)


def gap_failures(spark: SparkSession, base: str) -> DataFrame:
    """Pairings with data but no season instance admitted by the gate."""
    inputs = Inputs(spark, base)
    return ind.gap_pairings(inputs.tagged, inputs.rules)


def pairing_station_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Gated samples and exceedances per pairing and station."""
    inputs = Inputs(spark, base)
    return ind.station_breakdown(gated(inputs), inputs.rules)


def season_instance_sufficiency(spark: SparkSession, base: str) -> DataFrame:
    """Samples per pairing and season instance, whether the gate admits it, and the shortfall."""
    inputs = Inputs(spark, base)
    return ind.instance_sufficiency(inputs.tagged, inputs.rules)
