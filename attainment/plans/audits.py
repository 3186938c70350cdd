"""Audit jobs over the raw export, the lookups and the tagged samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.operators import audits as au
from attainment.operators.components import linked_units
from attainment.operators.current import latest_matching, latest_versions
from attainment.operators.disposition import dispositions
from attainment.operators.individual import assessable
from attainment.operators.samples import RESULT_FIELDS, extract_samples, normalize_legacy, parse_dates
from attainment.operators.trends import seasonal_trend
from attainment.plans.inputs import Inputs


def station_sample_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Results, usable results and dated span per station and parameter."""
    return au.station_inventory(Inputs(spark, base).current)


def au_yearly_sample_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Usable E. coli samples per unit and calendar year."""
    return au.yearly_matrix(parse_dates(Inputs(spark, base).dated_samples))


def parameter_spelling_audit(spark: SparkSession, base: str) -> DataFrame:
    """Spellings under which E. coli results arrive, with their counts."""
    return au.spelling_audit(Inputs(spark, base).current)


def site_type_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Site-type spellings with their stations and usable E. coli results."""
    inputs = Inputs(spark, base)
    return au.site_type_inventory(inputs.current, inputs.sites)


def station_metadata_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Stations with several site types or several units."""
    inputs = Inputs(spark, base)
    return au.metadata_conflicts(inputs.sites, inputs.units)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Current results loaded more than 180 days after sampling."""
    return au.late_arrivals(Inputs(spark, base).current)


def secondary_ws_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose primary-season samples move to the small-watershed class."""
    return au.small_watershed_audit(Inputs(spark, base).tagged)


def result_value_audit(spark: SparkSession, base: str) -> DataFrame:
    """Suspect E. coli values per station."""
    return au.value_audit(Inputs(spark, base).current)


def unparseable_dates(spark: SparkSession, base: str) -> DataFrame:
    """Current results whose sample date is missing or unreadable."""
    return au.unparseable_dates(Inputs(spark, base).current)


def orphan_results(spark: SparkSession, base: str) -> DataFrame:
    """Current results whose station is missing from a lookup table."""
    inputs = Inputs(spark, base)
    return au.orphan_results(inputs.current, inputs.sites, inputs.units)


def duplicate_result_audit(spark: SparkSession, base: str) -> DataFrame:
    """Result IDs delivered more than once: copies versus revisions."""
    return au.duplicate_audit(Inputs(spark, base).results)


def monthly_exceedance_profile(spark: SparkSession, base: str) -> DataFrame:
    """Samples and exceedances per unit and calendar month."""
    inputs = Inputs(spark, base)
    return au.monthly_profile(assessable(inputs.tagged), inputs.rules)


def result_quantiles_by_pairing(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile per IS pairing."""
    return au.result_quantiles(assessable(Inputs(spark, base).tagged))


def approx_sampled_days_by_au(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct sampling days per unit in the period."""
    return au.sampled_days(Inputs(spark, base).period)


def shared_station_au_groups(spark: SparkSession, base: str) -> DataFrame:
    """Units linked through shared stations, grouped into components."""
    return linked_units(Inputs(spark, base).units)


def sample_disposition(spark: SparkSession, base: str) -> DataFrame:
    """Whether each current result is used by a method, or the first reason why not."""
    inputs = Inputs(spark, base)
    current = latest_versions(inputs.results.select(*RESULT_FIELDS, "LoadedAt"))
    return dispositions(current, inputs.sites, inputs.units, inputs.rules, inputs.instance_key_bound)


def legacy_migration_check(spark: SparkSession, base: str) -> DataFrame:
    """Per station, which legacy samples arrived in the results export."""
    inputs = Inputs(spark, base)
    ecoli = latest_matching(inputs.results, au.any_ecoli_spelling(), ("ID", "StationID", "DateSampled", "Result"))
    return au.migration_check(normalize_legacy(inputs.legacy.distinct()), ecoli)


def au_seasonal_trend(spark: SparkSession, base: str) -> DataFrame:
    """Rising or falling E. coli levels per unit over the years, allowing for the season."""
    inputs = Inputs(spark, base)
    return seasonal_trend(inputs.unit_samples, inputs.rules)
