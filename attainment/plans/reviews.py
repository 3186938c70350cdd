"""Jobs behind a review: conditions, shifts, common sources, totals, and plans for further samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.functions.dates import parse_sample_date
from attainment.functions.limits import individual_limit
from attainment.operators.conditions import samples_with_conditions
from attainment.operators.current import latest_matching
from attainment.operators.exceedances import co_exceedances, limited_samples
from attainment.operators.names import station_matches
from attainment.operators.samples import parse_dates, station_types
from attainment.operators.totals import totals_by
from attainment.operators.trends import level_shift
from attainment.operators.visits import plan_visits
from attainment.plans.individual import gated
from attainment.plans.inputs import Inputs
from attainment.sources.workspace import ensure_checkpoint_dir

CONDITIONS = {"turbidity": "Turbidity", "water_temp": "Water Temperature"}
# The running season, for which further visits are planned.
SEASON_START, SEASON_END = dt.date(2024, 10, 1), dt.date(2025, 3, 31)


def sample_conditions_asof(spark: SparkSession, base: str) -> DataFrame:
    """The latest turbidity and water temperature in the week before each E. coli sample."""
    inputs = Inputs(spark, base)
    wanted = (F.col("Usability") == inputs.rules.usable) & F.col("Parameter").isin(inputs.rules.parameter, *CONDITIONS.values())
    current = latest_matching(inputs.results, wanted, ("ID", "StationID", "DateSampled", "Parameter", "Result"))
    readings = current.withColumn("sample_date", parse_sample_date(F.col("DateSampled"))).filter(
        F.col("sample_date").isNotNull() & F.col("Result").isNotNull() & ~F.isnan("Result"))
    return samples_with_conditions(readings, inputs.rules.parameter, CONDITIONS)


def visit_plan_cover(spark: SparkSession, base: str) -> DataFrame:
    """The fewest further visits, within a known factor, that bring every group to its samples this season."""
    inputs = Inputs(spark, base)
    group = F.to_json(F.struct("AU", "SiteType", "ORW")).alias("group")
    links = (station_types(inputs.sites).withColumnRenamed("StationType", "SiteType").join(inputs.units, "StationID")
             .select("StationID", group).distinct())
    samples = parse_dates(inputs.dated_samples).filter(
        F.col("CollectionDate").between(F.lit(SEASON_START), F.lit(SEASON_END)) & F.col("ResultValue").isNotNull())
    held = samples.groupBy(group).agg(F.count(F.lit(1)).alias("n_sample"))
    return plan_visits(links, held, inputs.rules.is_min_samples)


def exceedance_totals(spark: SparkSession, base: str) -> DataFrame:
    """Units, samples and exceedances for every combination of unit, season, site type and year."""
    inputs = Inputs(spark, base)
    rows = gated(inputs).withColumnRenamed("bact_season", "Season").withColumn("year", F.year("CollectionDate"))
    limit = individual_limit(F.col("Season"), F.col("SiteType"), F.col("ORW"), inputs.rules)
    return totals_by(rows, ("AU", "Season", "SiteType", "year"), F.col("ResultValue") > limit)


def au_level_shift(spark: SparkSession, base: str) -> DataFrame:
    """The month in which the E. coli level of each unit shifted most."""
    inputs = Inputs(spark, base)
    return level_shift(inputs.unit_samples, inputs.rules)


def co_exceeding_units(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of units of one watershed, and the weeks in which both exceed their limits."""
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, base)
    samples = limited_samples(inputs.dated_current, inputs.sites, inputs.units, inputs.rules)
    return co_exceedances(samples, inputs.units)


def station_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose names are equal or nearly equal to those of other stations."""
    return station_matches(Inputs(spark, base).sites)
