"""Jobs of the geometric-mean method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attainment.operators import geomean as gm
from attainment.operators.censored import censored_geomean
from attainment.operators.current import latest_matching
from attainment.operators.intervals import mean_intervals
from attainment.operators.samples import RESULT_FIELDS, extract_samples, usable_condition, with_sample_dates, within_period
from attainment.operators.tagging import tag_seasons
from attainment.plans.inputs import Inputs
from attainment.rules import Rules

ROLLED_COLUMNS = (*gm.SPAN_COLUMNS, "roll_geo")


def samples(inputs: Inputs) -> DataFrame:
    return gm.geomean_samples(inputs.tagged_gm, inputs.rules)


def spans(inputs: Inputs) -> DataFrame:
    return gm.span_rows(samples(inputs), inputs.rules)


def rolled(inputs: Inputs) -> DataFrame:
    return gm.rolling_geomean(spans(inputs), inputs.rules)


def gm_eligible_groups(spark: SparkSession, base: str) -> DataFrame:
    """Lake or ORW pairings with at least five samples."""
    inputs = Inputs(spark, base)
    return gm.geomean_groups(samples(inputs), inputs.rules)


def gm_undersampled_groups(spark: SparkSession, base: str) -> DataFrame:
    """Non-lake, non-ORW pairings with fewer than five samples."""
    inputs = Inputs(spark, base)
    return gm.undersampled_groups(samples(inputs), inputs.rules)


def gm_sample_span(spark: SparkSession, base: str) -> DataFrame:
    """Samples of dense eligible pairings with the span over five samples."""
    return spans(Inputs(spark, base)).select(*gm.SPAN_COLUMNS)


def gm_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Rolling 31-day geometric mean per sample."""
    return rolled(Inputs(spark, base)).select(*ROLLED_COLUMNS)


def gm_rolling_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Five-sample rolling geometric mean, the cross-check of the window mean."""
    inputs = Inputs(spark, base)
    return gm.fixed_rolling_geomean(spans(inputs), inputs.rules).select(*gm.SPAN_COLUMNS, "roll_geo_5")


def gm_window_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every rolling window."""
    inputs = Inputs(spark, base)
    return gm.window_verdicts(rolled(inputs), inputs.rules).select(*ROLLED_COLUMNS, "window_verdict")


def _assessment(rules: Rules, spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base, rules)
    return gm.assess_geomean(samples(inputs), rules).select("bact_pairing", "ASSESSMENT", "method")


def gm_assessment(spark: SparkSession, base: str) -> DataFrame:
    """GM verdict per pairing: FAIL if any window fails."""
    return _assessment(Rules(), spark, base)


def gm_assessment_as_written(spark: SparkSession, base: str) -> DataFrame:
    """GM verdicts under the literal reading of the rules."""
    return _assessment(Rules.as_written(), spark, base)


def gm_failing_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each failing window with its end sample, sample count and mean."""
    inputs = Inputs(spark, base)
    return gm.failing_windows(gm.window_verdicts(rolled(inputs), inputs.rules))


def gm_window_exceedance_days(spark: SparkSession, base: str) -> DataFrame:
    """Calendar days that each pairing's failing windows cover."""
    inputs = Inputs(spark, base)
    return gm.exceedance_days(samples(inputs), inputs.rules)


def gm_calendar_day_windows(spark: SparkSession, base: str) -> DataFrame:
    """Means over every calendar-day window, the rejected alternative."""
    inputs = Inputs(spark, base)
    return gm.calendar_day_windows(samples(inputs), inputs.rules)


def gm_mean_interval(spark: SparkSession, base: str) -> DataFrame:
    """How far each pairing's geometric mean might lie elsewhere, had other days been sampled."""
    inputs = Inputs(spark, base)
    return mean_intervals(samples(inputs), inputs.rules)


def pairing_geometric_mean(spark: SparkSession, base: str) -> DataFrame:
    """Overall geometric mean and range per pairing."""
    inputs = Inputs(spark, base)
    return gm.pairing_geomean(samples(inputs), inputs.rules)


def censored_geometric_mean(spark: SparkSession, base: str) -> DataFrame:
    """Overall geometric mean per pairing, with results marked `<` taken as below their limit."""
    inputs = Inputs(spark, base)
    current = latest_matching(with_sample_dates(inputs.results), usable_condition(inputs.rules), (*RESULT_FIELDS, "Qualifier"))
    marked = within_period(extract_samples(current, inputs.sites, inputs.units, inputs.rules, ("Qualifier",)), inputs.rules)
    tagged = tag_seasons(marked, inputs.rules, small_watershed_override=False, with_instance=False)
    return censored_geomean(gm.geomean_samples(tagged, inputs.rules), inputs.rules)
