"""What became of every result: used by a method, or why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.functions.limits import individual_limit
from attainment.operators.audits import with_sample_date
from attainment.operators.geomean import geomean_samples, judged_days
from attainment.operators.individual import gate_individual
from attainment.operators.joins import join_lookup
from attainment.operators.samples import extract_samples, within_period
from attainment.operators.tagging import tag_seasons
from attainment.rules import Rules


def individual_use(period: DataFrame, rules: Rules = Rules(), key_bound: int | None = None) -> DataFrame:
    """Results that pass the IS gate, and whether some pairing of theirs has a limit."""
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    gated = gate_individual(tag_seasons(period, rules), rules, key_bound=key_bound)
    return gated.groupBy("ID").agg(F.bool_or(limit.isNotNull()).alias("_limited"))


def geomean_use(period: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Results that lie in some GM window with a verdict."""
    samples = geomean_samples(
        tag_seasons(period, rules, small_watershed_override=False, with_instance=False), rules)
    used = samples.join(judged_days(samples, rules), ["bact_pairing", "CollectionDate"], "left_semi")
    return used.groupBy("ID").agg(F.lit(True).alias("_in_window"))


def dispositions(current: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules = Rules(),
                 key_bound: int | None = None) -> DataFrame:
    """One row per current result with the first reason that keeps it out, or ASSESSED.

    `key_bound` bounds the (unit, season instance) keys of the IS gate.
    """
    period = within_period(extract_samples(current, sites, units, rules), rules)
    known_sites = sites.select("StationID").distinct().withColumn("_site", F.lit(True))
    known_units = units.select("StationID").distinct().withColumn("_unit", F.lit(True))
    traced = with_sample_date(current).select("ID", "StationID", "Parameter", "Usability", "Result", "_date")
    traced = join_lookup(join_lookup(traced, known_sites, "StationID", "left"), known_units, "StationID", "left")
    traced = traced.join(individual_use(period, rules, key_bound), "ID", "left").join(
        geomean_use(period, rules), "ID", "left")
    used_is, used_gm = (F.coalesce(F.col(c), F.lit(False)) for c in ("_limited", "_in_window"))
    reason = (
        F.when(~F.col("Parameter").eqNullSafe(rules.parameter), "OTHER_PARAMETER")
        .when(~F.col("Usability").eqNullSafe(rules.usable), "NOT_USABLE")
        .when(F.col("_site").isNull(), "NO_SITE")
        .when(F.col("_unit").isNull(), "NO_UNIT")
        .when(F.col("_date").isNull(), "BAD_DATE")
        .when(~F.col("_date").between(F.lit(rules.por_start), F.lit(rules.por_end)), "OUTSIDE_PERIOD")
        .when(F.col("Result").isNull() | F.isnan("Result"), "NO_VALUE")
        .when(used_is | used_gm, "ASSESSED")
        .when(F.col("_limited").isNotNull(), "NO_LIMIT")
        .otherwise("TOO_FEW_SAMPLES")
    )
    return traced.select("ID", reason.alias("disposition"), used_is.alias("used_is"), used_gm.alias("used_gm"))
