"""Verdicts as published against verdicts restated with later deliveries.

Both editions are assessed in one pass, with the edition as a leading key: the
versions of each result are compared once, and a result that did not change
is still read only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.operators import geomean as gm
from attainment.operators import individual as ind
from attainment.operators.samples import RESULT_FIELDS, extract_samples, within_period
from attainment.operators.tagging import PAIRING_KEY, tag_seasons
from attainment.operators.verdicts import VERDICT_KEY, stack_verdicts
from attainment.rules import Rules

PUBLISHED, RESTATED = "published", "restated"
EDITION = "edition"


def edition_results(results: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Current results of both editions; `_moved` marks those that only one of them holds."""
    following = F.lead("LoadedAt").over(Window.partitionBy("ID").orderBy("LoadedAt"))
    versions = results.select(*RESULT_FIELDS, "LoadedAt", following.alias("_next"))
    restated = F.col("_next").isNull()
    published = (F.col("LoadedAt") < F.lit(cutoff)) & (restated | (F.col("_next") >= F.lit(cutoff)))
    editions = F.array_compact(F.array(F.when(published, F.lit(PUBLISHED)), F.when(restated, F.lit(RESTATED))))
    return versions.select(
        *RESULT_FIELDS, (F.size(editions) == 1).alias("_moved"), F.explode(editions).alias(EDITION))


def _changed_results(samples: DataFrame, method: str) -> DataFrame:
    """Per pairing, results added, removed or given another date or value."""
    sample = F.struct("CollectionDate", "ResultValue")
    per_result = samples.filter("_moved").groupBy(*PAIRING_KEY, "ID").agg(
        F.max(F.when(F.col(EDITION) == PUBLISHED, sample)).alias("_before"),
        F.max(F.when(F.col(EDITION) == RESTATED, sample)).alias("_after"),
    )
    changed = per_result.filter(~F.col("_before").eqNullSafe(F.col("_after")))
    return changed.groupBy(*PAIRING_KEY).agg(F.count(F.lit(1)).alias("_changed")).select(
        "AU", F.col("bact_season").alias("Season"), "SiteType", "ORW", F.lit(method).alias("method"), "_changed")


def restated_verdicts(results: DataFrame, sites: DataFrame, units: DataFrame, cutoff: dt.datetime,
                      rules: Rules = Rules()) -> DataFrame:
    """Both editions' verdict per pairing and method, and how many results changed behind it."""
    joined = extract_samples(edition_results(results, cutoff), sites, units, rules, carry=(EDITION, "_moved"))
    period = within_period(joined, rules)
    single = ind.assessable(tag_seasons(period, rules), rules)
    rolling = gm.geomean_samples(tag_seasons(period, rules, small_watershed_override=False, with_instance=False), rules)
    verdicts = stack_verdicts(
        ind.assess_individual(single, rules, (EDITION,)), gm.assess_geomean(rolling, rules, (EDITION,)), (EDITION,))
    changes = _changed_results(single, "IS").unionByName(_changed_results(rolling, "GM"))
    both = verdicts.unionByName(changes, allowMissingColumns=True).groupBy(*VERDICT_KEY).agg(
        F.max(F.when(F.col(EDITION) == PUBLISHED, F.col("ASSESSMENT"))).alias("assessment_published"),
        F.max(F.when(F.col(EDITION) == RESTATED, F.col("ASSESSMENT"))).alias("assessment_restated"),
        F.coalesce(F.sum("_changed"), F.lit(0)).alias("n_results_changed"),
    )
    return both.filter(F.coalesce("assessment_published", "assessment_restated").isNotNull())
