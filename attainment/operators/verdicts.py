"""Verdict reports: the stacked final assessment and what reviewers get."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.functions.text import code_key, strip_spaces
from attainment.operators.joins import bounded_broadcast
from attainment.rules import ATTAIN, FAIL, NOT_ASSESSED

FINAL_COLUMNS = ("AU", "Season", "SiteType", "ORW", "ASSESSMENT", "method")
# Reviewer tags: this cycle's failures, and units listed in the previous cycle.
FAILURE_TAG = "2022 Failure"
PRIOR_TAG = "AUs In 2020 List"
# Pollutant names that mean E. coli in the prior listings, compared trimmed and lower-cased.
BACTERIA_POLLUTANTS = ("escherichia coli", "e. coli")


def stack_verdicts(individual: DataFrame, geomean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """IS rows then GM rows, the pairing as four columns; nothing reconciled."""

    def shape(df: DataFrame) -> DataFrame:
        return df.select(*scope, "AU", F.col("bact_season").alias("Season"), "SiteType", "ORW", "ASSESSMENT", "method")

    return shape(individual).unionByName(shape(geomean))


def prior_bacteria_units(prior: DataFrame) -> DataFrame:
    """Units listed for E. coli last cycle, as trimmed upper-case codes."""
    bacteria = F.lower(strip_spaces(F.col("Pollutant"))).isin(*BACTERIA_POLLUTANTS)
    return prior.filter(bacteria).select(code_key(F.col("AU")).alias("_unit")).distinct()


def review_listing(final: DataFrame, prior: DataFrame, prior_bound: int | None = None) -> DataFrame:
    """Failing verdicts plus every verdict of a previously listed unit, tagged.

    One pass over the verdicts: each row carries both tags it earns and is
    exploded into one row per tag, so a verdict meeting both appears twice.
    `prior_bound` (the row count of the prior listing) decides whether its
    unit list is broadcast; without it the planner's size check decides.
    """
    units = prior_bacteria_units(prior).withColumn("_listed", F.lit(True))
    if prior_bound is not None:
        units = bounded_broadcast(units, prior_bound)
    flagged = final.join(units, code_key(final["AU"]) == units["_unit"], "left")
    tags = F.array_compact(F.array(
        F.when(F.col("ASSESSMENT") == FAIL, F.lit(FAILURE_TAG)),
        F.when(F.col("_listed"), F.lit(PRIOR_TAG)),
    ))
    return flagged.select(*final.columns, F.explode(tags).alias("QC_Type"))


def review_extract(detail: DataFrame, listing: DataFrame, order: Sequence[str],
                   unit_bound: int | None = None) -> DataFrame:
    """Detail rows of every listed unit (all its seasons), sorted for reading.

    `unit_bound` (at most the number of units) decides whether the listed
    units are broadcast to the detail rows.
    """
    units = listing.select("AU").distinct()
    if unit_bound is not None:
        units = bounded_broadcast(units, unit_bound)
    return detail.join(units, "AU", "left_semi").orderBy(*order)


def unit_status(final: DataFrame) -> DataFrame:
    """One status per unit: FAIL with any failure, else ATTAIN, else NOT_ASSESSED."""
    grouped = final.groupBy("AU").agg(
        F.count(F.lit(1)).alias("n_verdicts"),
        F.count_if(F.col("ASSESSMENT") == FAIL).alias("n_fail"),
        F.count_if(F.col("ASSESSMENT") == ATTAIN).alias("_attain"),
    )
    status = F.when(F.col("n_fail") > 0, FAIL).when(F.col("_attain") > 0, ATTAIN).otherwise(NOT_ASSESSED)
    return grouped.select("AU", "n_verdicts", "n_fail", status.alias("status"))


def change_vs_prior(final: DataFrame, prior: DataFrame) -> DataFrame:
    """Current failures against last cycle's listings, one row per unit."""
    current = final.groupBy(code_key(F.col("AU")).alias("AU")).agg(
        F.count(F.lit(1)).alias("_verdicts"), F.count_if(F.col("ASSESSMENT") == FAIL).alias("n_fail")
    )
    listed = prior_bacteria_units(prior).select(F.col("_unit").alias("AU"), F.lit(True).alias("listed"))
    both = current.join(listed, "AU", "full_outer").select(
        "AU",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("n_fail"), F.lit(0)).cast("long").alias("n_fail"),
        F.coalesce(F.col("_verdicts"), F.lit(0)).alias("_verdicts"),
    )
    status = (
        F.when((F.col("n_fail") > 0) & ~F.col("listed"), "NEW_FAILURE")
        .when(F.col("n_fail") > 0, "STILL_FAILING")
        .when(F.col("listed") & (F.col("_verdicts") > 0), "DELIST_CANDIDATE")
        .when(F.col("listed"), "NO_DATA")
    )
    return both.filter((F.col("n_fail") > 0) | F.col("listed")).select("AU", "listed", "n_fail", status.alias("status"))


def top_rates(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k pairings with the highest exceedance rates, ranked without gaps.

    `orderBy(...).limit(k)` runs as a per-partition top-k and a merge of k
    rows each, so ranking never moves the whole summary into one task.
    """
    order = [F.col("exceed_rate").desc(), F.col("n_exceed").desc(), F.col("bact_pairing").asc()]
    top = summary.filter(F.col("exceed_rate").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "bact_pairing", "n_sample", "n_exceed", "exceed_rate", "ASSESSMENT",
    )


VERDICT_KEY = ("AU", "Season", "SiteType", "ORW", "method")


def verdict_history(by_cycle: DataFrame) -> DataFrame:
    """Changes of each verdict key's assessment between successive cycles."""
    order = Window.partitionBy(*VERDICT_KEY).orderBy("cycle")
    steps = by_cycle.select(
        *VERDICT_KEY,
        F.lag("cycle").over(order).alias("cycle_from"),
        F.col("cycle").alias("cycle_to"),
        F.lag("ASSESSMENT").over(order).alias("assessment_from"),
        F.col("ASSESSMENT").alias("assessment_to"),
    )
    return steps.filter(F.col("cycle_from").isNotNull() & (F.col("assessment_from") != F.col("assessment_to")))
