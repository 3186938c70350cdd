"""Report jobs: the final assessment and the reviewer package."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.operators import geomean as gm
from attainment.operators import individual as ind
from attainment.operators import verdicts as vd
from attainment.operators.restatement import restated_verdicts
from attainment.operators.tagging import pairing_text
from attainment.plans import geomean as gm_plans
from attainment.plans.individual import TAGGED_COLUMNS, gated, summary
from attainment.plans.inputs import Inputs
from attainment.rules import FAIL
from attainment.sources.report_text import read_records, write_records
from attainment.sources.workspace import run_dir

IS_EXTRACT_ORDER = ("AU", "CollectionDate", "ID")
GM_EXTRACT_ORDER = ("CollectionDate", "ID")
# The current cycle's verdicts were published from what was loaded before this instant.
PUBLISHED_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def final_verdicts(inputs: Inputs) -> DataFrame:
    """IS and GM verdicts stacked, the pairing as four columns."""
    individual = ind.assess_individual(inputs.tagged, inputs.rules)
    geomean = gm.assess_geomean(gm_plans.samples(inputs), inputs.rules)
    return vd.stack_verdicts(individual, geomean)


def listing(inputs: Inputs) -> DataFrame:
    return vd.review_listing(final_verdicts(inputs), inputs.table("prior_listings"))


def final_assessment(spark: SparkSession, base: str) -> DataFrame:
    """IS and GM verdicts per pairing, stacked without reconciliation."""
    return final_verdicts(Inputs(spark, base))


def qc_listing(spark: SparkSession, base: str) -> DataFrame:
    """Failing verdicts and verdicts of previously listed units, tagged."""
    return listing(Inputs(spark, base))


def is_extract(inputs: Inputs, listed: DataFrame) -> DataFrame:
    rows = gated(inputs).select(*TAGGED_COLUMNS)
    return vd.review_extract(rows, listed, IS_EXTRACT_ORDER, unit_bound=inputs.unit_rows)


def gm_extract(inputs: Inputs, listed: DataFrame) -> DataFrame:
    rows = gm_plans.rolled(inputs).select(*gm_plans.ROLLED_COLUMNS)
    return vd.review_extract(rows, listed, GM_EXTRACT_ORDER, unit_bound=inputs.unit_rows)


def qc_is_extract(spark: SparkSession, base: str) -> DataFrame:
    """Gated IS rows of every listed unit, by unit, date and ID."""
    inputs = Inputs(spark, base)
    return is_extract(inputs, listing(inputs))


def qc_gm_extract(spark: SparkSession, base: str) -> DataFrame:
    """GM rows with lag and rolling mean of every listed unit, by date and ID."""
    inputs = Inputs(spark, base)
    return gm_extract(inputs, listing(inputs))


def au_overall_status(spark: SparkSession, base: str) -> DataFrame:
    """One overall status per unit from all its verdicts."""
    return vd.unit_status(final_verdicts(Inputs(spark, base)))


def verdict_change_vs_prior(spark: SparkSession, base: str) -> DataFrame:
    """New failures, continuing failures and delisting candidates against the prior list."""
    inputs = Inputs(spark, base)
    return vd.change_vs_prior(final_verdicts(inputs), inputs.table("prior_listings"))


def top_exceeding_aus(spark: SparkSession, base: str) -> DataFrame:
    """The ten IS pairings with the highest exceedance rates."""
    return vd.top_rates(summary(Inputs(spark, base)), 10)


def verdict_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts as published and as restated with all later deliveries."""
    inputs = Inputs(spark, base)
    return restated_verdicts(inputs.results, inputs.sites, inputs.units, PUBLISHED_AT, inputs.rules)


def assessment_report_files(spark: SparkSession, base: str) -> DataFrame:
    """Write both reports for readers, sorted and in plain decimals; returns their records."""
    inputs, folder = Inputs(spark, base), run_dir(spark, "report_files")
    part = F.when(F.col("method") == "IS", 1).when(F.col("ASSESSMENT") == FAIL, 2).otherwise(3)
    pairing = pairing_text("AU", "Season", "SiteType", "ORW")
    write_records(final_verdicts(inputs), [part, pairing], f"{folder}/assessments")
    write_records(summary(inputs), [F.col("bact_pairing")], f"{folder}/is_summary")
    reports = [read_records(spark, f"{folder}/{name}").select(F.lit(name).alias("report"), "record_no", "record")
               for name in ("assessments", "is_summary")]
    return reports[0].unionByName(reports[1])
