"""Whole assessment runs: the current cycle, the legacy cycle, every cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.operators import geomean as gm
from attainment.operators import individual as ind
from attainment.operators import samples as smp
from attainment.operators import verdicts as vd
from attainment.operators.joins import bounded_broadcast
from attainment.operators.tagging import tag_seasons
from attainment.plans.individual import SUMMARY_COLUMNS, summary
from attainment.plans.inputs import Inputs
from attainment.plans.reports import final_verdicts, gm_extract, is_extract, listing
from attainment.rules import Rules
from attainment.sources.reports import read_table, write_csv_checked, write_table, write_table_checked
from attainment.sources.versioned import VersionedBuckets
from attainment.sources.workspace import ensure_checkpoint_dir, run_dir

CYCLE_SCOPE = ("cycle",)


def write_reports(final: DataFrame, is_summary: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the assessments and IS summary reports in key order; return them as read back."""
    assessments = write_csv_checked(final.orderBy(*vd.VERDICT_KEY), f"{folder}/verdicts")
    summary_back = write_csv_checked(is_summary.orderBy("bact_pairing"), f"{folder}/is_summary")
    return assessments, summary_back


def current_cycle_assessment(spark: SparkSession, base: str) -> DataFrame:
    """Raw results to stacked IS and GM verdicts, with both reports written and checked.

    The verdicts are checkpointed once, so writing, checking and returning
    them do not repeat the assessment.
    """
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, base)
    final = final_verdicts(inputs).checkpoint(eager=True)
    is_summary = summary(inputs).checkpoint(eager=True)
    write_reports(final, is_summary, run_dir(spark, "current_cycle"))
    return final


def _legacy_tiebreak() -> list[Column]:
    return [F.col("RecordID").asc_nulls_last(), F.col("ResultValue").asc()]


def legacy_samples(legacy: DataFrame, failures: DataFrame) -> DataFrame:
    """Legacy rows bound, cleaned, QC-excluded and ready for both methods."""
    cleaned = smp.normalize_legacy(legacy).withColumn("ResultValue", smp.nan_to_null("ResultValue"))
    kept = smp.exclude_failed_units(cleaned, failures)
    return kept.filter(F.col("CollectionDate").isNotNull() & F.col("ResultValue").isNotNull())


def legacy_verdicts(samples: DataFrame, rules: Rules = Rules()) -> tuple[DataFrame, DataFrame]:
    """Final verdicts and IS summary of the legacy rows (no period filter).

    Season instances are numbered by calendar year, so a secondary season
    runs from October into the next April.
    """
    year_one = F.lit(1)
    tagged = tag_seasons(samples, rules, base_year=year_one)
    tagged_gm = tag_seasons(samples, rules, small_watershed_override=False, with_instance=False)
    individual = ind.summarize_individual(tagged, rules)
    geomean = gm.assess_geomean(gm.geomean_samples(tagged_gm, rules), rules, tiebreak=_legacy_tiebreak())
    individual_verdicts = individual.select(*ind.PAIRING_KEY, "ASSESSMENT", F.lit("IS").alias("method"))
    return vd.stack_verdicts(individual_verdicts, geomean), individual.select(*SUMMARY_COLUMNS)


def legacy_cycle_assessment(spark: SparkSession, base: str) -> DataFrame:
    """The older cycle's assessment from the pre-joined positional table."""
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, base)
    samples = legacy_samples(inputs.legacy, inputs.table("qc_failures"))
    final, is_summary = legacy_verdicts(samples, inputs.rules)
    final = final.checkpoint(eager=True)
    write_reports(final, is_summary.checkpoint(eager=True), run_dir(spark, "legacy_cycle"))
    return final


def period_years(cycles: DataFrame) -> int:
    """Calendar years that the cycles' periods touch, each cycle counted on its own."""
    return cycles.agg(F.sum(F.year("por_end") - F.year("por_start") + 1)).first()[0] or 0


def cycle_samples(samples: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each dated sample once per cycle whose period holds it.

    Cycles are expanded to (cycle, year) rows and joined on the sample's year,
    an equi-join against one row per cycle and year, then the period is
    checked exactly.
    """
    years = cycles.select(
        "cycle", "por_start", "por_end", F.explode(F.sequence(F.year("por_start"), F.year("por_end"))).alias("_year")
    )
    years = bounded_broadcast(years, period_years(cycles))
    dated = smp.parse_dates(samples).filter(F.col("CollectionDate").isNotNull())
    joined = dated.join(years, F.year(dated["CollectionDate"]) == years["_year"])
    return joined.filter(F.col("CollectionDate").between(F.col("por_start"), F.col("por_end"))).drop("_year")


def all_cycle_verdicts(inputs: Inputs, cycles: DataFrame) -> DataFrame:
    """Final verdicts of every cycle as one job, the cycle as a leading key."""
    rules = inputs.rules
    rows = cycle_samples(inputs.dated_samples, cycles)
    base_year = F.year("por_start")
    tagged = tag_seasons(rows, rules, base_year=base_year)
    tagged_gm = tag_seasons(rows, rules, small_watershed_override=False, with_instance=False)
    individual = ind.assess_individual(tagged, rules, scope=CYCLE_SCOPE)
    geomean = gm.assess_geomean(gm.geomean_samples(tagged_gm, rules), rules, scope=CYCLE_SCOPE)
    return vd.stack_verdicts(individual, geomean, scope=CYCLE_SCOPE)


def write_cycle_verdicts(verdicts: DataFrame, path: str, cycles: list[str] | None = None) -> None:
    """Replace the verdicts of the given cycles (all, if None); a cycle without verdicts becomes empty."""
    VersionedBuckets(verdicts.sparkSession, path).replace(verdicts.select("cycle", *vd.FINAL_COLUMNS), F.col("cycle"), cycles)


def read_cycle_verdicts(spark: SparkSession, path: str) -> DataFrame:
    return VersionedBuckets(spark, path).read()


def rerun_cycle(spark: SparkSession, base: str, cycle: str, path: str) -> DataFrame:
    """Recompute one cycle and replace only its rows in the verdict table."""
    inputs = Inputs(spark, base)
    cycles = inputs.table("assessment_cycles").filter(F.col("cycle") == cycle)
    write_cycle_verdicts(all_cycle_verdicts(inputs, cycles), path, [cycle])
    return read_cycle_verdicts(spark, path)


def multi_cycle_assessment(spark: SparkSession, base: str) -> DataFrame:
    """Every cycle's assessment with its own period, stacked by cycle."""
    inputs = Inputs(spark, base)
    cycles = inputs.table("assessment_cycles")
    path = run_dir(spark, "cycle_verdicts")
    write_cycle_verdicts(all_cycle_verdicts(inputs, cycles), path)
    return read_cycle_verdicts(spark, path)


def cycle_verdict_history(spark: SparkSession, base: str) -> DataFrame:
    """Verdict changes of each pairing and method between successive cycles."""
    inputs = Inputs(spark, base)
    cycles = inputs.table("assessment_cycles")
    return vd.verdict_history(all_cycle_verdicts(inputs, cycles))


def review_extract_export(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer listing, with the IS and GM extracts written and checked.

    Verdicts and extracts go over the same samples many times, so these are
    written once and read from there.
    """
    ensure_checkpoint_dir(spark)
    inputs, folder = Inputs(spark, base), run_dir(spark, "review")
    write_table(inputs.period, f"{folder}/samples")
    inputs.period = read_table(spark, f"{folder}/samples")
    listed = listing(inputs).checkpoint(eager=True)
    write_table_checked(is_extract(inputs, listed), f"{folder}/is_extract")
    write_table_checked(gm_extract(inputs, listed), f"{folder}/gm_extract")
    return listed
