"""Running IS tallies per pairing, kept current as deliveries stream in.

Each micro-batch writes, once, the change it makes to the tallies: plus the
contributions of incoming versions that win, minus those of the versions they
replace.  Only then is the batch merged into the current-results table.  The
tallies at any moment are the sum of the written changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainment.functions.limits import individual_limit
from attainment.operators.current import latest_versions
from attainment.operators.samples import extract_samples, with_sample_dates, within_period
from attainment.operators.tagging import tag_seasons
from attainment.rules import Rules
from attainment.sources.results_table import CurrentResultsTable
from attainment.streaming.deliveries import delivery_stream, run_until_caught_up
from attainment.streaming.state import batch_path, write_once


def tagged_rows(results: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules = Rules(),
                carry: Sequence[str] = ()) -> DataFrame:
    """Assessable IS rows (period, seasons, non-NULL value) of the given results."""
    tagged = tag_seasons(within_period(extract_samples(results, sites, units, rules, carry), rules), rules)
    return tagged.filter(F.col("ResultValue").isNotNull())


def contributions(results: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules, sign: int) -> DataFrame:
    """Signed sample and exceedance counts per pairing of the given results."""
    rows = tagged_rows(results, sites, units, rules)
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    return rows.groupBy("bact_pairing").agg(
        (F.count(F.lit(1)) * sign).alias("d_sample"),
        (F.count_if(F.col("ResultValue") > limit) * sign).alias("d_exceed"),
        F.max(limit.isNotNull().cast("int")).alias("has_limit"),
    )


def winners_and_replaced(table: CurrentResultsTable, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incoming versions that win, and the current versions they replace, all with parsed dates."""
    incoming = latest_versions(with_sample_dates(batch))
    if not table.exists():
        return incoming, incoming.filter(F.lit(False))
    existing = with_sample_dates(table.touched_by(incoming))
    known = existing.join(incoming.select("ID"), "ID", "left_semi")
    prior = known.select("ID", F.col("LoadedAt").alias("_held"))
    winners = incoming.join(prior, "ID", "left").filter(
        F.col("_held").isNull() | (F.col("LoadedAt") > F.col("_held"))
    ).drop("_held")
    replaced = known.join(winners.select("ID"), "ID", "left_semi")
    return winners, replaced


def tally_changes(winners: DataFrame, replaced: DataFrame, sites: DataFrame, units: DataFrame,
                  rules: Rules = Rules()) -> DataFrame:
    plus = contributions(winners, sites, units, rules, 1)
    minus = contributions(replaced, sites, units, rules, -1)
    return plus.unionByName(minus)


def read_tallies(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current tallies: the written changes summed per pairing."""
    changes = spark.read.parquet(changes_path)
    summed = changes.groupBy("bact_pairing").agg(
        F.sum("d_sample").alias("n_sample"), F.sum("d_exceed").alias("_exceed"), F.max("has_limit").alias("_limit")
    )
    return summed.filter(F.col("n_sample") > 0).select(
        "bact_pairing", "n_sample",
        F.when(F.col("_limit") == 1, F.col("_exceed")).otherwise(F.lit(None).cast("long")).alias("n_exceed"),
    )


def run_tallies(spark: SparkSession, source: str, sites: DataFrame, units: DataFrame, folder: str,
                rules: Rules = Rules(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery under `source`; return the tallies."""
    table = CurrentResultsTable(spark, f"{folder}/current_results")
    changes_path = f"{folder}/tally_changes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners, replaced = winners_and_replaced(table, batch)
        write_once(tally_changes(winners, replaced, sites, units, rules), batch_path(changes_path, batch_id))
        table.merge(batch)

    stream = delivery_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream, apply, f"{folder}/_checkpoint")
    return read_tallies(spark, changes_path)
