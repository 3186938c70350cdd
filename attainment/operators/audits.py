"""Data-quality audits of the raw export and the lookups.

All are grouped aggregates with partial (map-side) aggregation, so a station
holding a large share of the rows adds work to its tasks but never moves its
rows through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.functions.dates import parse_sample_date, utc_date
from attainment.functions.limits import individual_limit
from attainment.functions.text import squash_spaces
from attainment.operators.joins import join_lookup
from attainment.rules import LAKE_TYPES, RIVER, Rules

# Highest count the E. coli tray method reports; larger values are censored.
COUNTING_RANGE_MAX = 2419.6
# Parameter spellings that mean E. coli, after trimming, collapsing spaces and lower-casing.
ECOLI_SPELLINGS = ("escherichia coli", "e. coli")
METHOD_SITE_TYPES = (RIVER, *LAKE_TYPES)


def with_sample_date(results: DataFrame) -> DataFrame:
    return results.withColumn("_date", parse_sample_date(F.col("DateSampled")))


def station_inventory(current: DataFrame, rules: Rules = Rules()) -> DataFrame:
    dated = with_sample_date(current)
    return dated.groupBy("StationID", "Parameter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Usability") == rules.usable).alias("n_usable"),
        F.count_if(F.col("_date").isNull()).alias("n_bad_date"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )


def yearly_matrix(dated_samples: DataFrame, years: Iterable[int] = range(2012, 2025)) -> DataFrame:
    """Samples per unit and calendar year, one column per year, in one pass."""
    year = F.year("CollectionDate")
    return dated_samples.filter(F.col("CollectionDate").isNotNull()).groupBy("AU").agg(
        *[F.count_if(year == y).alias(f"y{y}") for y in years], F.count(F.lit(1)).alias("total")
    )


def any_ecoli_spelling() -> F.Column:
    """Results delivered under any spelling of E. coli."""
    return squash_spaces(F.col("Parameter")).isin(*ECOLI_SPELLINGS)


def spelling_audit(current: DataFrame, rules: Rules = Rules()) -> DataFrame:
    spelled = current.filter(any_ecoli_spelling())
    return spelled.groupBy("Parameter").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Usability") == rules.usable).alias("n_usable")
    ).withColumn("is_canonical", F.coalesce(F.col("Parameter") == rules.parameter, F.lit(False)))


def site_type_inventory(current: DataFrame, sites: DataFrame, rules: Rules = Rules()) -> DataFrame:
    per_station = current.filter(
        (F.col("Parameter") == rules.parameter) & (F.col("Usability") == rules.usable)
    ).groupBy("StationID").agg(F.count(F.lit(1)).alias("_results"))
    types = sites.select("StationID", "StationType").distinct()
    joined = types.join(per_station, "StationID", "left")
    return joined.groupBy("StationType").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.coalesce(F.sum("_results"), F.lit(0)).cast("long").alias("n_results"),
    ).withColumn("is_method_value", F.coalesce(F.col("StationType").isin(*METHOD_SITE_TYPES), F.lit(False)))


def metadata_conflicts(sites: DataFrame, units: DataFrame) -> DataFrame:
    types = sites.select("StationID", "StationType").distinct().groupBy("StationID").agg(
        F.count(F.lit(1)).alias("n_site_types")
    )
    aus = units.select("StationID", "AU").distinct().groupBy("StationID").agg(F.count(F.lit(1)).alias("n_aus"))
    both = types.join(aus, "StationID", "full_outer").na.fill(0, subset=["n_site_types", "n_aus"])
    return both.filter((F.col("n_site_types") > 1) | (F.col("n_aus") > 1)).select("StationID", "n_site_types", "n_aus")


def late_arrivals(current: DataFrame, min_delay_days: int = 180) -> DataFrame:
    dated = with_sample_date(current).filter(F.col("_date").isNotNull())
    delay = F.datediff(utc_date(F.col("LoadedAt")), F.col("_date"))
    return dated.withColumn("delay_days", delay).filter(F.col("delay_days") > min_delay_days).select(
        "ID", "StationID", "Parameter", F.col("_date").alias("sample_date"), "LoadedAt", "delay_days"
    )


def small_watershed_audit(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("bact_season") == "SECONDARY_WS").groupBy("AU", "SiteID").agg(
        F.count(F.lit(1)).alias("n_sample"), F.min("WS_SQMI").alias("min_ws_sqmi")
    )


def value_audit(current: DataFrame, rules: Rules = Rules(), counting_max: float = COUNTING_RANGE_MAX) -> DataFrame:
    value = F.col("Result")
    nan = F.isnan(value)
    grouped = current.filter(F.col("Parameter") == rules.parameter).groupBy("StationID").agg(
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(nan).alias("n_nan"),
        F.count_if(~nan & (value == 0)).alias("n_zero"),
        F.count_if(~nan & (value < 0)).alias("n_negative"),
        F.count_if(~nan & (value > counting_max)).alias("n_over_range"),
        F.count(F.lit(1)).alias("n_total"),
    )
    problems = F.col("n_null") + F.col("n_nan") + F.col("n_zero") + F.col("n_negative") + F.col("n_over_range")
    return grouped.filter(problems > 0)


def unparseable_dates(current: DataFrame) -> DataFrame:
    return with_sample_date(current).filter(F.col("_date").isNull()).select(
        "ID", "StationID", "DateSampled", "Parameter"
    )


def orphan_results(current: DataFrame, sites: DataFrame, units: DataFrame) -> DataFrame:
    """Results whose station is missing from either lookup table."""
    known_sites = sites.select("StationID").distinct().withColumn("_site", F.lit(True))
    known_units = units.select("StationID").distinct().withColumn("_unit", F.lit(True))
    with_sites = join_lookup(current.select("ID", "StationID"), known_sites, "StationID", "left")
    both = join_lookup(with_sites, known_units, "StationID", "left")
    flagged = both.select(
        "ID", "StationID", F.col("_site").isNull().alias("missing_site"), F.col("_unit").isNull().alias("missing_au")
    )
    return flagged.filter(F.col("missing_site") | F.col("missing_au"))


def duplicate_audit(results: DataFrame) -> DataFrame:
    """IDs on more than one row: copies versus revised versions.

    Rows sharing ID and LoadedAt are copies, so the distinct whole rows of an
    ID are its distinct LoadedAt values.  One shuffle on ID: versions are told
    apart in LoadedAt order, and the counts use the same partitioning.
    """
    before = F.lag("LoadedAt").over(Window.partitionBy("ID").orderBy("LoadedAt"))
    marked = results.select("ID", "LoadedAt", F.struct("Result", "Usability").alias("_values"),
                            (before.isNull() | (before < F.col("LoadedAt"))).alias("_new"))
    per_id = marked.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("_new").alias("n_versions"),
        F.min("_values").alias("_least"), F.max("_values").alias("_most"),
        F.min("LoadedAt").alias("first_loaded"), F.max("LoadedAt").alias("last_loaded"),
    )
    return per_id.filter(F.col("n_rows") > 1).select(
        "ID", "n_rows", "n_versions", (F.col("n_rows") - F.col("n_versions")).alias("n_exact_repeats"),
        (~F.col("_least").eqNullSafe(F.col("_most"))).alias("changed"), "first_loaded", "last_loaded",
    )


def monthly_profile(valid_tagged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    return valid_tagged.groupBy("AU", "month_num").agg(
        F.count(F.lit(1)).alias("n_sample"), F.count_if(F.col("ResultValue") > limit).alias("n_exceed")
    )


def result_quantiles(valid_tagged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per pairing from mergeable quantile sketches."""
    grouped = valid_tagged.groupBy("bact_pairing").agg(
        F.count(F.lit(1)).alias("n_sample"),
        F.percentile_approx("ResultValue", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select("bact_pairing", "n_sample", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sampled_days(period: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct sampling days per unit (HyperLogLog++), capped by the row count."""
    grouped = period.groupBy("AU").agg(
        F.count(F.lit(1)).alias("n_sample"),
        F.approx_count_distinct("CollectionDate", relative_error).alias("_days"),
    )
    return grouped.select("AU", "n_sample", F.least(F.col("_days"), F.col("n_sample")).cast("long").alias("approx_days"))


def migration_check(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Per station, legacy samples found again among the current results.

    `legacy` holds normalized legacy rows, `current` the E. coli results of the
    export.  Both sides are reduced to counts per (station, date, value), then
    per day, then per station, so no rows are paired and a busy station costs
    no more than its distinct values.
    """
    dated = with_sample_date(current)
    old = legacy.select("SiteID", F.col("CollectionDate").alias("_date"), F.col("ResultValue").alias("_value"),
                        F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    new = dated.select(F.col("StationID").alias("SiteID"), "_date", F.col("Result").alias("_value"),
                       F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    valued = old.unionByName(new).filter(
        F.col("_date").isNotNull() & F.col("_value").isNotNull() & ~F.isnan("_value")
    )
    values = valued.groupBy("SiteID", "_date", "_value").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    days = values.groupBy("SiteID", "_date").agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"),
        F.sum(F.least("_old", "_new")).alias("_matched"),
    )
    unmatched = F.col("_old") - F.col("_matched")
    stations = days.groupBy("SiteID").agg(
        F.sum("_old").alias("n_legacy"),
        F.sum("_matched").alias("n_matched"),
        F.sum(F.when(F.col("_new") > 0, unmatched).otherwise(0)).alias("n_same_day"),
        F.sum(F.when(F.col("_new") > 0, 0).otherwise(unmatched)).alias("n_missing"),
    )
    return stations.filter(F.col("n_legacy") > 0)
