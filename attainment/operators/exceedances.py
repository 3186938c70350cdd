"""Exceedances over all years: contamination episodes, and units that exceed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.functions.limits import individual_limit
from attainment.operators.samples import extract_samples, parse_dates
from attainment.operators.tagging import tag_seasons
from attainment.rules import Rules

EPISODE_GAP_DAYS = 30


def limited_samples(results: DataFrame, sites: DataFrame, units: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Samples of any year with a readable date, a value and a limit: AU, SiteID, ID, date, value, exceeds."""
    dated = parse_dates(extract_samples(results, sites, units, rules)).filter("CollectionDate IS NOT NULL AND ResultValue IS NOT NULL")
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    return tag_seasons(dated, rules, with_instance=False).filter(limit.isNotNull()).select(
        "AU", "SiteID", "ID", F.col("CollectionDate").alias("date"), F.col("ResultValue").alias("value"),
        (F.col("ResultValue") > limit).alias("exceeds"))


def episodes(exceedances: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Exceedances of a unit joined to episodes while successive dates are at most `gap_days` apart.

    Episodes are found on the unit's days, which the calendar bounds; the
    exceedances themselves are only grouped.
    """
    by_day = Window.partitionBy("AU").orderBy("date")
    days = exceedances.select("AU", "date").distinct()
    starts = F.coalesce(F.datediff("date", F.lag("date").over(by_day)) > gap_days, F.lit(True))
    first = F.last(F.when(F.col("_starts"), F.col("date")), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("_starts", starts).select("AU", "date", first.alias("first_date"))
    # A result has a row for each type of its station; a result of one unit counts once.
    return (exceedances.groupBy("AU", "date", "SiteID", "ID").agg(F.max("value").alias("value"))
            .groupBy("AU", "date", "SiteID").agg(F.count(F.lit(1)).alias("_n"), F.max("value").alias("_peak"))
            .join(days, ["AU", "date"]).groupBy("AU", "first_date")
            .agg(F.max("date").alias("last_date"), F.sum("_n").alias("n_exceed"), F.count_distinct("SiteID").alias("n_stations"),
                 F.max("_peak").alias("peak_value")))


def _watershed(unit: F.Column) -> F.Column:
    """The unit's code up to the second '_'; NULL with fewer."""
    return F.when(F.size(F.split(unit, "_")) > 2, F.substring_index(unit, "_", 2))


def co_exceedances(samples: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of units of one watershed: weeks that both sampled, and in which one or both exceeded.

    Stations listed for both units say nothing about a common source and are
    left out of their pair: the week's stations are counted per unit, and those
    that the pair shares are subtracted.
    """
    stations = (samples.withColumn("watershed", _watershed(F.col("AU"))).filter("watershed IS NOT NULL")
                .groupBy("watershed", "AU", F.date_trunc("week", "date").cast("date").alias("week"), "SiteID")
                .agg(F.max("exceeds").cast("int").alias("exceeds")))
    weeks = stations.groupBy("watershed", "AU", "week").agg(F.count(F.lit(1)).alias("n"), F.sum("exceeds").alias("x"))
    side = lambda table, k: table.select("watershed", "week", *[F.col(c).alias(f"{name}_{k}") for c, name in (("AU", "au"), ("n", "n"), ("x", "x"))])
    pairs = side(weeks, 1).join(side(weeks, 2), ["watershed", "week"]).filter("au_1 < au_2").drop("watershed")
    listed = units.select("AU", F.col("StationID").alias("SiteID"), _watershed(F.col("AU")).alias("_area")).distinct()
    shared = (listed.withColumnRenamed("AU", "au_1").join(listed.withColumnRenamed("AU", "au_2"), ["SiteID", "_area"])
              .filter("au_1 < au_2").select("au_1", "au_2", "SiteID"))
    parts = ("n1", "x1", "n2", "x2")

    def seen(k: int) -> DataFrame:
        """What the shared stations add to unit k of their pair."""
        own = stations.select(F.col("AU").alias(f"au_{k}"), "SiteID", "week", F.lit(1).alias(f"n{k}"), F.col("exceeds").alias(f"x{k}"))
        found = shared.join(own, [f"au_{k}", "SiteID"])
        return found.select("au_1", "au_2", "week", *[F.col(c) if c in own.columns else F.lit(0).alias(c) for c in parts])

    common = seen(1).unionAll(seen(2)).groupBy("au_1", "au_2", "week").agg(*[F.sum(c).alias(f"_{c}") for c in parts])
    left = lambda c, k: F.col(f"{c}_{k}") - F.coalesce(f"_{c}{k}", F.lit(0)) > 0
    both = (pairs.join(common, ["au_1", "au_2", "week"], "left").filter(left("n", 1) & left("n", 2))
            .select("au_1", "au_2", left("x", 1).alias("x1"), left("x", 2).alias("x2")))
    counted = both.groupBy("au_1", "au_2").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.count_if("x1").alias("n_exceed_1"), F.count_if("x2").alias("n_exceed_2"),
        F.count_if(F.col("x1") & F.col("x2")).alias("n_exceed_both"))
    return counted.withColumn("expected_both", F.col("n_exceed_1") * F.col("n_exceed_2") / F.col("n_weeks"))
