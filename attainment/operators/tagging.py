"""Season tagging of samples and the day-by-day season calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainment.functions.seasons import month_day, season_class, season_instance, small_watershed
from attainment.functions.text import null_safe_text
from attainment.rules import Rules

PAIRING_KEY = ("AU", "bact_season", "SiteType", "ORW")


def pairing_text(*columns: str) -> Column:
    """Hyphen-joined pairing key, each NULL part written 'NA'."""
    return F.concat_ws("-", *[null_safe_text(F.col(c)) for c in columns])


def tag_seasons(samples: DataFrame, rules: Rules = Rules(), small_watershed_override: bool = True,
                base_year: Column | None = None, with_instance: bool = True) -> DataFrame:
    """Add month_num, month_day, bact_season, bact_spec_season and bact_pairing.

    The small-watershed override belongs to the individual-sample method; the
    geometric-mean method tags without it and without season instances.
    `base_year` numbers instances per row (one period per assessment cycle).
    """
    date = F.col("CollectionDate")
    season = season_class(date, rules)
    if small_watershed_override:
        season = small_watershed(season, F.col("SiteType"), F.col("WS_SQMI"), rules)
    added = {"month_num": F.month(date), "month_day": month_day(date), "bact_season": season}
    if with_instance:
        added["bact_spec_season"] = season_instance(date, rules, base_year)
    tagged = samples.withColumns(added)
    return tagged.withColumn("bact_pairing", pairing_text(*PAIRING_KEY))


def season_calendar(cycles: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per cycle and day of its period: label, class and instance."""
    days = cycles.select(
        "cycle", F.year("por_start").alias("_base"), F.explode(F.sequence("por_start", "por_end")).alias("day")
    )
    daily_rules = rules if rules.leap_day_is_secondary else Rules()
    return days.select(
        "cycle",
        "day",
        month_day(F.col("day")).alias("month_day"),
        season_class(F.col("day"), daily_rules).alias("bact_season"),
        season_instance(F.col("day"), daily_rules, F.col("_base")).alias("bact_spec_season"),
    )
