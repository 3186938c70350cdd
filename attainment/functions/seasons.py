"""Season class and season instance of a sample date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attainment.rules import PRIMARY, SECONDARY, SECONDARY_WS, Rules


def month_day(date: Column) -> Column:
    """English month abbreviation and day without a leading zero, e.g. 'May-3'."""
    return F.date_format(date, "MMM-d")


def is_primary(date: Column, rules: Rules) -> Column:
    return F.month(date).between(rules.primary_first_month, rules.primary_last_month)


def season_class(date: Column, rules: Rules) -> Column:
    """PRIMARY from May to September, SECONDARY otherwise.

    Under the literal reading February 29 is missing from the day calendar and
    gets no season (NULL).
    """
    label = F.when(date.isNull(), F.lit(None)).when(is_primary(date, rules), PRIMARY).otherwise(SECONDARY)
    if not rules.leap_day_is_secondary:
        leap_day = (F.month(date) == 2) & (F.dayofmonth(date) == 29)
        label = F.when(leap_day, F.lit(None)).otherwise(label)
    return label


def season_instance(date: Column, rules: Rules, base_year: Column | None = None) -> Column:
    """Numbered season instance within the period of record.

    With n = year - year(period start) + 1: May-September is `Primary<n>`,
    January-April `Secondary<n>`, October-December `Secondary<n+1>`, so a
    secondary season runs across the year end.
    """
    start = base_year if base_year is not None else F.lit(rules.por_start.year)
    n = F.year(date) - start + 1
    month = F.month(date)
    return (
        F.when(date.isNull(), F.lit(None))
        .when(is_primary(date, rules), F.concat(F.lit("Primary"), n.cast("string")))
        .when(month < rules.primary_first_month, F.concat(F.lit("Secondary"), n.cast("string")))
        .otherwise(F.concat(F.lit("Secondary"), (n + 1).cast("string")))
    )


def small_watershed(season: Column, site_type: Column, ws_sqmi: Column, rules: Rules) -> Column:
    """Primary-season stream samples from small watersheds move to SECONDARY_WS.

    A NULL watershed size leaves the class unchanged.
    """
    moved = (season == PRIMARY) & (site_type == rules.river_type) & (ws_sqmi < rules.small_watershed_sqmi)
    return F.when(F.coalesce(moved, F.lit(False)), F.lit(SECONDARY_WS)).otherwise(season)
