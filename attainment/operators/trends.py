"""Long-term changes of E. coli levels: steady trends, and the month of the largest shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainment.rules import Rules


def monthly_medians(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Median value per unit, calendar month and year.

    Samples are first counted per distinct value, and the middle is found from
    running counts, so a busy unit's samples are never gathered in memory.
    """
    group = ("AU", "month", "year")
    counts = samples.groupBy(
        "AU", F.month("CollectionDate").alias("month"), F.year("CollectionDate").alias("year"), "ResultValue"
    ).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*group).orderBy("ResultValue"))
    total = F.sum("_n").over(Window.partitionBy(*group))
    placed = counts.select(*group, "ResultValue", upto.alias("_upto"), total.alias("_total"))
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col("ResultValue")))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_total"), F.col("ResultValue")))
    return placed.groupBy(*group).agg(F.round((lower + upper) / 2, rules.round_digits).alias("level"))


def _middle(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(sorted_values, low) + F.get(sorted_values, high)) / 2


def seasonal_trend(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Seasonal Kendall test per unit, with calendar months as seasons.

    `samples` holds each result once per unit, dated and with a value.  Each
    month's level is compared with the same month of every earlier year.  A
    unit has at most one level per month and year, so its comparisons are
    bounded by the calendar.  Units without a comparison get no row.
    """
    month = Window.partitionBy("AU", "month")
    earlier = F.collect_list(F.struct("year", "level")).over(
        month.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
    n, ties = F.count(F.lit(1)).over(month), F.count(F.lit(1)).over(Window.partitionBy("AU", "month", "level"))
    # A month's n(n-1)(2n+5), less t(t-1)(2t+5) for each group of t equal levels, spread over its rows.
    spread = (n - 1) * (2 * n + 5) - (ties - 1) * (2 * ties + 5)
    levels = monthly_medians(samples, rules).select("AU", "year", "level", earlier.alias("_earlier"), spread.alias("_spread"))
    slopes = F.transform("_earlier", lambda e: (F.col("level") - e["level"]) / (F.col("year") - e["year"]))
    units = levels.groupBy("AU").agg(
        F.array_sort(F.flatten(F.collect_list(slopes))).alias("_slopes"), (F.sum("_spread") / 18).alias("_variance")
    ).filter(F.size("_slopes") > 0)
    rising = F.size(F.filter("_slopes", lambda s: s > 0))
    falling = F.size(F.filter("_slopes", lambda s: s < 0))
    score = (rising - falling).cast("long")
    return units.select(
        "AU", F.size("_slopes").cast("long").alias("n_pairs"), score.alias("kendall_s"),
        F.round(_middle(F.col("_slopes")), rules.round_digits).alias("slope"),
        F.when(score == 0, 0.0).otherwise((score - F.signum(score)) / F.sqrt("_variance")).alias("z"),
    )


def level_shift(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Pettitt test per unit: the month from which its levels differ most from those before.

    Levels are taken relative to their calendar month's median, so the season
    does not count as a shift.  A level's comparisons with all others follow
    from its rank, and their running sum is the test's statistic, so no pairs
    are formed.  Units without two levels of one calendar month get no row.
    """
    month = Window.partitionBy("AU", "month")
    # The middle one or two levels of a calendar month; a unit has one per year.
    order, size = F.row_number().over(month.orderBy("level", "year")), F.count(F.lit(1)).over(month)
    placed = monthly_medians(samples, rules).withColumns({"_order": order, "_size": size}).filter("_size > 1")
    middle = F.avg(F.when(F.col("_order").isin(F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1), F.col("level"))).over(month)
    levels = placed.select("AU", F.make_date("year", "month", F.lit(1)).alias("date"),
                           (F.round(F.col("level") - middle, rules.round_digits) + F.lit(0.0)).alias("level"))
    unit = Window.partitionBy("AU")
    larger_less_smaller = F.rank().over(unit.orderBy(F.col("level").desc())) - F.rank().over(unit.orderBy("level"))
    by_date = unit.orderBy("date")
    steps = (levels.withColumns({"_step": larger_less_smaller, "n_months": F.count(F.lit(1)).over(unit)})
             .withColumns({"u": F.sum("_step").over(by_date.rowsBetween(Window.unboundedPreceding, 0)), "shift_month": F.lead("date").over(by_date)})
             .filter("shift_month IS NOT NULL"))
    best = F.max_by(F.struct("shift_month", "u", "n_months"), F.struct(F.abs("u"), -F.unix_date("shift_month")))
    n, u = F.col("best.n_months").cast("double"), F.col("best.u")
    return steps.groupBy("AU").agg(best.alias("best")).select(
        "AU", "best.n_months", "best.shift_month", "best.u",
        F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value"))
