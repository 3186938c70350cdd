"""Geometric-mean (GM) method: rolling 30-day means per sample.

Lakes and outstanding-resource waters fail when any rolling geometric mean of
a dense 30-day stretch reaches the limit.  Each sample anchors one window
covering the 31 calendar days ending on its date.

Skew-safe design: samples are first reduced to one row per pairing and day
holding mergeable parts (count, zeros, positives, sum of logs).  The range
frame, the four-back lag and the density check all run over that daily table,
whose size per pairing is bounded by the calendar, not by the sample count.
Verdicts need nothing else.  Per-sample outputs are joined back on (pairing,
day), so even a pairing holding a third of all samples is spread over its days
instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainment.functions.geomean import from_parts, part_aggs, positive_flag, positive_log, zero_flag
from attainment.functions.limits import geomean_eligible, geomean_limit
from attainment.operators.tagging import PAIRING_KEY, pairing_text
from attainment.rules import ATTAIN, FAIL, Rules

DATE = "CollectionDate"
# Rows of one pairing that a task handles together where a mean covers a fixed number of rows.
CHUNK_ROWS = 100_000


def _tiebreak(order: Sequence[Column] | None) -> list[Column]:
    """Order of same-day samples: result ID unless the caller names another."""
    return list(order) if order else [F.col("ID").asc()]


def geomean_samples(tagged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """GM samples: tagged rows (no small-watershed change), NULL results dropped."""
    return tagged.filter(F.col("ResultValue").isNotNull()) if rules.drop_null_results else tagged


def _eligible(samples: DataFrame, rules: Rules) -> DataFrame:
    return samples.filter(geomean_eligible(F.col("SiteType"), F.col("ORW"), rules))


def geomean_groups(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Lake or ORW pairings with at least the minimum number of samples."""
    counts = _eligible(samples, rules).groupBy(*scope, *PAIRING_KEY).agg(F.count(F.lit(1)).alias("n_sample"))
    return counts.filter(F.col("n_sample") >= rules.gm_min_samples).select(
        *scope, pairing_text(*PAIRING_KEY).alias("bact_pairing"), "n_sample"
    )


def undersampled_groups(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Other pairings (known type, not a lake, ORW known and not 'Y') under the minimum."""
    other = samples.filter(
        F.col("SiteType").isNotNull()
        & ~F.col("SiteType").isin(*rules.gm_lake_types)
        & F.col("ORW").isNotNull()
        & (F.col("ORW") != "Y")
    )
    counts = other.groupBy(*scope, *PAIRING_KEY).agg(F.count(F.lit(1)).alias("n_sample"))
    return counts.filter(F.col("n_sample") < rules.gm_min_samples).select(
        *scope, pairing_text(*PAIRING_KEY).alias("bact_pairing"), "n_sample"
    )


def _day_number() -> Column:
    return F.unix_date(F.col(DATE))


def daily_parts(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per pairing and day: sample count and geometric-mean parts."""
    value = F.col("ResultValue")
    return samples.groupBy(*keys, DATE).agg(F.count(F.lit(1)).alias("_n"), *part_aggs(value, "_d"))


def _range_sums(daily: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Day table with `_day` and the 31-day range sums of count and mean parts."""
    order = Window.partitionBy(*keys).orderBy("_day")
    recent = order.rangeBetween(-rules.gm_window_days, 0)
    return daily.withColumn("_day", _day_number()).select(
        "*",
        F.sum("_n").over(recent).alias("n_in_window"),
        F.sum("_dn_zero").over(recent).alias("_wz"),
        F.sum("_dn_pos").over(recent).alias("_wp"),
        F.sum("_dsum_log").over(recent).alias("_wl"),
    )


def _windowed_days(daily: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Range sums plus running sums before each day and the previous sample days."""
    order = Window.partitionBy(*keys).orderBy("_day")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = {"_cb": "_n", "_bz": "_dn_zero", "_bp": "_dn_pos", "_bl": "_dsum_log"}
    days = _range_sums(daily, keys, rules).withColumns(
        {name: F.coalesce(F.sum(part).over(before), F.lit(0)) for name, part in running.items()})
    back = rules.gm_dense_samples - 1
    lags = []
    for i in range(1, back + 1):
        lags += [F.lag(DATE, i).over(order).alias(f"_d{i}"), F.lag("_cb", i).over(order).alias(f"_cb{i}")]
    dense = F.max((F.col("n_in_window") >= rules.gm_dense_samples).cast("int")).over(Window.partitionBy(*keys))
    return days.select("*", *lags, dense.alias("_dense"))


def _lag_days(rules: Rules) -> Column:
    """Days back to the sample four positions earlier, from the day table."""
    back = rules.gm_dense_samples - 1
    target = F.col("_cb") + F.col("_r") - back
    earlier = F.when(target < 0, F.lit(None).cast("date")).when(F.col("_cb") <= target, F.col(DATE))
    for i in range(1, back + 1):
        earlier = earlier.when(F.col(f"_cb{i}") <= target, F.col(f"_d{i}"))
    return F.datediff(F.col(DATE), earlier)


def span_rows(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = (),
              tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """Rows of dense eligible pairings with `lag` and internal window columns.

    Rows are ordered by date, then `tiebreak`, within each pairing; `lag` is
    the day span from the sample four positions earlier (NULL for the first
    four).  A pairing stays only when some lag is within the window length,
    which is exactly when some day's 30-day window holds five samples.
    """
    keys = [*scope, "bact_pairing"]
    rows = _eligible(samples, rules)
    within_day = Window.partitionBy(*keys, DATE).orderBy(*_tiebreak(tiebreak))
    ranked = rows.withColumn("_r", F.row_number().over(within_day) - 1)
    days = _windowed_days(daily_parts(rows, keys), keys, rules).filter(F.col("_dense") == 1)
    joined = ranked.join(days, [*keys, DATE], "inner")
    return joined.withColumn("lag", _lag_days(rules))


SPAN_COLUMNS = (
    "AU", "SiteID", "SiteType", "CollectionDate", "Parameter", "ResultValue", "WS_SQMI", "ORW", "ID", "Usability",
    "month_num", "month_day", "bact_season", "bact_pairing", "lag",
)


def rolling_geomean(spans: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Adds `roll_geo`: the 31-day geometric mean where lag is within the window."""
    mean = from_parts(F.col("_wz"), F.col("_wp"), F.col("_wl"), rules.round_digits)
    return spans.withColumn("roll_geo", F.when(F.col("lag") <= rules.gm_window_days, mean))


def fixed_rolling_geomean(spans: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Adds `roll_geo_5`: the mean of exactly this row and the four before it.

    Positions are cut into chunks, so a busy pairing is spread over many
    tasks; the last four rows of a chunk also go to the next one.
    """
    back = rules.gm_dense_samples - 1
    position, value = F.col("_position"), F.col("ResultValue")
    own = F.floor(position / CHUNK_ROWS)
    placed = spans.withColumn("_position", F.col("_cb") + F.col("_r")).withColumn(
        "_chunk", F.explode(F.sequence(own, F.floor((position + back) / CHUNK_ROWS))))
    latest = Window.partitionBy(*scope, "bact_pairing", "_chunk").orderBy("_position").rowsBetween(-back, 0)
    mean = from_parts(F.sum(zero_flag(value)).over(latest), F.sum(positive_flag(value)).over(latest),
                      F.sum(positive_log(value)).over(latest), rules.round_digits)
    rolled = placed.withColumn("roll_geo_5", F.when(F.col("lag") <= rules.gm_window_days, mean))
    return rolled.filter(F.col("_chunk") == own)


def literal_rolling_geomean(spans: DataFrame, rules: Rules, scope: Sequence[str] = (),
                            tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """The literal rolling mean: a row window whose width counts every pairing.

    For a row with lag within the window, the width is the number of kept
    samples of all pairings dated in its 31-day window; the mean covers that
    many rows of its own pairing ending at it, NULL when fewer precede.  Built
    from prefix sums over positions, so the variable width needs only an
    equi-join on (pairing, position), never a range join.
    """
    keys = [*scope, "bact_pairing"]
    value = F.col("ResultValue")
    per_day = spans.groupBy(*scope, DATE).agg(F.count(F.lit(1)).alias("_all"))
    # One row per day of the period: the unscoped window covers the calendar, not the samples.
    scope_order = Window.partitionBy(*scope).orderBy("_day") if scope else Window.orderBy("_day")
    widths = per_day.withColumn("_day", _day_number()).select(
        *scope, DATE, F.sum("_all").over(scope_order.rangeBetween(-rules.gm_window_days, 0)).alias("_width")
    )
    in_day = Window.partitionBy(*keys, DATE).orderBy(*_tiebreak(tiebreak)).rowsBetween(Window.unboundedPreceding, 0)
    prefixed = (
        spans.withColumn("_pz", F.col("_bz") + F.sum(zero_flag(value)).over(in_day))
        .withColumn("_pp", F.col("_bp") + F.sum(positive_flag(value)).over(in_day))
        .withColumn("_pl", F.col("_bl") + F.sum(positive_log(value)).over(in_day))
        .withColumn("_pos", F.col("_cb") + F.col("_r"))
        .join(widths, [*scope, DATE], "inner")
    )
    anchors = prefixed.select(
        *keys, F.col("_pos").alias("_start"), F.col("_pz").alias("_sz"), F.col("_pp").alias("_sp"),
        F.col("_pl").alias("_sl"),
    )
    located = prefixed.withColumn("_start", F.col("_pos") - F.col("_width")).join(anchors, [*keys, "_start"], "left")
    first = F.col("_start") == -1
    mean = from_parts(
        F.col("_pz") - F.when(first, 0).otherwise(F.col("_sz")),
        F.col("_pp") - F.when(first, 0).otherwise(F.col("_sp")),
        F.col("_pl") - F.when(first, 0.0).otherwise(F.col("_sl")),
        rules.round_digits,
    )
    enough = (F.col("_start") >= -1) & (F.col("_width") >= 1)
    return located.withColumn("roll_geo", F.when((F.col("lag") <= rules.gm_window_days) & enough, mean))


def window_verdicts(rolled: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """FAIL when the rounded mean reaches its season's limit, ATTAIN below, else NULL."""
    limit = geomean_limit(F.col("bact_season"), rules)
    verdict = (
        F.when(F.col("roll_geo").isNull() | limit.isNull(), F.lit(None).cast("string"))
        .when(F.col("roll_geo") >= limit, FAIL)
        .otherwise(ATTAIN)
    )
    return rolled.withColumn("window_verdict", verdict)


def rollup_verdicts(verdicts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per pairing: FAIL if any window fails, ATTAIN if only passing windows."""
    judged = verdicts.filter(F.col("window_verdict").isNotNull())
    grouped = judged.groupBy(*scope, *PAIRING_KEY).agg(F.count_if(F.col("window_verdict") == FAIL).alias("_fails"))
    return grouped.select(
        *scope, *PAIRING_KEY, pairing_text(*PAIRING_KEY).alias("bact_pairing"),
        F.when(F.col("_fails") > 0, FAIL).otherwise(ATTAIN).alias("ASSESSMENT"), F.lit("GM").alias("method"),
    )


def _day_windows(samples: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Every sample day of the eligible pairings with its window's mean and verdict."""
    daily = daily_parts(_eligible(samples, rules), [*keys, *PAIRING_KEY])
    mean = from_parts(F.col("_wz"), F.col("_wp"), F.col("_wl"), rules.round_digits)
    dense = F.col("n_in_window") >= rules.gm_dense_samples
    return window_verdicts(_range_sums(daily, keys, rules).withColumn("roll_geo", F.when(dense, mean)), rules)


def day_verdicts(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Window verdicts at day level, without touching individual samples.

    A sample has lag within the window exactly when its day's 31-day window
    holds at least five samples, and all samples of a day share one window,
    so the per-sample verdicts of a day are this day's verdict.
    """
    days = _day_windows(samples, [*scope, "bact_pairing"], rules)
    return days.filter(F.col("n_in_window") >= rules.gm_dense_samples)


def judged_days(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Sample days that lie in some window with a verdict: their samples decide verdicts."""
    ahead = Window.partitionBy("bact_pairing").orderBy("_day").rangeBetween(0, rules.gm_window_days)
    days = _day_windows(samples, ["bact_pairing"], rules)
    judged = F.count("window_verdict").over(ahead)
    return days.withColumn("_judged", judged).filter("_judged > 0").select("bact_pairing", DATE).distinct()


def exceedance_days(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Calendar days covered by each pairing's failing windows, overlaps counted once.

    Each failing day adds its window's days since the failing day before it,
    so the covered days are never listed.
    """
    failing = day_verdicts(samples, rules).filter(F.col("window_verdict") == FAIL)
    before = F.lag(DATE).over(Window.partitionBy("bact_pairing").orderBy(DATE))
    width = F.lit(rules.gm_window_days + 1)
    added = failing.select("bact_pairing", F.least(width, F.coalesce(F.datediff(DATE, before), width)).alias("_added"))
    return added.groupBy("bact_pairing").agg(F.sum("_added").alias("exceedance_days"))


def assess_geomean(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = (),
                   tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """GM verdict per pairing; pairings without any window verdict get no row.

    The intended reading needs only the day table; the literal reading's
    width depends on sample positions and takes the per-sample path.
    """
    if rules.gm_width_within_pairing:
        return rollup_verdicts(day_verdicts(samples, rules, scope), scope)
    spans = span_rows(samples, rules, scope, tiebreak)
    rolled = literal_rolling_geomean(spans, rules, scope, tiebreak)
    return rollup_verdicts(window_verdicts(rolled, rules), scope)


def failing_windows(verdicts: DataFrame) -> DataFrame:
    """Each failing window with its end sample, sample count and mean."""
    return verdicts.filter(F.col("window_verdict") == FAIL).select(
        "bact_pairing", "ID", DATE, F.col("n_in_window").cast("long").alias("n_in_window"), "roll_geo"
    )


def calendar_day_windows(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Means for every calendar day from a pairing's first to last sample.

    Days come from `sequence` over each eligible pairing's span, so the row
    count is bounded by pairings x days in the period.
    """
    keys = [*scope, "bact_pairing", "bact_season"]
    rows = _eligible(samples, rules)
    counted = Window.partitionBy(*keys)
    daily = daily_parts(rows, keys).withColumn("_total", F.sum("_n").over(counted)).filter(
        F.col("_total") >= rules.gm_min_samples
    )
    spans = daily.groupBy(*keys).agg(F.min(DATE).alias("_first"), F.max(DATE).alias("_last"))
    days = spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias(DATE))
    filled = days.join(daily.drop("_total"), [*keys, DATE], "left").na.fill(
        0, subset=["_n", "_dn_zero", "_dn_pos"]
    ).na.fill(0.0, subset=["_dsum_log"])
    order = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-rules.gm_window_days, 0)
    windows = filled.withColumn("_day", _day_number()).select(
        *keys,
        F.col(DATE).alias("window_end"),
        F.sum("_n").over(order).alias("n_in_window"),
        F.sum("_dn_zero").over(order).alias("_wz"),
        F.sum("_dn_pos").over(order).alias("_wp"),
        F.sum("_dsum_log").over(order).alias("_wl"),
    ).filter(F.col("n_in_window") >= rules.gm_dense_samples)
    mean = from_parts(F.col("_wz"), F.col("_wp"), F.col("_wl"), rules.round_digits)
    limit = geomean_limit(F.col("bact_season"), rules)
    return windows.select(
        *scope, "bact_pairing", "window_end", F.col("n_in_window").cast("long").alias("n_in_window"),
        mean.alias("roll_geo"),
        F.when(mean >= limit, FAIL).otherwise(ATTAIN).alias("window_verdict"),
    )


def pairing_geomean(samples: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Overall geometric mean, count and range per pairing of any type."""
    value = F.col("ResultValue")
    grouped = samples.groupBy(*scope, *PAIRING_KEY).agg(
        F.count(F.lit(1)).alias("n_sample"), *part_aggs(value, "_g"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
    )
    return grouped.select(
        *scope, pairing_text(*PAIRING_KEY).alias("bact_pairing"), "n_sample",
        from_parts(F.col("_gn_zero"), F.col("_gn_pos"), F.col("_gsum_log"), rules.round_digits).alias("geo_mean"),
        "min_value", "max_value",
    )
