"""Geometric means that take a result marked `<` as "somewhere below this limit".

The share of results at each level is estimated from the highest level down: of
all that is left at or below a level, the part measured there stays, and results
marked `<` at that level pass on to what was found below it.  What no lower
level can take stays at the lowest limit, so the mean errs on the high side.

Samples are first counted per pairing and level.  Laboratory counts have few
distinct values, so the windows see a small table however many samples there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.operators.tagging import PAIRING_KEY, pairing_text
from attainment.rules import Rules

BELOW = "<"


def censored_geomean(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per pairing: n_sample, n_below (results marked `<`), share_below (the estimated share of
    results below everything measured), geo_mean, and geo_mean_at_limits, which takes limits for
    measured values.

    A measured zero makes both means 0.  Negative values, and limits that are not positive, count
    as samples only; a pairing with nothing else has no mean.  Results marked `>` count at their
    value, and without a mark `<` both means are equal.
    """
    marked = F.coalesce(F.col("Qualifier") == BELOW, F.lit(False))
    usable = (F.col("ResultValue") > 0) | ((F.col("ResultValue") == 0) & ~marked)
    levels = (samples.select(*PAIRING_KEY, marked.alias("marked"), F.when(usable, F.col("ResultValue")).alias("level"))
              .groupBy(*PAIRING_KEY, "level")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("marked").alias("below")))

    pairing = Window.partitionBy(*PAIRING_KEY)
    counted = F.when(F.col("level").isNotNull(), F.col("n")).otherwise(0)
    reached = levels.withColumn("left", F.when(F.col("level").isNotNull(), F.sum(counted).over(pairing.orderBy("level"))))
    measured = F.col("n") - F.col("below")
    passed_on = F.when(measured < F.col("left"), F.log1p(-measured / F.col("left")))
    higher = pairing.orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, -1)
    remaining = F.exp(F.coalesce(F.sum(passed_on).over(higher), F.lit(0.0)))
    lowest = F.col("n") == F.col("left")
    shares = reached.withColumn("remaining", remaining).withColumns({
        "share": F.col("remaining") * F.when(lowest, 1.0).otherwise(measured / F.col("left")),
        "share_below": F.when(lowest, F.col("remaining") * F.col("below") / F.col("n")),
    })

    def mean(log_mean):
        return F.when(F.count_if(F.col("level") == 0) > 0, 0.0).otherwise(F.round(F.exp(log_mean), rules.round_digits))

    log_level = F.when(F.col("level") > 0, F.ln("level"))
    return shares.groupBy(*PAIRING_KEY).agg(
        F.sum("n").alias("n_sample"),
        F.sum("below").alias("n_below"),
        F.round(F.sum("share_below"), rules.round_digits).alias("share_below"),
        mean(F.sum(F.col("share") * log_level)).alias("geo_mean"),
        mean(F.sum(F.col("n") * log_level) / F.sum(F.when(F.col("level") > 0, F.col("n")))).alias("geo_mean_at_limits"),
    ).select(pairing_text(*PAIRING_KEY).alias("bact_pairing"), "n_sample", "n_below", "share_below", "geo_mean", "geo_mean_at_limits")
