"""Individual-sample (IS) method: gate, pooled counts, exceedance verdict.

A pairing fails when at least 25% of its samples exceed the limit, counting
only season instances with enough data.  Verdicts come from one partial
aggregation per (pairing, season instance); gate and pooling then work on
that small table.  The samples are never shuffled, so a unit holding a third
of all samples costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attainment.functions.limits import individual_limit
from attainment.operators.joins import bounded_broadcast
from attainment.operators.tagging import PAIRING_KEY, pairing_text
from attainment.rules import ATTAIN, FAIL, NOT_ASSESSED, Rules

INSTANCE = "bact_spec_season"


def assessable(tagged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rows the method counts: NULL results are dropped unless read literally."""
    return tagged.filter(F.col("ResultValue").isNotNull()) if rules.drop_null_results else tagged


def _row_limit(rules: Rules):
    return individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)


def instance_counts(rows: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = (),
                    extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per pairing and season instance: rows, values above the limit, NULL values.

    One pass with partial (map-side) aggregation; every later step of the
    method works on this small table instead of the samples.
    """
    value = F.col("ResultValue")
    return rows.groupBy(*scope, *PAIRING_KEY, INSTANCE, *extra_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(value > _row_limit(rules)).alias("_above"),
        F.count_if(value.isNull()).alias("_nulls"),
    )


def _admitted(counts: DataFrame, rules: Rules, scope: Sequence[str]) -> DataFrame:
    """Instance counts flagged `_admitted` when the gate lets them in.

    An instance qualifies with at least the minimum rows for its pairing; by
    default a qualifying pairing admits its unit's other pairings in the same
    instance, under the strict gate only itself.  Windows over the count table.
    """
    per_instance = F.sum("_n").over(Window.partitionBy(*scope, *PAIRING_KEY, INSTANCE))
    flagged = counts.withColumn("_inst_n", per_instance)
    if rules.strict_gate:
        return flagged.withColumn("_admitted", F.col("_inst_n") >= rules.is_min_samples)
    best = F.max("_inst_n").over(Window.partitionBy(*scope, "AU", INSTANCE))
    return flagged.withColumn("_admitted", best >= rules.is_min_samples)


def qualifying_instances(tagged: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """(unit, instance) keys, or (pairing, instance) under the strict gate, admitted by the gate."""
    admitted = _admitted(instance_counts(assessable(tagged, rules), rules, scope), rules, scope)
    admitted = admitted.filter(F.col("_admitted"))
    if rules.strict_gate:
        return admitted.select(*scope, pairing_text(*PAIRING_KEY).alias("_pairing"), INSTANCE).distinct()
    return admitted.select(*scope, "AU", INSTANCE).distinct()


def gate_individual(tagged: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = (),
                    key_bound: int | None = None) -> DataFrame:
    """Samples in season instances that the gate admits.

    `key_bound` is a proven upper bound on the admitted keys (units x
    instances) and decides whether they are broadcast to the samples.
    """
    rows = assessable(tagged, rules)
    keys = qualifying_instances(tagged, rules, scope)
    if key_bound is not None:
        keys = bounded_broadcast(keys, key_bound)
    if rules.strict_gate:
        cond = [rows[c] == keys[c] for c in scope] + [rows["bact_pairing"] == keys["_pairing"],
                                                      rows[INSTANCE] == keys[INSTANCE]]
        return rows.join(keys, cond, "left_semi")
    return rows.join(keys, [*scope, "AU", INSTANCE], "left_semi")


def season_counts(gated: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Gated rows per season instance and pairing."""
    return gated.groupBy(*scope, INSTANCE, "bact_pairing").agg(F.count(F.lit(1)).alias("n_sample"))


def summarize_individual(tagged: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = (),
                         extra_keys: Sequence[str] = ()) -> DataFrame:
    """Counts, exceedance rate and verdict per pairing, pooled over admitted instances.

    Computed from the instance counts alone: the samples are read once and
    never shuffled or joined.  Keeps the four key columns next to
    `bact_pairing`.  A pairing without a limit is NOT_ASSESSED with NULL
    counts; read literally it falls through to ATTAIN, and any NULL result
    also blanks its exceedance count.
    """
    counts = instance_counts(assessable(tagged, rules), rules, scope, extra_keys)
    admitted = _admitted(counts, rules, scope).filter(F.col("_admitted"))
    keys = [*scope, *PAIRING_KEY, *extra_keys]
    grouped = admitted.groupBy(*keys).agg(
        F.sum("_n").alias("n_sample"), F.sum("_above").alias("_above"), F.sum("_nulls").alias("_nulls")
    )
    limit = _row_limit(rules)
    blank = limit.isNull() if rules.drop_null_results else (limit.isNull() | (F.col("_nulls") > 0))
    n_exceed = F.when(blank, F.lit(None).cast("long")).otherwise(F.col("_above"))
    rate = n_exceed.cast("double") / F.col("n_sample")
    verdict = F.when(rate >= rules.is_fail_rate, FAIL).otherwise(ATTAIN)
    if rules.not_assessed_without_limit:
        verdict = F.when(limit.isNull(), NOT_ASSESSED).otherwise(verdict)
    return grouped.select(
        *keys,
        pairing_text(*PAIRING_KEY).alias("bact_pairing"),
        "n_sample",
        n_exceed.alias("n_exceed"),
        rate.alias("exceed_rate"),
        verdict.alias("ASSESSMENT"),
    )


def assess_individual(tagged: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """IS verdict per pairing, with its key columns and method 'IS'."""
    summary = summarize_individual(tagged, rules, scope)
    return summary.select(*scope, *PAIRING_KEY, "bact_pairing", "ASSESSMENT", F.lit("IS").alias("method"))


def exceeding_samples(gated: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Gated samples strictly above their pairing's limit."""
    limit = _row_limit(rules)
    return gated.withColumn("limit_value", limit).filter(F.col("ResultValue") > F.col("limit_value")).select(
        "ID", "AU", "SiteID", "bact_pairing", INSTANCE, "CollectionDate", "ResultValue", "limit_value"
    )


def station_breakdown(gated: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per pairing and station: gated samples, exceedances and dated span."""
    limit = _row_limit(rules)
    grouped = gated.groupBy(*PAIRING_KEY, "SiteID").agg(
        F.count(F.lit(1)).alias("n_sample"),
        F.count_if(F.col("ResultValue") > limit).alias("_above"),
        F.min("CollectionDate").alias("first_date"),
        F.max("CollectionDate").alias("last_date"),
    )
    n_exceed = F.when(_row_limit(rules).isNull(), F.lit(None).cast("long")).otherwise(F.col("_above"))
    return grouped.select(
        pairing_text(*PAIRING_KEY).alias("bact_pairing"), "SiteID", "n_sample", n_exceed.alias("n_exceed"),
        "first_date", "last_date",
    )


def gap_pairings(tagged: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Pairings with data in the period but no instance admitted by the gate."""
    admitted = _admitted(instance_counts(assessable(tagged, rules), rules, scope), rules, scope)
    per_pairing = admitted.groupBy(*scope, *PAIRING_KEY).agg(
        F.sum("_n").alias("n_sample"),
        F.max("_inst_n").alias("max_per_instance"),
        F.max(F.col("_admitted").cast("int")).alias("_any"),
    )
    return per_pairing.filter(F.col("_any") == 0).select(
        *scope, "AU", F.col("bact_season").alias("Season"), "SiteType", "ORW", "n_sample", "max_per_instance"
    )


def instance_sufficiency(tagged: DataFrame, rules: Rules = Rules(), scope: Sequence[str] = ()) -> DataFrame:
    """Per pairing and season instance: samples, gate decision and shortfall to the minimum."""
    admitted = _admitted(instance_counts(assessable(tagged, rules), rules, scope), rules, scope)
    return admitted.select(
        *scope, "AU", F.col("bact_season").alias("Season"), "SiteType", "ORW", INSTANCE,
        F.col("_inst_n").alias("n_sample"), F.col("_admitted").alias("admitted"),
        F.greatest(F.lit(0), F.lit(rules.is_min_samples) - F.col("_inst_n")).cast("long").alias("shortfall"),
    )
