"""How certain a geometric mean is, by redrawing its sampling days.

A pairing's samples are reduced to one row per day first, so the rows handled
together are bounded by the calendar, however many samples there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainment.functions.geomean import from_parts
from attainment.operators.geomean import DATE, daily_parts
from attainment.rules import Rules

REDRAWS = 4000
DRAWN_AT_ONCE = 250
TAIL = 0.025
SCHEMA = ("bact_pairing string, n_days bigint, n_zero bigint, n_positive bigint, log_sum double, low double, high double")


def redrawn_means(zeros: np.ndarray, positives: np.ndarray, log_sums: np.ndarray, seed: int, digits: int,
                  redraws: int = REDRAWS) -> np.ndarray:
    """Means, in ascending order, of as many days drawn with replacement; redraws without a mean are left out."""
    draw, n, means = np.random.default_rng(seed), len(zeros), []
    # Both sums of a redraw in one go: logarithms in the real part, their number in the imaginary one.
    parts, any_zero = log_sums + 1j * positives, bool(zeros.any())
    for _ in range(0, redraws, DRAWN_AT_ONCE):
        drawn = draw.integers(0, n, (DRAWN_AT_ONCE, n), np.uint16 if n < 1 << 16 else np.int64)
        sums = parts.take(drawn).sum(axis=1)
        positive, log_sum = sums.imag, sums.real
        zero = zeros.take(drawn).sum(axis=1) if any_zero else np.zeros(DRAWN_AT_ONCE)
        mean = np.where(zero > 0, 0.0, np.round(np.exp(log_sum / np.maximum(positive, 1)), digits))
        means.append(mean[(zero > 0) | (positive > 0)])
    return np.sort(np.concatenate(means))


def mean_intervals(samples: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per pairing: n_days, geo_mean and the range (low, high) that holds 95% of its redrawn means.

    Draws depend only on the pairing's name and its days, so reruns agree.
    """
    days = daily_parts(samples, ["bact_pairing"])
    digits = rules.round_digits

    def interval(table: pa.Table) -> pa.Table:
        table = table.sort_by(DATE)
        name = table["bact_pairing"][0].as_py()
        parts = [table[c].to_numpy() for c in ("_dn_zero", "_dn_pos", "_dsum_log")]
        means = redrawn_means(*parts, zlib.crc32((name or "").encode()), digits)
        outside = max(1, int(np.ceil(TAIL * len(means))))
        low, high = (means[outside - 1], means[-outside]) if len(means) else (None, None)
        zero, positive, log_sum = (part.sum() for part in parts)
        return pa.table({"bact_pairing": pa.array([name], pa.string()), "n_days": pa.array([len(table)], pa.int64()),
                         "n_zero": pa.array([zero], pa.int64()), "n_positive": pa.array([positive], pa.int64()),
                         "log_sum": pa.array([log_sum], pa.float64()), "low": pa.array([low], pa.float64()), "high": pa.array([high], pa.float64())})

    mean = from_parts(F.col("n_zero"), F.col("n_positive"), F.col("log_sum"), digits)
    end = lambda column: F.when(F.col("n_days") == 1, F.col("geo_mean")).otherwise(F.col(column)).alias(column)
    return (days.groupBy("bact_pairing").applyInArrow(interval, SCHEMA).withColumn("geo_mean", mean)
            .select("bact_pairing", "n_days", "geo_mean", end("low"), end("high")))
