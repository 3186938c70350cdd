"""Geometric mean as mergeable parts: zero count, positive count, sum of logs.

The parts add up across rows, days and partitions, so a mean over any window
can be assembled from pre-aggregated pieces without revisiting the samples.
A zero makes the mean 0; negative and NULL values are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_flag(value: Column) -> Column:
    return F.when(value == 0, 1).otherwise(0)


def positive_flag(value: Column) -> Column:
    return F.when(value > 0, 1).otherwise(0)


def positive_log(value: Column) -> Column:
    return F.when(value > 0, F.ln(value)).otherwise(F.lit(0.0))


def part_aggs(value: Column, prefix: str = "") -> list[Column]:
    """Aggregates producing the three parts over a group."""
    return [
        F.sum(zero_flag(value)).alias(f"{prefix}n_zero"),
        F.sum(positive_flag(value)).alias(f"{prefix}n_pos"),
        F.sum(positive_log(value)).alias(f"{prefix}sum_log"),
    ]


def from_parts(n_zero: Column, n_pos: Column, sum_log: Column, digits: int = 6) -> Column:
    """The mean from its parts, rounded: 0 with any zero, NULL with no positive value."""
    return (
        F.when(n_zero > 0, F.lit(0.0))
        .when(n_pos > 0, F.round(F.exp(sum_log / n_pos), digits))
        .otherwise(F.lit(None).cast("double"))
    )
