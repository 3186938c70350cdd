"""Ranges of geometric means: the chance that a redraw falls outside, measured with draws of its own."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from attainment.operators.intervals import mean_intervals

START = dt.date(2020, 5, 1)


def mean(values):
    if any(v == 0 for v in values):
        return 0.0
    logs = [math.log(v) for v in values if v > 0]
    return round(math.exp(sum(logs) / len(logs)), 6) if logs else None


def test_chances_outside(spark):
    pick, days = random.Random(3), {}
    for n in range(24):
        days[f"p{n:02}"] = [[round(math.exp(pick.gauss(4, 1)), 1) for _ in range(pick.randrange(1, 4))] for _ in range(pick.choice([1, 2, 5, 12, 40]))]
    days |= {"zero": [[0.0], [5.0], [7.0, 9.0]], "below": [[-9.0], [-9.0]], "mixed": [[-9.0], [4.0]]}
    rows = [(name, START + dt.timedelta(days=n), v) for name, own in days.items() for n, day in enumerate(own) for v in day]
    frame = spark.createDataFrame(rows, "bact_pairing string, CollectionDate date, ResultValue double")
    found = {r.bact_pairing: r for r in mean_intervals(frame).collect()}
    assert found == {r.bact_pairing: r for r in mean_intervals(frame.orderBy(F.rand(5))).collect()} and found.keys() == days.keys()
    misses = 0
    for name, own in days.items():
        row = found[name]
        assert row.n_days == len(own) and row.geo_mean == mean([v for day in own for v in day])
        means = [m for m in (mean([v for day in pick.choices(own, k=len(own)) for v in day]) for _ in range(6000)) if m is not None]
        if not means:
            assert row.low is row.high is None
            continue
        assert row.low <= row.high and (len(own) > 1 or row.low == row.high == row.geo_mean)
        outside = lambda test: sum(map(test, means)) / len(means)
        fits = (outside(lambda m: m < row.low) <= 0.035, outside(lambda m: m <= row.low + 1e-9) >= 0.015,
                outside(lambda m: m > row.high) <= 0.035, outside(lambda m: m >= row.high - 1e-9) >= 0.015)
        misses += not all(fits)
    assert misses <= 1


def test_days_are_grouped_once_for_mean_and_range(spark):
    frame = spark.createDataFrame([("p", START, 2.0), ("p", START, 8.0)], "bact_pairing string, CollectionDate date, ResultValue double")
    found = mean_intervals(frame)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("p", 1, 4.0, 4.0, 4.0)]
