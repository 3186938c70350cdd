"""Means with results below a counting limit, against passing each such result on, one by one."""

import datetime as dt
import math
import random
from fractions import Fraction

from attainment.operators.censored import censored_geomean

SCHEMA = "AU string, bact_season string, SiteType string, ORW string, CollectionDate date, ResultValue double, Qualifier string"


def shares(points):
    """Weight of each result once every `<` has given its own, in equal parts, to all results below it."""
    order = sorted(range(len(points)), key=lambda i: (-points[i][0], points[i][1] == "<"))
    weight = [Fraction(1, len(points))] * len(points)
    for at, i in enumerate(order):
        value, mark = points[i]
        lower = [j for j in order[at + 1:] if points[j][0] < value]
        if mark == "<" and lower:
            for j in lower:
                weight[j] += weight[i] / len(lower)
            weight[i] = Fraction(0)
    return weight


def test_equals_passing_results_on(spark):
    pick, groups = random.Random(11), {}
    for n in range(40):
        groups[f"g{n:02}"] = [(float(pick.choice([1, 2, 5, 10, 10, 20, 63, 410])), pick.choice([None, None, "<", ">"]))
                              for _ in range(pick.randrange(1, 25))]
    groups |= {"all below": [(10.0, "<"), (4.0, "<")], "zero": [(0.0, None), (8.0, None), (9.0, "<")]}
    odd = [(-9.0, None), (-9.0, "<"), (0.0, "<")]
    groups |= {"odd": odd, "part odd": [*odd, (3.0, None), (5.0, "<")]}
    rows = [(name, "PRIMARY", None, "N", dt.date(2020, 6, 1), *point) for name, points in groups.items() for point in points]
    found = {r.bact_pairing: r for r in censored_geomean(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(found) == len(groups)
    for name, points in groups.items():
        row, used = found[f"{name}-PRIMARY-NA-N"], [p for p in points if p[0] > 0 or p == (0.0, None)]
        assert (row.n_sample, row.n_below) == (len(points), sum(mark == "<" for _, mark in points))
        if not used:
            assert row.geo_mean is row.geo_mean_at_limits is row.share_below is None
            continue
        weight = shares(used)
        below = sum(w for w, (_, mark) in zip(weight, used) if mark == "<")
        assert math.isclose(row.share_below, below, abs_tol=1e-6)
        if any(value == 0 for value, _ in used):
            assert row.geo_mean == row.geo_mean_at_limits == 0
            continue
        assert math.isclose(row.geo_mean, math.exp(sum(w * math.log(v) for w, (v, _) in zip(weight, used))), abs_tol=2e-6)
        assert math.isclose(row.geo_mean_at_limits, math.exp(sum(math.log(v) for v, _ in used) / len(used)), abs_tol=2e-6)
        assert row.geo_mean <= row.geo_mean_at_limits + 1e-6


def test_empty_table(spark):
    assert censored_geomean(spark.createDataFrame([], SCHEMA)).collect() == []
