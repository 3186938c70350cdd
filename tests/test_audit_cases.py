"""Dispositions, migration counts and seasonal trends, against expected rows and plain computations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

from attainment.operators.audits import migration_check
from attainment.operators.disposition import dispositions
from attainment.operators.trends import seasonal_trend

RESULTS = "ID long, StationID string, DateSampled string, Parameter string, Result double, Usability string"
ECOLI = "Escherichia coli"


def days_from(start, count, step):
    return [str(dt.date.fromisoformat(start) + dt.timedelta(days=step * n)) for n in range(count)]


def test_first_reason_that_keeps_a_result_out(spark):
    groups = [  # station, days, disposition, used by the individual-sample method, by the geometric mean
        ("river", days_from("2020-06-01", 8, 7), "ASSESSED", True, False),
        ("river", days_from("2021-06-01", 7, 7), "TOO_FEW_SAMPLES", False, False),
        ("spring", days_from("2020-06-01", 8, 7), "NO_LIMIT", False, False),
        ("lake", days_from("2020-07-01", 5, 5), "ASSESSED", False, True),
        ("lake", ["2020-05-10", "2020-06-14"], "TOO_FEW_SAMPLES", False, False),
    ]
    rows, expected = [], {}
    for station, days, reason, individual, geomean in groups:
        for day in days:
            expected[len(rows)] = (reason, individual, geomean)
            rows.append((len(rows), station, day, ECOLI, 20.0, "USE"))
    for reason, *row in [
        ("OTHER_PARAMETER", "nowhere", None, "E. coli", None, None),
        ("NOT_USABLE", "nowhere", None, ECOLI, None, None),
        ("NOT_USABLE", "river", "2020-06-01", ECOLI, 5.0, "USE "),
        ("NO_SITE", "nowhere", "TBD", ECOLI, None, "USE"),
        ("NO_UNIT", "unlisted", "TBD", ECOLI, None, "USE"),
        ("BAD_DATE", "river", "TBD", ECOLI, None, "USE"),
        ("BAD_DATE", "river", "2020-02-30", ECOLI, 5.0, "USE"),
        ("OUTSIDE_PERIOD", "river", "2018-03-31", ECOLI, None, "USE"),
        ("NO_VALUE", "river", "2018-04-01", ECOLI, None, "USE"),
        ("NO_VALUE", "river", "2020-06-01", ECOLI, math.nan, "USE"),
    ]:
        expected[len(rows)] = (reason, False, False)
        rows.append((len(rows), *row))
    sites = spark.createDataFrame([("river", "River/Stream"), ("spring", "Spring"), ("lake", "Lake/Reservoir"), ("unlisted", "Spring")],
                                  "StationID string, StationType string")
    units = spark.createDataFrame([(s, f"AU_{s}", 50.0, "N") for s in ("river", "spring", "lake")],
                                  "StationID string, AU string, WS_SQMI double, ORW string")
    found = dispositions(spark.createDataFrame(rows, RESULTS), sites, units).collect()
    assert len(found) == len(rows)
    assert {r.ID: (r.disposition, r.used_is, r.used_gm) for r in found} == expected


def test_legacy_samples_match_one_to_one(spark):
    pick = random.Random(4)
    days = [None, *(dt.date(2019, 5, d) for d in range(1, 6))]
    sample = lambda: (pick.choice("ABC"), pick.choice(days), pick.choice([None, math.nan, 1.0, 2.0, 3.0]))
    old, new = [*(sample() for _ in range(90)), ("D", days[1], 1.0), ("E", None, 1.0)], [sample() for _ in range(50)]
    valued = lambda row: row[1] is not None and row[2] is not None and not math.isnan(row[2])
    free, sampled, expected = Counter(filter(valued, new)), {row[:2] for row in new if valued(row)}, defaultdict(Counter)
    for row in filter(valued, old):
        outcome = "matched" if free[row] else "same_day" if row[:2] in sampled else "missing"
        free[row] -= outcome == "matched"
        expected[row[0]][outcome] += 1
    legacy = spark.createDataFrame(old, "SiteID string, CollectionDate date, ResultValue double")
    export = spark.createDataFrame([(n, s, d and str(d), v) for n, (s, d, v) in enumerate(new)],
                                   "ID long, StationID string, DateSampled string, Result double")
    found = {r.SiteID: r for r in migration_check(legacy, export).collect()}
    assert found.keys() == expected.keys()
    for site, counts in expected.items():
        r = found[site]
        assert (r.n_matched, r.n_same_day, r.n_missing) == (counts["matched"], counts["same_day"], counts["missing"])
        assert r.n_legacy == counts.total()


def test_trend_equals_comparing_all_years(spark):
    pick, rows = random.Random(9), []
    for unit in range(12):
        for _ in range(pick.choice([1, 6, 40, 120])):
            day = dt.date(pick.randrange(2014, 2022), pick.choice([1, 5, 6, 9]), pick.randrange(1, 28))
            rows.append((f"AU_{unit}", day, float(pick.choice([1, 4, 10, 10, 63, 120]) + unit * (day.year - 2014))))
    rows += [("flat", dt.date(year, 6, 1), 7.0) for year in range(2015, 2020)]
    values, units = defaultdict(list), defaultdict(lambda: defaultdict(dict))
    for unit, day, value in rows:
        values[unit, day.month, day.year].append(value)
    for (unit, month, year), own in values.items():
        units[unit][month][year] = median(own)
    expected = {}
    for unit, months in units.items():
        slopes = [(b - a) / (y - x) for own in months.values() for (x, a), (y, b) in combinations(sorted(own.items()), 2)]
        if not slopes:
            continue
        s = sum((v > 0) - (v < 0) for v in slopes)
        cost = lambda n: n * (n - 1) * (2 * n + 5)
        variance = sum(cost(len(own)) - sum(map(cost, Counter(own.values()).values())) for own in months.values()) / 18
        expected[unit] = (len(slopes), s, median(slopes), 0.0 if s == 0 else (s - math.copysign(1, s)) / math.sqrt(variance))
    found = {r.AU: r for r in seasonal_trend(spark.createDataFrame(rows, "AU string, CollectionDate date, ResultValue double")).collect()}
    assert found.keys() == expected.keys() and expected["flat"] == (10, 0, 0.0, 0.0)
    for unit, (pairs, s, slope, z) in expected.items():
        r = found[unit]
        assert (r.n_pairs, r.kendall_s) == (pairs, s)
        assert math.isclose(r.slope, slope, abs_tol=1e-6) and math.isclose(r.z, z, abs_tol=1e-9)
