"""Visit plans: every group is served, nothing is needless, and small plans stay near the best one."""

import itertools
import random

import pytest

from attainment.operators.visits import plan_visits

WANTED = 3


def planned(spark, links, held):
    frame = spark.createDataFrame(links, "StationID string, group string")
    samples = spark.createDataFrame([*held.items()], "group string, n_sample long")
    return {r.StationID: r.n_visits for r in plan_visits(frame, samples, WANTED).collect()}


def reaches(plan, links, held):
    got = dict.fromkeys({g for _, g in links}, 0)
    for station, group in links:
        got[group] += plan.get(station, 0)
    return all(n + held.get(g, 0) >= WANTED for g, n in got.items())


def fewest(links, held):
    stations = sorted({s for s, _ in links})
    plans = (dict(zip(stations, n)) for n in itertools.product(range(WANTED + 1), repeat=len(stations)))
    return min(sum(p.values()) for p in plans if reaches(p, links, held))


@pytest.mark.parametrize("seed", range(4))
def test_small_plans(spark, seed):
    pick = random.Random(seed)
    links = sorted({(f"s{pick.randrange(6)}", f"g{pick.randrange(7)}") for _ in range(16)})
    held = {f"g{n}": pick.randrange(5) for n in range(4)}
    plan = planned(spark, links, held)
    assert reaches(plan, links, held) and all(n > 0 for n in plan.values())
    assert not any(reaches(plan | {s: n - 1}, links, held) for s, n in plan.items())
    most = max(sum(s == t for t, _ in links) for s, _ in links)
    assert sum(plan.values()) <= fewest(links, held) * sum(1 / k for k in range(1, most + 1))


def test_one_group_with_many_stations_and_a_long_chain(spark):
    hub = [(f"s{n}", "hub") for n in range(300)]
    assert sum(planned(spark, hub, {}).values()) == WANTED
    chain = [(f"s{n}", f"g{n + k}") for n in range(60) for k in (0, 1)]
    assert reaches(planned(spark, chain, {}), chain, {})


def test_nothing_to_plan(spark):
    assert planned(spark, [("s", "g")], {"g": 9}) == {}
    assert planned(spark, [], {}) == {}
