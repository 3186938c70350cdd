"""Boundary cases of the individual-sample method, in both readings."""

import datetime as dt

from attainment.operators.individual import summarize_individual
from attainment.rules import Rules
from tests.cases import samples, tagged, weekly

MAY3 = dt.date(2021, 5, 3)
INTENDED, LITERAL = Rules(), Rules.as_written()


def summary(spark, df, rules):
    rows = summarize_individual(tagged(df, rules), rules).collect()
    return {(r.bact_season, r.SiteType): (r.ASSESSMENT, r.n_sample, r.n_exceed) for r in rows}


def test_two_of_eight_above_fails(spark):
    df = samples(spark, weekly(MAY3, [411, 411] + [10] * 6))
    assert summary(spark, df, INTENDED) == {("PRIMARY", "River/Stream"): ("FAIL", 8, 2)}
    assert summary(spark, df, LITERAL) == {("PRIMARY", "River/Stream"): ("FAIL", 8, 2)}


def test_value_at_limit_is_not_above(spark):
    df = samples(spark, weekly(MAY3, [410, 410] + [10] * 6))
    assert summary(spark, df, INTENDED) == {("PRIMARY", "River/Stream"): ("ATTAIN", 8, 0)}


def test_seven_samples_give_no_verdict(spark):
    assert summary(spark, samples(spark, weekly(MAY3, [9999] * 7)), INTENDED) == {}


def test_instances_do_not_add_up_for_the_gate(spark):
    points = weekly(dt.date(2020, 5, 4), [9999] * 4) + weekly(MAY3, [9999] * 4)
    assert summary(spark, samples(spark, points), INTENDED) == {}


def test_admitted_instances_pool_across_years(spark):
    points = (weekly(dt.date(2020, 5, 4), [999] * 3 + [10] * 5) + weekly(MAY3, [10] * 8)
              + weekly(dt.date(2022, 5, 2), [999] * 3))
    assert summary(spark, samples(spark, points), INTENDED) == {("PRIMARY", "River/Stream"): ("ATTAIN", 16, 3)}


def test_small_watershed(spark):
    df = samples(spark, weekly(MAY3, [3000] * 8), ws=9.9)
    assert summary(spark, df, INTENDED) == {("SECONDARY_WS", "River/Stream"): ("FAIL", 8, 8)}
    assert summary(spark, df, LITERAL) == {("SECONDARY_WS", "River/Stream"): ("ATTAIN", 8, None)}


def test_null_result(spark):
    df = samples(spark, weekly(MAY3, [9999] * 8 + [None]))
    assert summary(spark, df, INTENDED) == {("PRIMARY", "River/Stream"): ("FAIL", 8, 8)}
    assert summary(spark, df, LITERAL) == {("PRIMARY", "River/Stream"): ("ATTAIN", 9, None)}


def test_qualifying_pairing_admits_other_pairings_of_the_unit(spark):
    river = samples(spark, weekly(MAY3, [10] * 8))
    lake = samples(spark, [(MAY3, 500.0)], site_type="Lake/Reservoir", first_id=100)
    result = summary(spark, river.unionByName(lake), INTENDED)
    assert result == {("PRIMARY", "River/Stream"): ("ATTAIN", 8, 0), ("PRIMARY", "Lake/Reservoir"): ("FAIL", 1, 1)}
    strict = Rules(strict_gate=True)
    assert summary(spark, river.unionByName(lake), strict) == {("PRIMARY", "River/Stream"): ("ATTAIN", 8, 0)}


def test_leap_day(spark):
    points = weekly(dt.date(2020, 1, 6), [10] * 8) + [(dt.date(2020, 2, 29), 10.0)]
    df = samples(spark, points)
    assert summary(spark, df, INTENDED) == {("SECONDARY", "River/Stream"): ("ATTAIN", 9, 0)}
    assert summary(spark, df, LITERAL) == {
        ("SECONDARY", "River/Stream"): ("ATTAIN", 8, 0), (None, "River/Stream"): ("ATTAIN", 1, None),
    }


def test_site_type_without_limit(spark):
    df = samples(spark, weekly(MAY3, [9999] * 8), site_type="Spring")
    assert summary(spark, df, INTENDED) == {("PRIMARY", "Spring"): ("NOT_ASSESSED", 8, None)}
    assert summary(spark, df, LITERAL) == {("PRIMARY", "Spring"): ("ATTAIN", 8, None)}
