"""Boundary cases of the geometric-mean method, in both readings."""

import datetime as dt

from pyspark.sql import functions as F

from attainment.operators import geomean as gm
from attainment.rules import Rules
from tests.cases import on_days, samples, tagged_gm, weekly

JUNE1 = dt.date(2021, 6, 1)
DAYS = (0, 7, 14, 21, 30)
INTENDED, LITERAL = Rules(), Rules.as_written()


def verdicts(spark, df, rules):
    rows = gm.assess_geomean(gm.geomean_samples(tagged_gm(df, rules), rules), rules).collect()
    return {(r.AU, r.bact_season, r.SiteType): r.ASSESSMENT for r in rows}


def means(df, rules):
    spans = gm.span_rows(gm.geomean_samples(tagged_gm(df, rules), rules), rules)
    rolled = gm.rolling_geomean(spans, rules) if rules.gm_width_within_pairing else \
        gm.literal_rolling_geomean(spans, rules)
    return sorted(r.roll_geo for r in rolled.filter(F.col("roll_geo").isNotNull()).collect())


def case(spark, values, days=DAYS, start=JUNE1, **kw):
    return samples(spark, on_days(start, days, values), orw=kw.pop("orw", "Y"), **kw)


def test_window_of_five_fails(spark):
    df = case(spark, [200] * 5)
    assert verdicts(spark, df, INTENDED) == {("AU_1", "PRIMARY", "River/Stream"): "FAIL"}
    assert means(df, INTENDED) == [200.0]
    assert verdicts(spark, df, LITERAL) == {("AU_1", "PRIMARY", "River/Stream"): "FAIL"}


def test_day_31_is_outside(spark):
    assert verdicts(spark, case(spark, [200] * 5, days=(0, 7, 14, 21, 31)), INTENDED) == {}


def test_mean_at_limit_fails(spark):
    assert verdicts(spark, case(spark, [126] * 5), INTENDED) == {("AU_1", "PRIMARY", "River/Stream"): "FAIL"}


def test_zero_makes_mean_zero(spark):
    df = case(spark, [0] + [1000] * 4)
    assert verdicts(spark, df, INTENDED) == {("AU_1", "PRIMARY", "River/Stream"): "ATTAIN"}
    assert means(df, INTENDED) == [0.0]


def test_secondary_season(spark):
    df = case(spark, [700] * 5, start=dt.date(2021, 11, 1))
    assert verdicts(spark, df, INTENDED) == {("AU_1", "SECONDARY", "River/Stream"): "FAIL"}
    assert verdicts(spark, df, LITERAL) == {}


def test_lake_spelling(spark):
    df = case(spark, [200] * 5, site_type="Lake/Reservoir", orw="N")
    assert verdicts(spark, df, INTENDED) == {("AU_1", "PRIMARY", "Lake/Reservoir"): "FAIL"}
    assert verdicts(spark, df, LITERAL) == {}


def test_window_holds_more_than_five(spark):
    df = case(spark, [10, 100, 100, 100, 100, 1000], days=(0, 5, 10, 15, 20, 25))
    assert verdicts(spark, df, INTENDED) == {("AU_1", "PRIMARY", "River/Stream"): "ATTAIN"}
    assert max(means(df, INTENDED)) == 100.0
    rows = gm.fixed_rolling_geomean(gm.span_rows(gm.geomean_samples(tagged_gm(df, INTENDED), INTENDED)), INTENDED)
    assert max(r.roll_geo_5 for r in rows.collect() if r.roll_geo_5 is not None) > 126


def test_units_do_not_affect_each_other(spark):
    df = case(spark, [200] * 5).unionByName(case(spark, [200] * 5, au="AU_2", first_id=100))
    assert verdicts(spark, df, INTENDED) == {
        ("AU_1", "PRIMARY", "River/Stream"): "FAIL", ("AU_2", "PRIMARY", "River/Stream"): "FAIL",
    }
    assert verdicts(spark, df, LITERAL) == {}


def test_same_day_samples_share_a_window(spark):
    df = case(spark, [200] * 5 + [1], days=(0, 1, 2, 3, 4, 4))
    assert verdicts(spark, df, INTENDED) == {("AU_1", "PRIMARY", "River/Stream"): "ATTAIN"}
    assert means(df, INTENDED) == [82.703711, 82.703711]
    assert means(df, LITERAL) == [82.703711]


def test_windows_never_mix_seasons(spark):
    assert verdicts(spark, case(spark, [999] * 5, days=(0, 5, 10, 15, 20), start=dt.date(2021, 9, 20)),
                    INTENDED) == {}


def test_mean_lies_within_window_range(spark):
    values = [5, 50, 500, 1, 7000, 3, 80, 900, 2, 40]
    df = case(spark, values, days=tuple(range(0, 30, 3)))
    spans = gm.span_rows(gm.geomean_samples(tagged_gm(df, INTENDED), INTENDED), INTENDED)
    for mean in means(df, INTENDED):
        assert min(values) <= mean <= max(values)
    assert spans.count() == len(values)


def test_fixed_mean_is_the_same_in_small_chunks(spark, monkeypatch):
    df = tagged_gm(samples(spark, weekly(JUNE1, [1, 10, 100, 50, 0, 3, 20, 7, 9, 400, 8, 60], step=2), site_type="LAKES"), Rules())
    spans = gm.span_rows(gm.geomean_samples(df))
    found = []
    for rows in (100_000, 5, 2):
        monkeypatch.setattr(gm, "CHUNK_ROWS", rows)
        found.append(sorted((r.ID, r.roll_geo_5) for r in gm.fixed_rolling_geomean(spans).collect()))
    assert found[0] == found[1] == found[2] and len(found[0]) == 12
    assert found[0][4][1] == 0.0 and found[0][-1][1] is not None
