"""The exceedance model ranks held-out samples better than chance."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from attainment.operators import risk
from attainment.plans.inputs import Inputs
from attainment.plans.model import HOLDOUT_START, exceedance_risk_model
from attainment.sources.reports import write_csv_checked


def test_held_out_ranking(spark, data_root, scratch_dir):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.01"))
    samples = risk.labelled_samples(inputs.tagged, inputs.rules)
    train, test = risk.split_by_date(samples, HOLDOUT_START)
    model = risk.fit_risk_model(train, f"{scratch_dir}/model")
    assert risk.held_out_auc(model, test) > 0.7
    chances = [r.chance for r in risk.score(model, test).select("chance").collect()]
    assert chances and all(0.0 <= c <= 1.0 for c in chances)


def test_job_runs_after_a_report_and_gives_every_group_a_chance(spark, data_root, scratch_dir):
    write_csv_checked(spark.createDataFrame([("x", 1)], "a string, b int"), f"{scratch_dir}/report")
    rows = exceedance_risk_model(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(0.0 <= r.predicted_chance <= 1.0 for r in rows)


def test_alike_samples_are_counted_and_weigh_as_much_as_single_ones(spark, scratch_dir):
    rows = [("A1", f"S{n % 3}", "PRIMARY", "River/Stream", "N", dt.date(2021, 5 + n % 2, 1), float(n % 7 < 1 + 2 * (n % 3)), str(5 + n % 2), 1.0 + n % 3, 0.0)
            for n in range(400)]
    samples = spark.createDataFrame(rows, "AU string, SiteID string, bact_season string, SiteType string, ORW string, "
                                          "CollectionDate date, label double, month_txt string, log_ws double, ws_missing double")
    train, test = risk.split_by_date(samples, dt.date(2022, 1, 1))
    assert train.count() <= 12 and train.agg({"n": "sum"}).first()[0] == 400 and test.count() == 0
    model = risk.fit_risk_model(train, f"{scratch_dir}/counted")
    single = risk.fit_risk_model(samples.withColumn("n", F.lit(1)), f"{scratch_dir}/single")
    chances = [{(r.SiteID, r.month_txt): r.chance for r in risk.score(m, train).collect()} for m in (model, single)]
    assert chances[0] == pytest.approx(chances[1], abs=1e-5)
