"""Exceedance risk model job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from attainment.operators import risk
from attainment.plans.inputs import Inputs
from attainment.sources.workspace import ensure_checkpoint_dir, run_dir

# The last year of the period of record is held out to judge the model.
HOLDOUT_START = dt.date(2022, 4, 1)


def exceedance_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted chance of exceedance per unit, station and season, with held-out rates."""
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, base)
    samples = risk.labelled_samples(inputs.tagged, inputs.rules)
    train, test = risk.split_by_date(samples, HOLDOUT_START)
    model = risk.fit_risk_model(train, run_dir(spark, "risk_model"))
    return risk.risk_by_station_season(model, train, test)
