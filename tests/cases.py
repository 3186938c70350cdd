"""Small hand-built sample tables for boundary cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from attainment.operators.tagging import tag_seasons
from attainment.rules import Rules

PERIOD_SCHEMA = T.StructType([
    T.StructField("AU", T.StringType()), T.StructField("SiteID", T.StringType()),
    T.StructField("SiteType", T.StringType()), T.StructField("CollectionDate", T.DateType()),
    T.StructField("Parameter", T.StringType()), T.StructField("ResultValue", T.DoubleType()),
    T.StructField("WS_SQMI", T.DoubleType()), T.StructField("ORW", T.StringType()),
    T.StructField("ID", T.LongType()), T.StructField("Usability", T.StringType()),
])


def weekly(start: dt.date, values, step: int = 7):
    return [(start + dt.timedelta(days=step * i), v) for i, v in enumerate(values)]


def on_days(start: dt.date, days, values):
    return [(start + dt.timedelta(days=d), v) for d, v in zip(days, values)]


def samples(spark: SparkSession, points, au="AU_1", site_type="River/Stream", orw="N", ws=50.0,
            first_id=1) -> DataFrame:
    rows = [
        (au, "S1", site_type, day, "Escherichia coli", None if value is None else float(value), ws, orw,
         first_id + i, "USE")
        for i, (day, value) in enumerate(points)
    ]
    return spark.createDataFrame(rows, PERIOD_SCHEMA)


def tagged(df: DataFrame, rules: Rules) -> DataFrame:
    return tag_seasons(df, rules)


def tagged_gm(df: DataFrame, rules: Rules) -> DataFrame:
    return tag_seasons(df, rules, small_watershed_override=False, with_instance=False)
