"""Sample-date parsing, including made-up malformed dates."""

import datetime as dt

from pyspark.sql import functions as F

from attainment.functions.dates import parse_month_first_date, parse_sample_date

D = dt.date


def parse(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_year_first_forms(spark):
    values = ["2019-05-03", "2019-5-3", "2019/05/03", "2019/5/3", "20190503", "2019-05-03 00:00:00",
              "2019-05-03 13:45", "2019-05-03 07:08:09.5"]
    assert parse(spark, parse_sample_date, values) == [D(2019, 5, 3)] * len(values)


def test_unreadable_forms(spark):
    values = ["2019-02-30", "2019-13-01", "0000-00-00", "", "NA", "TBD", None, "5/3/2019", "2019-05/03",
              "2019-05-03 ", "19-05-03", "201905031", "2019-05-03T00:00", " 2019-05-03"]
    assert parse(spark, parse_sample_date, values) == [None] * len(values)


def test_leap_days(spark):
    assert parse(spark, parse_sample_date, ["2020-02-29", "2019-02-29", "20200229"]) == [
        D(2020, 2, 29), None, D(2020, 2, 29)]


def test_month_first_forms(spark):
    values = ["5/3/2019", "05/03/2019", "5/3/19", "12/31/68", "1/1/69", "13/01/2019", "2/30/2020", "", "N/A",
              None, "2019-05-03"]
    assert parse(spark, parse_month_first_date, values) == [
        D(2019, 5, 3), D(2019, 5, 3), D(2019, 5, 3), D(2068, 12, 31), D(1969, 1, 1), None, None, None, None,
        None, None]
