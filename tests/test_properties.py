"""Row order and partitioning change nothing; units do not affect each other."""

import os

from pyspark.sql import functions as F

from attainment.operators import geomean as gm
from attainment.operators.individual import summarize_individual
from attainment.operators.samples import within_period
from attainment.plans.inputs import Inputs
from attainment.rules import Rules
from tests.cases import tagged, tagged_gm
from tests.compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_order_and_partitioning_do_not_matter(spark, data_root):
    period = Inputs(spark, os.path.join(data_root, "sf0.001")).period
    rules = Rules()
    shuffled = within_period(period.withColumn("CollectionDate", F.col("CollectionDate").cast("string")), rules)
    shuffled = shuffled.repartition(7, F.rand(3)).orderBy(F.rand(5))
    for frame in (summarize_individual(tagged(period, rules), rules),):
        other = summarize_individual(tagged(shuffled, rules), rules)
        assert rows(frame) == rows(other)
    a = gm.rolling_geomean(gm.span_rows(gm.geomean_samples(tagged_gm(period, rules), rules), rules), rules)
    b = gm.rolling_geomean(gm.span_rows(gm.geomean_samples(tagged_gm(shuffled, rules), rules), rules), rules)
    assert rows(a.select("ID", "bact_pairing", "lag", "roll_geo")) == rows(b.select("ID", "bact_pairing", "lag", "roll_geo"))


def test_another_unit_changes_no_verdict(spark, data_root):
    period = Inputs(spark, os.path.join(data_root, "sf0.001")).period
    rules = Rules()
    extra = period.filter(F.col("AU") == period.select(F.min("AU")).first()[0]).withColumn("AU", F.lit("ZZ_NEW"))
    extra = extra.withColumn("ID", F.col("ID") + F.lit(10**12))
    before = gm.assess_geomean(gm.geomean_samples(tagged_gm(period, rules), rules), rules)
    after = gm.assess_geomean(gm.geomean_samples(tagged_gm(period.unionByName(extra), rules), rules), rules)
    assert rows(before) == rows(after.filter(F.col("AU") != "ZZ_NEW"))
    before_is = summarize_individual(tagged(period, rules), rules)
    after_is = summarize_individual(tagged(period.unionByName(extra), rules), rules)
    assert rows(before_is) == rows(after_is.filter(F.col("AU") != "ZZ_NEW"))
