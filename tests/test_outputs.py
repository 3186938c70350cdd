"""Written reports and extracts read back exactly; made-up rows with awkward text."""

from pyspark.sql import types as T

from attainment.plans import cycles
from attainment.plans.reports import qc_listing
from attainment.sources.reports import read_csv, write_csv_checked, write_table_checked

SCHEMA = T.StructType([
    T.StructField("AU", T.StringType()), T.StructField("SiteType", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("rate", T.DoubleType()),
])
# Made-up verdict rows: trailing spaces, commas, quotes and NULLs must survive.
ROWS = [
    ("WQ_1", "River/Stream ", 8, 0.25),
    ("WQ_2-B", None, 9, None),
    ("WQ_3", 'Lake, "big"', 1, 1 / 3),
]


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    back = write_csv_checked(df, f"{scratch_dir}/report")
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(read_csv(spark, f"{scratch_dir}/report", SCHEMA).collect()) == sorted(df.collect())


def test_table_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS * 3, SCHEMA)
    back = write_table_checked(df, f"{scratch_dir}/extract")
    assert sorted(back.collect()) == sorted(df.collect())


def test_review_extracts_read_the_samples_written_before(spark, data_root, monkeypatch):
    plans, extract = [], cycles.is_extract

    def seen(inputs, listed):
        plans.append(inputs.period._jdf.queryExecution().optimizedPlan().toString())
        return extract(inputs, listed)

    monkeypatch.setattr(cycles, "is_extract", seen)
    base = f"{data_root}/sf0.001"
    found = cycles.review_extract_export(spark, base)
    assert "Window" not in plans[0] and "Join" not in plans[0]
    assert sorted(map(str, found.collect())) == sorted(map(str, qc_listing(spark, base).collect()))
