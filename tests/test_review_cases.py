"""Expected rows written by hand for the reviewer reports, and results read through SQL."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from attainment.operators.audits import duplicate_audit
from attainment.operators.individual import gap_pairings
from attainment.operators.verdicts import change_vs_prior, review_extract, review_listing, unit_status
from attainment.plans.inputs import Inputs
from attainment.rules import Rules
from attainment.sources.jdbc import usable_results_query
from attainment.streaming.alerts import run_alerts
from tests.cases import samples, tagged, weekly

FINAL = "AU string, Season string, SiteType string, ORW string, ASSESSMENT string, method string"
# Made-up verdicts: a failing unit, a listed unit that attains, a listed one that fails, and an unlisted one.
VERDICTS = [
    ("WQ_1", "PRIMARY", "LAKES", "N", "FAIL", "IS"), ("WQ_1", "PRIMARY", "LAKES", "N", "ATTAIN", "GM"),
    ("WQ_2", "PRIMARY", "LAKES", "N", "ATTAIN", "IS"), ("WQ_3", "SECONDARY", None, "Y", "FAIL", "GM"),
    ("WQ_4", "PRIMARY", "Spring", "N", "NOT_ASSESSED", "IS"),
]
PRIOR = [("wq_2 ", " E. Coli "), ("WQ_3", "Escherichia coli"), ("WQ_4", "Escherichia  coli"), ("WQ_9", "E. coli"),
         ("WQ_1", "Dissolved Oxygen")]


def frames(spark):
    return spark.createDataFrame(VERDICTS, FINAL), spark.createDataFrame(PRIOR, "AU string, Pollutant string")


def test_listing_and_extract(spark):
    listed = review_listing(*frames(spark))
    assert sorted((r.AU, r.method, r.QC_Type) for r in listed.collect()) == [
        ("WQ_1", "IS", "2022 Failure"), ("WQ_2", "IS", "AUs In 2020 List"),
        ("WQ_3", "GM", "2022 Failure"), ("WQ_3", "GM", "AUs In 2020 List")]
    detail = spark.createDataFrame([("WQ_4", 1), ("WQ_3", 3), ("WQ_1", 2)], "AU string, ID long")
    assert [tuple(r) for r in review_extract(detail, listed, ["ID"]).collect()] == [("WQ_1", 2), ("WQ_3", 3)]


def test_change_against_the_prior_cycle(spark):
    assert {r.AU: (r.listed, r.n_fail, r.status) for r in change_vs_prior(*frames(spark)).collect()} == {
        "WQ_1": (False, 1, "NEW_FAILURE"), "WQ_2": (True, 0, "DELIST_CANDIDATE"),
        "WQ_3": (True, 1, "STILL_FAILING"), "WQ_9": (True, 0, "NO_DATA")}


def test_unit_status(spark):
    assert {tuple(r) for r in unit_status(frames(spark)[0]).collect()} == {
        ("WQ_1", 2, 1, "FAIL"), ("WQ_2", 1, 0, "ATTAIN"), ("WQ_3", 1, 1, "FAIL"), ("WQ_4", 1, 0, "NOT_ASSESSED")}


def test_gap_lists_pairings_that_no_instance_admits(spark):
    day = dt.date(2021, 5, 3)
    rows = samples(spark, weekly(day, [10] * 7)).unionByName(samples(spark, weekly(day, [10] * 8), au="AU_2", first_id=50))
    assert [tuple(r) for r in gap_pairings(tagged(rows, Rules())).collect()] == [
        ("AU_1", "PRIMARY", "River/Stream", "N", 7, 7)]


def test_duplicates(spark):
    first, later = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    nan = float("nan")
    rows = [(1, first, nan, "USE"), (1, first, nan, "USE"), (1, later, nan, "USE"), (2, first, None, None),
            (2, later, 5.0, None), (3, first, 1.0, "USE")]
    found = duplicate_audit(spark.createDataFrame(rows, "ID long, LoadedAt timestamp, Result double, Usability string"))
    assert {tuple(r)[:5] for r in found.collect()} == {(1, 3, 2, 1, False), (2, 2, 2, 0, True)}


def test_database_query_chooses_the_version_before_the_filter(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW Merged_data AS SELECT * FROM read_parquet('{folder}/merged_data.parquet')")
        found = sorted(r[0] for r in con.execute(usable_results_query()).fetchall())
        assert found == sorted(r.ID for r in Inputs(spark, folder).usable_current.select("ID").collect())


def test_a_revision_withdraws_its_alert(spark, scratch_dir):
    """Made-up deliveries: five high lake samples, later corrected to low ones."""
    sites = spark.createDataFrame([("S1", "LAKES")], "StationID string, StationType string")
    units = spark.createDataFrame([("S1", "WQ_1", 50.0, "N")], "StationID string, AU string, WS_SQMI double, ORW string")
    landing = f"{scratch_dir}/landing"

    def deliver(value, loaded):
        ids = spark.range(1, 6).coalesce(1)
        ids.select("id", F.lit("S1").alias("StationID"), F.format_string("2021-06-%02d", "id").alias("DateSampled"),
                   F.lit("Escherichia coli").alias("Parameter"), F.lit(value).alias("Result"),
                   F.lit("USE").alias("Usability"), F.lit(loaded).cast("timestamp").alias("LoadedAt"),
                   ).withColumnRenamed("id", "ID").write.mode("append").parquet(landing)
        return run_alerts(spark, landing, sites, units, f"{scratch_dir}/state")

    assert [(r.ID, r.n_in_window) for r in deliver(200.0, "2021-07-01").collect()] == [(5, 5)]
    assert deliver(1.0, "2021-08-01").collect() == []
