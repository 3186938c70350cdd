"""The current-results table and the version history: small merges stay small, order and repeats don't matter."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from attainment.operators.current import latest_versions
from attainment.plans.reference import reference_sql
from attainment.sources.history import ResultsHistory
from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.tables import read_table
from attainment.streaming.episodes import run_episodes
from tests.compare import duckdb_rows, normalized
from tests.test_streaming import rows, split_deliveries


def written_rows(path):
    return sum(pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet"))


def test_a_small_merge_writes_only_its_own_rows(spark, data_root, scratch_dir):
    results = read_table(spark, f"{data_root}/sf0.001", "merged_data")
    table = CurrentResultsTable(spark, scratch_dir, ids_per_bucket=500)
    table.create(results)
    before, revised = written_rows(scratch_dir), results.orderBy("ID").limit(100).withColumn("LoadedAt", F.lit(dt.datetime(2030, 1, 1)))
    revised = revised.dropDuplicates(["ID"]).cache()
    table.merge(revised)
    assert written_rows(scratch_dir) - before == revised.count() <= 100
    assert rows(table.read()) == rows(latest_versions(results.unionByName(revised)))


def test_many_small_merges_are_rewritten_as_one(spark, scratch_dir):
    table = CurrentResultsTable(spark, scratch_dir, ids_per_bucket=10, most_pieces=3)
    for day in (3, 1, 5, 2, 4, 6):
        table.merge(spark.createDataFrame([(i, dt.datetime(2024, 1, day), float(day)) for i in range(0, 20, day)], "ID long, LoadedAt timestamp, Result double"))
    assert max(table.store.pieces().values()) <= 3
    latest = {i: max(d for d in range(1, 7) if i % d == 0) for i in range(20)}
    assert {r.ID: r.Result for r in table.read().collect()} == latest


def test_history_gives_the_results_of_any_day(spark, data_root, scratch_dir):
    results = read_table(spark, f"{data_root}/odd", "merged_data")
    history = ResultsHistory(spark, scratch_dir)
    late = F.col("LoadedAt") >= F.lit("2021-06-01")
    for delivery in (results.filter(late), results.filter(~late), results.filter(late & (F.col("ID") % 2 == 0))):
        history.merge(delivery)
    versions = history.versions().cache()
    assert versions.count() == results.select("ID", "LoadedAt").distinct().count()
    for day in (dt.datetime(2019, 1, 1), dt.datetime(2022, 7, 4, 12), dt.datetime(2040, 1, 1)):
        expected = rows(latest_versions(results.filter(F.col("LoadedAt") <= F.lit(day))))
        valid = versions.filter((F.col("LoadedAt") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert rows(valid.select(*results.columns)) == rows(history.as_of(day).select(*results.columns)) == expected


def test_episodes_with_restart_and_late_deliveries_first(spark, data_root, scratch_dir):
    base, landing = f"{data_root}/sf0.001", f"{scratch_dir}/landing"
    sites, units = read_table(spark, base, "merged_sites"), read_table(spark, base, "au_information")
    os.makedirs(landing)
    for file in reversed(split_deliveries(data_root, scratch_dir, parts=3)):
        os.rename(file, os.path.join(landing, os.path.basename(file)))
        found = run_episodes(spark, landing, sites, units, f"{scratch_dir}/state", max_files_per_trigger=1)
    _, expected = duckdb_rows(reference_sql("stream_exceedance_episodes"), base)
    assert rows(found) == normalized(expected)


def test_versions_are_shuffled_once(spark, scratch_dir):
    history = ResultsHistory(spark, scratch_dir)
    history.merge(spark.createDataFrame([(1, dt.datetime(2024, 1, d), float(d)) for d in (1, 2, 2)], "ID long, LoadedAt timestamp, Result double"))
    versions = history.versions()
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.version, r.Result, r.changed_columns) for r in versions.collect()) == [(1, 1.0, None), (2, 2.0, "Result")]
