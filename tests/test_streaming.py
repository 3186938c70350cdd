"""Streaming jobs survive stops and restarts, and replayed batches change nothing."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from attainment.operators.current import latest_versions
from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.tables import read_table
from attainment.streaming.deliveries import ingest
from attainment.streaming.tallies import  winners_and_replaced
from tests.compare import normalized


def split_deliveries(data_root, folder, parts=4):
    """Cut the export into delivery files in LoadedAt order (file order follows LoadedAt)."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "merged_data.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"delivery_{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_ingest_with_restart(spark, data_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = split_deliveries(data_root, scratch_dir)
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    state = os.path.join(scratch_dir, "state")
    ingest(spark, landing, f"{state}/table", f"{state}/checkpoint", max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    table = ingest(spark, landing, f"{state}/table", f"{state}/checkpoint", max_files_per_trigger=1)
    expected = latest_versions(read_table(spark, os.path.join(data_root, "sf0.001"), "merged_data"))
    assert rows(table.read().select(*expected.columns)) == rows(expected)


def test_merge_is_idempotent_and_order_free(spark, data_root, scratch_dir):
    results = read_table(spark, os.path.join(data_root, "sf0.001"), "merged_data")
    late = F.col("LoadedAt") >= F.lit("2020-01-01")
    table = CurrentResultsTable(spark, os.path.join(scratch_dir, "table"), ids_per_bucket=1000)
    table.merge(results.filter(late))
    table.merge(results.filter(~late))
    table.merge(results.filter(~late))
    assert rows(table.read().select(*results.columns)) == rows(latest_versions(results))


def test_winners_carry_parsed_dates(spark, data_root, scratch_dir):
    batch = read_table(spark, f"{data_root}/sf0.001", "merged_data")
    table = CurrentResultsTable(spark, f"{scratch_dir}/table")
    first, _ = winners_and_replaced(table, batch)
    table.merge(batch)
    revised = batch.limit(5).withColumn("LoadedAt", F.lit("2035-01-01").cast("timestamp"))
    for found in (first, *winners_and_replaced(table, revised)):
        assert found.schema["DateSampled"].dataType.simpleString() == "date" and found.count() > 0
