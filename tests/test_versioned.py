"""Tables replaced bucket by bucket: stops at any point, emptied buckets, late settings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attainment.functions.dates import parse_sample_date
from attainment.operators.components import connected_components
from attainment.operators.verdicts import prior_bacteria_units
from attainment.sources.results_table import CurrentResultsTable
from attainment.sources.versioned import VersionedBuckets

DAY = dt.datetime(2024, 1, 1)


def results(spark, *rows):
    return spark.createDataFrame([(i, DAY + dt.timedelta(days=d), v) for i, d, v in rows], "ID long, LoadedAt timestamp, Result double")


def held(table):
    return sorted((r.ID, r.Result) for r in table.read().collect())


def test_a_merge_stopped_before_publishing_changes_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    publish = VersionedBuckets._publish

    def stop(*_):
        raise KeyboardInterrupt

    batches = [results(spark, (1, 0, 1.0), (2, 0, 2.0)), results(spark, (2, 1, 5.0), (3, 0, 3.0))]
    expected = [[(1, 1.0), (2, 2.0)], [(1, 1.0), (2, 5.0), (3, 3.0)]]
    for n, batch in enumerate(batches):
        monkeypatch.setattr(VersionedBuckets, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            CurrentResultsTable(spark, path, ids_per_bucket=2).merge(batch)
        table = CurrentResultsTable(spark, path, ids_per_bucket=2)
        assert held(table) == expected[0] if n else not table.exists()
        monkeypatch.setattr(VersionedBuckets, "_publish", publish)
        table.merge(batch)
        table.merge(batch)
        assert held(table) == expected[n]


def test_merging_into_an_empty_table_and_keeping_its_id_ranges(spark, scratch_dir):
    first = CurrentResultsTable(spark, f"{scratch_dir}/table", ids_per_bucket=4)
    first.create(results(spark, (1, 0, 1.0)).limit(0))
    later = CurrentResultsTable(spark, f"{scratch_dir}/table", ids_per_bucket=9)
    later.merge(results(spark, *[(i, 0, 1.0) for i in range(20)]))
    later.merge(results(spark, *[(i, 1, 2.0) for i in range(0, 20, 2)]))
    assert held(later) == [(i, 1.0 + (i % 2 == 0)) for i in range(20)] and later.ids_per_bucket == 4


def test_a_bucket_without_rows_becomes_empty(spark, scratch_dir):
    store = VersionedBuckets(spark, f"{scratch_dir}/cycles")
    rows = spark.createDataFrame([("2022", 1), ("2024", 2)], "cycle string, n int")
    store.replace(rows, F.col("cycle"))
    store.replace(rows.limit(0), F.col("cycle"), ["2024"])
    assert [tuple(r) for r in store.read().collect()] == [("2022", 1)]


def test_compact_dates_may_carry_a_time_and_no_date_a_line_break(spark):
    texts = ["20190503 00:00:00", "20190503", "2019-05-03\n", "20190503\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_sample_date(F.col("t"))).collect()
    assert [r[0] for r in found] == [dt.date(2019, 5, 3), dt.date(2019, 5, 3), None, None]


def test_prior_pollutants_match_by_trimming_and_case_only(spark):
    prior = spark.createDataFrame([("A", " ESCHERICHIA coli "), ("B", "Escherichia  coli")], "AU string, Pollutant string")
    assert [r[0] for r in prior_bacteria_units(prior).collect()] == ["A"]


def test_a_long_chain_takes_few_rounds(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}
