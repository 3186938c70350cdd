"""Whole runs: legacy positional input, every cycle at once, history, snapshot load."""

import datetime as dt
import os

from pyspark.sql import functions as F

from attainment.plans import cycles, ingest, reports
from attainment.plans.audits import unparseable_dates
from attainment.plans.cycles import legacy_samples, legacy_verdicts
from attainment.sources.tables import bind_legacy, read_table
from tests.compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _legacy_rows():
    """Made-up legacy rows: a failing stream season, a failing lake window, a QC-failed unit."""
    out = []
    day = dt.date(2019, 5, 6)
    for i, value in enumerate([411, 411] + [10] * 6):
        d = day + dt.timedelta(days=7 * i)
        out.append(("WQ_1", "S1", f"{d.month}/{d.day}/{d.year}", " E. coli\t", float(value), "River/Stream", "N",
                    50.0, 100 + i))
    for i, offset in enumerate((0, 7, 14, 21, 30)):
        d = dt.date(2019, 6, 3) + dt.timedelta(days=offset)
        out.append(("WQ_2-B", "S2", f"{d.month}/{d.day}/{d.year % 100:02d}", "E. coli", 200.0, "LAKES", "N", 80.0,
                    None))
    for i in range(8):
        d = day + dt.timedelta(days=7 * i)
        out.append(("WQ_3", "S3", f"{d.month}/{d.day}/{d.year}", "E. coli", 9999.0, "River/Stream", "N", 50.0, 300 + i))
    out.append(("WQ_1", "S1", "N/A", "E. coli", 9999.0, "River/Stream", "N", 50.0, 999))
    return out


def test_legacy_binds_by_position_and_excludes_failed_units(spark):
    names = [f"c{i}" for i in range(1, 10)]
    legacy = spark.createDataFrame(_legacy_rows(), names)
    legacy = legacy.withColumnRenamed("c2", "SiteID").withColumnRenamed("c4", "ParameterName").withColumnRenamed(
        "c5", "ResultValue").withColumnRenamed("c6", "SiteType").withColumnRenamed("c8", "WS_SQMI").withColumnRenamed(
        "c9", "RecordID")
    failures = spark.createDataFrame([("WQ_3-E. coli", "Fail", None), ("WQ_2-B-E. coli", "FAIL", None)],
                                     "Pollutant_Pairs string, Decision string, Notes string")
    final, summary = legacy_verdicts(legacy_samples(bind_legacy(legacy), failures))
    got = {(r.AU, r.Season, r.method): r.ASSESSMENT for r in final.collect()}
    assert got == {("WQ_1", "PRIMARY", "IS"): "FAIL", ("WQ_2-B", "PRIMARY", "GM"): "FAIL"}
    assert {r.bact_pairing: (r.n_sample, r.n_exceed) for r in summary.collect()} == {
        "WQ_1-PRIMARY-River/Stream-N": (8, 2)}


def test_cycle_2024_equals_current_assessment(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    by_cycle = cycles.multi_cycle_assessment(spark, folder)
    assert rows(by_cycle.filter(F.col("cycle") == "2024").drop("cycle")) == rows(reports.final_assessment(spark, folder))
    assert by_cycle.select("cycle").distinct().count() >= 2


def test_rerunning_one_cycle_replaces_only_it(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch_dir, "verdicts")
    everything = cycles.multi_cycle_assessment(spark, folder)
    cycles.write_cycle_verdicts(everything, path)
    after = cycles.rerun_cycle(spark, folder, "2024", path)
    assert rows(after) == rows(everything)


def test_history_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    by_cycle = cycles.multi_cycle_assessment(spark, folder).collect()
    history = {}
    for r in by_cycle:
        history.setdefault((r.AU, r.Season, r.SiteType, r.ORW, r.method), []).append((r.cycle, r.ASSESSMENT))
    expected = []
    for key, seq in history.items():
        seq.sort()
        for (c1, a1), (c2, a2) in zip(seq, seq[1:]):
            if a1 != a2:
                expected.append((*key, c1, c2, a1, a2))
    assert rows(cycles.cycle_verdict_history(spark, folder)) == normalized(expected)


def test_snapshot_covers_every_id_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    typed = ingest.results_snapshot_load(spark, folder)
    every_id = read_table(spark, folder, "merged_data").select("ID").distinct()
    assert typed.count() == typed.select("ID").distinct().count()
    assert typed.filter(F.col("SampleDate").isNull()).count() == 0
    bad = unparseable_dates(spark, folder).select("ID")
    assert typed.select("ID").join(bad, "ID").count() == 0
    assert typed.select("ID").unionByName(bad).distinct().count() == every_id.count()
