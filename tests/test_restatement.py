"""Restated verdicts, the tally change log and the readable reports, against plain computations."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from attainment.functions.limits import individual_limit
from attainment.operators.current import latest_versions
from attainment.operators.restatement import restated_verdicts
from attainment.plans import individual, reports, streams
from attainment.plans.inputs import Inputs
from attainment.plans.reports import PUBLISHED_AT, final_verdicts
from attainment.rules import Rules
from attainment.sources.report_text import plain_decimal, read_records, write_records
from attainment.streaming.tallies import tagged_rows
from attainment.streaming.tally_log import run_tally_log
from tests.compare import normalized
from tests.test_streaming import split_deliveries


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def inputs_before(spark, folder, cutoff):
    inputs = Inputs(spark, folder)
    inputs.results = inputs.results.filter(F.col("LoadedAt") < F.lit(cutoff))
    return inputs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_both_editions_equal_separate_assessments(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = reports.verdict_restatement(spark, folder).collect()
    key = lambda r: (r.AU, r.Season, r.SiteType, r.ORW, r.method)
    before = {key(r): r.ASSESSMENT for r in final_verdicts(inputs_before(spark, folder, PUBLISHED_AT)).collect()}
    after = {key(r): r.ASSESSMENT for r in final_verdicts(Inputs(spark, folder)).collect()}
    assert {key(r): (r.assessment_published, r.assessment_restated) for r in got} == {
        k: (before.get(k), after.get(k)) for k in before.keys() | after.keys()}

    def pairings(inputs, tagged):
        found = defaultdict(set)
        for r in tagged(inputs).filter(F.col("ResultValue").isNotNull()).collect():
            found[r.AU, r.bact_season, r.SiteType, r.ORW].add((r.ID, r.CollectionDate, r.ResultValue))
        return found

    for method, tagged in (("IS", lambda i: i.tagged), ("GM", lambda i: i.tagged_gm)):
        old = pairings(inputs_before(spark, folder, PUBLISHED_AT), tagged)
        new = pairings(Inputs(spark, folder), tagged)
        for r in (r for r in got if r.method == method):
            changed = {i for i, *_ in old[key(r)[:4]] ^ new[key(r)[:4]]}
            assert r.n_results_changed == len(changed), r


def test_nothing_loaded_since_changes_nothing(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    same = restated_verdicts(inputs.results, inputs.sites, inputs.units, late).collect()
    assert same and all(r.assessment_published == r.assessment_restated and r.n_results_changed == 0 for r in same)


def brute_log(spark, folder):
    """Replay the load dates one by one and compare what counts before and after."""
    inputs, rules = Inputs(spark, folder), Rules()
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    versions = inputs.results.dropDuplicates(["ID", "LoadedAt"]).withColumn("_at", F.unix_micros("LoadedAt"))
    day = lambda micros: dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)
    history = defaultdict(set)
    for r in versions.select("ID", "_at").collect():
        history[r.ID].add(r["_at"])
    counted = defaultdict(dict)
    carried = tagged_rows(versions, inputs.sites, inputs.units, rules, carry=("_at",))
    for r in carried.withColumn("_limit", limit).collect():
        counted[r.ID, r["_at"]][r.bact_pairing] = None if r["_limit"] is None else r.ResultValue > r["_limit"]
    log, limited = defaultdict(lambda: [0, 0, 0, 0]), {}
    for result, times in history.items():
        before, days = {}, {}
        for at in sorted(times):
            days[day(at)] = at
        for number, (loaded, at) in enumerate(days.items()):
            after = counted.get((result, at), {})
            for pairing in before.keys() | after.keys():
                limited[pairing] = (before | after)[pairing] is not None
                was, now = pairing in before, pairing in after
                above, still = bool(before.get(pairing)), bool(after.get(pairing))
                if (was, above) != (now, still):
                    entry = log[loaded, pairing]
                    entry[0 if number == 0 else 1] += 1
                    entry[2] += now - was
                    entry[3] += still - above
            before = after
    expected, totals = [], defaultdict(lambda: [0, 0])
    for (loaded, pairing), (added, revised, samples, above) in sorted(log.items()):
        totals[pairing][0] += samples
        totals[pairing][1] += above
        n, exceed = totals[pairing]
        has = limited[pairing]
        expected.append((loaded, pairing, added, revised, samples, above if has else None, n, exceed if has else None))
    return normalized(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tally_log_equals_a_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert rows(streams.stream_tally_changes(spark, folder)) == brute_log(spark, folder)


def test_tally_log_survives_restart_and_late_deliveries(spark, data_root, scratch_dir):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    os.makedirs(landing)
    for path in reversed(split_deliveries(data_root, scratch_dir, parts=2)):
        os.rename(path, os.path.join(landing, os.path.basename(path)))
        log = run_tally_log(spark, landing, inputs.sites, inputs.units, state)
    assert rows(log) == brute_log(spark, inputs.base)


def test_plain_decimals(spark):
    values = [2 / 9, 2 / 3, 0.00005, 0.0, 1.0, 0.25, 1 / 30000, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal(F.col("v"))).collect()]
    assert got == ["0.222222222222222", "0.666666666666667", "0.00005", "0", "1", "0.25", "0.0000333333333333333", None]


def test_records_keep_awkward_text(spark, scratch_dir):
    # Made-up values with quotes, commas, a line feed, edge spaces and a literal NA.
    df = spark.createDataFrame([('b"q', 2), ("a,\nx ", None), ("NA", 1), (None, 3)], "name string, n int")
    write_records(df, [F.col("n")], f"{scratch_dir}/report")
    got = {r.record_no: r.record for r in read_records(spark, f"{scratch_dir}/report").collect()}
    assert got == {1: '"name","n"', 2: '"a,\nx ",NA', 3: '"NA",1', 4: '"b""q",2', 5: "NA,3"}


def test_report_files_hold_all_rows_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = reports.assessment_report_files(spark, folder).collect()
    records = {name: [r.record for r in sorted(found, key=lambda r: r.record_no) if r.report == name]
               for name in ("assessments", "is_summary")}
    text = lambda v: "NA" if v is None else f'"{v}"'
    final = reports.final_assessment(spark, folder).collect()
    part = lambda r: 1 if r.method == "IS" else 2 if r.ASSESSMENT == "FAIL" else 3
    final.sort(key=lambda r: (part(r), "-".join(v or "NA" for v in r[:4]).encode()))
    assert records["assessments"] == ['"AU","Season","SiteType","ORW","ASSESSMENT","method"',
                                      *[",".join(map(text, r)) for r in final]]
    pairings = sorted(r.bact_pairing.encode() for r in individual.is_summary(spark, folder).collect())
    assert [r.split('"')[1].encode() for r in records["is_summary"][1:]] == pairings
    assert Counter(r.report for r in found) == {k: len(v) for k, v in records.items()}
