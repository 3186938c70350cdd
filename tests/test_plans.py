"""Plan checks: no Python per row, no nested loops, aggregates before shuffles."""

import os

import pytest

from tests.jobs import job

JOBS = ("final_assessment", "is_summary", "gm_assessment", "gm_rolling", "qc_listing", "station_sample_inventory")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_nested_loops(spark, data_root, name):
    text = plan_text(job(name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("name", ("is_summary", "gm_assessment"))
def test_verdicts_need_no_sample_join(spark, data_root, name):
    text = plan_text(job(name)(spark, os.path.join(data_root, "sf0.001")))
    assert "SortMergeJoin" not in text


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _name(node):
    return node.getClass().getSimpleName()


def _rows_reach_scan_unaggregated(node):
    """Whether a path from `node` down to a scan of the results passes no aggregate."""
    name = _name(node)
    if name == "HashAggregateExec":
        return False
    if name == "FileSourceScanExec":
        return "DateSampled" in _own_text(node)
    return any(_rows_reach_scan_unaggregated(child) for child in _children(node))


def _own_text(node):
    return node.toString().split("\n")[0]


def _shuffles_of_rows(node, found):
    if _name(node) == "ShuffleExchangeExec" and "hashpartitioning(ID#" not in _own_text(node):
        if _rows_reach_scan_unaggregated(_children(node)[0]):
            found.append(_own_text(node))
    for child in _children(node):
        _shuffles_of_rows(child, found)
    return found


@pytest.mark.parametrize("name", ("is_summary", "gm_assessment", "final_assessment", "gap_failures"))
def test_samples_are_shuffled_only_by_result_id(spark, data_root, name):
    """Verdicts shuffle pre-aggregated rows only: a hot unit never lands in one task."""
    df = job(name)(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        assert _shuffles_of_rows(plan, []) == []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ("gm_rolling", "gm_failing_windows"))
def test_sample_rows_spread_by_pairing_and_day(spark, data_root, name):
    """Per-sample GM outputs shuffle rows by (pairing, day), never by whole pairing."""
    df = job(name)(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffles = _shuffles_of_rows(df._jdf.queryExecution().executedPlan(), [])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert shuffles
    assert all("CollectionDate" in text for text in shuffles), shuffles
