"""Approximate jobs against exact answers computed by brute force in DuckDB."""

import math
import os

from tests.compare import duckdb_rows
from tests.jobs import job

EXACT_VALUES = """
WITH RECURSIVE
{common}
SELECT bact_pairing, list(ResultValue ORDER BY ResultValue) AS sorted_values FROM is_rows GROUP BY bact_pairing
"""
EXACT_DAYS = """
WITH RECURSIVE
{common}
SELECT AU, count(*) AS n_sample, count(DISTINCT CollectionDate) AS days FROM period_rows GROUP BY AU
"""


def _common():
    from attainment.plans.reference import COMMON, SQL_DIR

    return (SQL_DIR / f"{COMMON}.sql").read_text().strip()


def test_quantiles_are_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.bact_pairing: r for r in job("result_quantiles_by_pairing")(spark, folder).collect()}
    _, exact = duckdb_rows(EXACT_VALUES.format(common=_common()), folder)
    assert set(got) == {pairing for pairing, _ in exact}
    for pairing, values in exact:
        n = len(values)
        row = got[pairing]
        assert row.n_sample == n
        slack = max(1, 0.01 * n)
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (pairing, value)
            assert min(abs(rank - target) for rank in ranks) <= slack, (pairing, p, value)


def test_sampled_days_are_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.AU: r for r in job("approx_sampled_days_by_au")(spark, folder).collect()}
    _, exact = duckdb_rows(EXACT_DAYS.format(common=_common()), folder)
    assert set(got) == {au for au, _, _ in exact}
    close = 0
    for au, n_sample, days in exact:
        row = got[au]
        assert row.n_sample == n_sample and row.approx_days <= n_sample
        close += abs(row.approx_days - days) <= 0.05 * days
    assert close >= 0.95 * len(exact)
