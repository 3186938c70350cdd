"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from attainment.plans.reference import reference_names, reference_sql
from tests.compare import assert_same
from tests.jobs import job


@pytest.mark.parametrize("name", reference_names())
def test_smallest_scale(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(job(name)(spark, folder), reference_sql(name), folder)


@pytest.mark.parametrize("name", reference_names())
def test_odd_rows(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    assert_same(job(name)(spark, folder), reference_sql(name), folder)
