"""Every job with expected SQL beside its code returns the same rows as that
SQL run by DuckDB over the same tables (order ignored, shares rounded)."""

from __future__ import annotations

import pytest

from gridshare.jobs import JOBS
from gridshare.expected import expected_sql, expected_sql_names
from tests.compare import assert_same

CHECKED = [name for name in expected_sql_names() if name in JOBS]


def test_every_expected_sql_has_a_job():
    assert set(expected_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("name", CHECKED)
def test_small_tables(spark, small_dir, name):
    assert_same(JOBS[name](spark, small_dir), expected_sql(name), small_dir)


@pytest.mark.parametrize("name", CHECKED)
def test_odd_tables(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), expected_sql(name), odd_dir)
