"""Every job that has a SQL statement of its result is checked against DuckDB running that SQL."""

from __future__ import annotations

import glob
import os

import pytest

from cardlife.plans import jobs
from tests.compare import assert_same, duck

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__))
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_small_data(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duck(small_dir), _sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_data(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), _sql(name))
