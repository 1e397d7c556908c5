"""Each report equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from loanscope import jobs
from loanscope.plans import reference_sql

from compare import assert_same_rows, duck

REPORTS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and name.isupper() and not name.startswith("_")
)


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, sf_small, con, name):
    df = getattr(jobs, name)(spark, sf_small)
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, con, sql)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """The small copy of the tables with extra nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, duck(odd_dir), sql)
