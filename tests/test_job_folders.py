"""Jobs run again with the same output folder go on from what is there."""

from __future__ import annotations

import os
import tempfile

import pytest

from loanscope import jobs
from loanscope.sources.sinks import complete_versions
from loanscope.sources.tables import read_raw, table_path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="loanscope-job-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [jobs.stream_loan_status_feed, jobs.ingest_loan_snapshot, jobs.refresh_partner_totals])
def test_second_run_leaves_the_same_table(spark, sf_tiny, folder, job):
    first = rows(job(spark, sf_tiny, folder))
    assert first and rows(job(spark, sf_tiny, folder)) == first


def test_borrower_history_grows_by_later_extracts(spark, sf_tiny, folder):
    """An extract up to 2025 is merged first, the whole one afterwards."""
    early = os.path.join(folder, "early")
    old = read_raw(spark, sf_tiny, "customers").where("updated_at < '2026-01-01'")
    old.write.parquet(table_path(early, "customers"))
    history = os.path.join(folder, "history")
    before = jobs.customer_history_scd2(spark, early, history).count()
    merged = rows(jobs.customer_history_scd2(spark, sf_tiny, history))
    assert len(merged) > before and merged == rows(jobs.customer_history_scd2(spark, sf_tiny))
    assert len(complete_versions(spark, history)) == 2
