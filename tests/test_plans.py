"""Physical plan shape of the reports: no Python, one loans scan, pruning, map-side reduction."""

from __future__ import annotations

import re

import pytest

from loanscope import jobs

CORE = [
    "status_distribution",
    "portfolio_kpis",
    "portfolio_risk_rates",
    "status_value_share",
    "portfolio_health_summary",
    "city_volume",
    "city_default_rates",
    "city_exposure",
    "city_risk_tiers",
    "city_risk_dashboard",
    "customer_loan_summary",
    "customer_defaulters",
    "customer_high_exposure",
    "segment_default_rates",
    "collection_priority",
    "institution_volume",
    "institution_default_rates",
    "institution_loss_contribution",
    "institution_partner_status",
    "institution_scorecard",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_reports_stay_in_the_jvm(spark, sf_tiny, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", [n for n in CORE if n != "institution_loss_contribution"])
def test_loans_are_scanned_once(spark, sf_tiny, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_tiny))
    assert len(re.findall(r"FileScan parquet [^\n]*loans\.parquet", plan)) == 1


def test_book_dedupe_limits_rows_before_the_shuffle(spark, sf_tiny):
    plan = plan_text(jobs.status_distribution(spark, sf_tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_city_table_is_broadcast(spark, sf_tiny):
    plan = plan_text(jobs.city_risk_dashboard(spark, sf_tiny))
    assert "BroadcastExchange" in plan
    assert re.search(r"FileScan parquet [^\n]*dim_city\.parquet", plan)


def test_partner_measures_are_reduced_before_the_join(spark, sf_tiny):
    plan = plan_text(jobs.institution_scorecard(spark, sf_tiny))
    assert re.search(r"HashAggregate\(keys=\[institution_id#\d+L\], functions=\[partial_count", plan)


def test_borrower_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = plan_text(jobs.city_risk_dashboard(spark, sf_tiny))
    schemas = re.findall(r"customers\.parquet[^\n]*ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("full_name" not in s and "annual_income" not in s for s in schemas)


@pytest.mark.parametrize(
    "name", ["status_transition_matrix", "cure_rate_by_month", "roll_rate_by_month", "customer_history_scd2"]
)
def test_next_rows_come_from_one_window_per_key(spark, sf_tiny, monkeypatch, name):
    # A published table is read back as a plain scan, so the plan that wrote it counts too.
    published, publish = [], jobs.publish
    monkeypatch.setattr(jobs, "publish", lambda table, folder: published.append(table) or publish(table, folder))
    result = getattr(jobs, name)(spark, sf_tiny)
    plan = "\n".join(plan_text(table) for table in (*published, result))
    assert "lead(" in plan and "Join" not in plan


def test_as_of_lookup_takes_the_pair_join_when_no_key_has_many_versions(spark, sf_tiny):
    # Borrowers here have one to three versions, so the sequence path is not planned.
    plan = plan_text(jobs.customer_profile_at_loan_snapshot(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_overdue_months_are_not_gathered_again(spark, sf_tiny):
    # A loan can stay overdue for years, so there are many more months than events.
    plan = plan_text(jobs.overdue_days_by_month(spark, sf_tiny))
    assert "lead(" in plan and not re.search(r"Aggregate\(keys=\[loan_id", plan)


def test_profile_holds_the_values_of_one_column_at_a_time(spark, sf_tiny):
    plan = plan_text(jobs.loan_data_quality_profile(spark, sf_tiny))
    assert "Expand" not in plan and not re.search(r"HashAggregate\(keys=\[[^\]]*,", plan)
