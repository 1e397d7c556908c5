"""Cross-report invariants and output order on the sf0.01 tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanscope import jobs


@pytest.fixture(scope="module")
def book(spark, sf_small):
    return jobs.BookInputs(spark, sf_small)


def _ids(df) -> set:
    return {r[0] for r in df.select("customer_id").collect()}


def test_status_counts_add_up_to_the_book(spark, sf_small, book):
    counts = jobs.status_distribution(spark, sf_small).agg(F.sum("loan_count")).first()[0]
    kpis = jobs.portfolio_kpis(spark, sf_small).first()
    disbursed = book.book.where(F.col("disbursement_date").isNotNull())
    null_ids = disbursed.where(F.col("loan_id").isNull()).count()
    assert counts == disbursed.count() == kpis["total_loans"] + null_ids


def test_shares_sum_to_one_hundred(spark, sf_small):
    for name, col in [
        ("status_distribution", "percentage_of_portfolio"),
        ("status_value_share", "percentage_of_total_value"),
        ("portfolio_health_summary", "pct_of_count"),
        ("institution_loss_contribution", "loss_contribution_pct"),
    ]:
        df = getattr(jobs, name)(spark, sf_small)
        rows = df.count()
        total = df.agg(F.sum(col)).first()[0]
        assert abs(total - Decimal(100)) <= Decimal("0.005") * rows, name


def test_defaulter_reports_agree_on_borrowers(spark, sf_small):
    defaulters = _ids(jobs.customer_defaulters(spark, sf_small))
    assert _ids(jobs.customer_high_exposure(spark, sf_small)) <= defaulters
    assert _ids(jobs.collection_priority(spark, sf_small)) == defaulters


def test_window_shares_equal_shares_of_the_scalar_total(spark, sf_small):
    from decimal import ROUND_HALF_UP

    rows = jobs.status_distribution(spark, sf_small).collect()
    total = sum(r["loan_count"] for r in rows)
    for r in rows:
        exact = (Decimal(100) * r["loan_count"] / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["percentage_of_portfolio"] == exact


@pytest.mark.parametrize(
    "name, col, tie",
    [
        ("status_distribution", "loan_count", "loan_status"),
        ("city_risk_dashboard", "losses_cr", "city_name"),
        ("collection_priority", "collection_priority_score", "customer_id"),
        ("institution_scorecard", "default_rate_pct", "institution_name"),
        ("customer_loan_summary", "total_disbursed_amount_lakhs", "customer_id"),
    ],
)
def test_reports_come_sorted(spark, sf_small, name, col, tie):
    rows = [(r[col], r[tie]) for r in getattr(jobs, name)(spark, sf_small).collect()]

    def key(pair):
        value, t = pair
        # Descending on the value with nulls last, then ascending on the tie key with nulls last.
        return (value is None, -value if value is not None else 0, t is None, t if t is not None else 0)

    assert rows == sorted(rows, key=key)
