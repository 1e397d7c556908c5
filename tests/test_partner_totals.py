"""Stored totals follow new rows, and repeated or interrupted refreshes leave them right."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loanscope.operators.book import current_loans, disbursed
from loanscope.plans.partner_totals import PartnerTotals
from loanscope.sources.tables import read_table


def afresh(rows):
    book = disbursed(current_loans(rows)).groupBy("institution_id", "loan_status")
    amount = F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("decimal(28,2)")
    return sorted(map(tuple, book.agg(F.count(F.lit(1)), amount).collect()), key=repr)


def stored(totals):
    return sorted(map(tuple, totals.select("institution_id", "loan_status", "loans", "amount").collect()), key=repr)


@pytest.fixture()
def totals(spark):
    return PartnerTotals(spark, tempfile.mkdtemp(prefix="loanscope-totals-"))


@pytest.fixture(scope="module")
def halves(spark, sf_tiny):
    loans = read_table(spark, sf_tiny, "loans").cache()
    cut = F.lit("2026-01-01").cast("timestamp_ntz")
    return loans, loans.where(F.col("updated_at") <= cut), loans.where(F.col("updated_at") > cut)


def test_refresh_equals_totals_built_afresh(totals, halves):
    loans, old, new = halves
    assert stored(totals.refresh(old)) == afresh(old)
    assert stored(totals.refresh(new)) == afresh(loans)
    assert stored(totals.refresh(new)) == afresh(loans)  # the same rows again
    assert stored(totals.refresh(old)) == afresh(loans)  # older rows again


def test_stop_between_log_and_totals(totals, halves, monkeypatch):
    loans, old, new = halves
    totals.refresh(old)

    def stop(number):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(totals, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            totals.refresh(new)
    assert stored(totals.totals()) == afresh(old)
    assert stored(totals.refresh(new)) == afresh(loans)


def test_loan_that_moves_and_leaves(spark, totals):
    """A loan changes partner, then loses its disbursement date."""
    kind = "loan_id bigint, customer_id bigint, institution_id bigint, loan_amount decimal(18,2), loan_status string, disbursement_date date, updated_at timestamp_ntz"
    row = lambda partner, paid, day: spark.sql(
        f"select 1L, 1L, {partner}L, 5.00BD, 'Active', {paid}, timestamp_ntz'2025-01-0{day}'"
    ).toDF(*[c.split()[0] for c in kind.split(", ")])
    assert [r.institution_id for r in totals.refresh(row(7, "date'2024-01-01'", 1)).collect()] == [7]
    assert [r.institution_id for r in totals.refresh(row(8, "date'2024-01-01'", 2)).collect()] == [8]
    assert totals.refresh(row(8, "cast(null as date)", 3)).count() == 0
