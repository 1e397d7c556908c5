"""The loss distribution equals a full enumeration of who defaults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

import numpy as np

from loanscope import jobs
from loanscope.plans.reserves import add_all, add_losses, group_loss, portfolio_loss_distribution
from loanscope.sources.tables import CUSTOMERS_SCHEMA, LOANS_SCHEMA


def test_small_book_by_enumeration(spark):
    """Two score bands, one without a score; half of a lakh rounds up."""
    day = dt.datetime(2025, 1, 1)
    amounts = [(1, 150_000, "Active"), (1, 250_000, "Overdue"), (1, 900_000, "Defaulted"), (2, 1_000_000, "Active"),
               (2, 149_999, "Active"), (2, 5, "Defaulted"), (3, 300_000, "Active"), (9, 700_000, "Active"), (2, -5, "Active")]
    loans = [(n, c, 1, Decimal(a), s, dt.date(2024, 1, 1), day) for n, (c, a, s) in enumerate(amounts)]
    people = [(c, "x", 1, "Student", None, score, day) for c, score in ((1, 610), (2, None), (3, 820))]
    found = portfolio_loss_distribution(
        spark.createDataFrame(loans, LOANS_SCHEMA), spark.createDataFrame(people, CUSTOMERS_SCHEMA)
    ).collect()

    live = [(2, 1 / 3), (3, 1 / 3), (10, 1 / 4), (1, 1 / 4), (3, 0.0)]
    chances = np.zeros(20)
    for who in product((0, 1), repeat=len(live)):
        chances[sum(w * loss for w, (loss, _) in zip(who, live))] += np.prod([p if w else 1 - p for w, (_, p) in zip(who, live)])
    want = {level: int(np.argmax(np.cumsum(chances) >= float(level) / 100 - 1e-12)) for level in (r.confidence_pct for r in found)}
    assert len(found) == 100 and {r.confidence_pct: r.loss_lakhs for r in found} == want
    assert {round(r.expected_loss_lakhs, 9) for r in found} == {round(sum(loss * p for loss, p in live), 9)}


def test_groups_merge_exactly():
    one_by_one = add_all([group_loss(0.3, 7, 1)] * 200)
    at_once = group_loss(0.3, 7, 200)
    full = np.zeros(1401)
    full[at_once[0] : at_once[0] + len(at_once[1])] = at_once[1]
    other = np.zeros(1401)
    other[one_by_one[0] : one_by_one[0] + len(one_by_one[1])] = one_by_one[1]
    assert np.abs(full - other).max() < 1e-13
    low, mass = add_losses(group_loss(1.0, 5, 3), group_loss(0.0, 5, 3))
    assert low == 15 and mass.tolist() == [1.0]


def test_whole_book(spark, sf_small):
    rows = sorted(jobs.portfolio_loss_distribution(spark, sf_small).collect())
    losses = [r.loss_lakhs for r in rows]
    assert losses == sorted(losses) and losses[0] < rows[0].expected_loss_lakhs < losses[-1]


def test_no_loans(spark):
    found = portfolio_loss_distribution(spark.createDataFrame([], LOANS_SCHEMA), spark.createDataFrame([], CUSTOMERS_SCHEMA))
    assert {(r.loss_lakhs, r.expected_loss_lakhs) for r in found.collect()} == {(0, 0.0)}
