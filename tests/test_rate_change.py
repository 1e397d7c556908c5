"""The parts that partners play in a change of the default rate add up to it."""

from __future__ import annotations

from decimal import Decimal

from loanscope.plans.rate_change import effects


def test_effects_add_up_to_the_change():
    # Loans and defaults before and after: one partner leaves, one is new, one gets worse.
    partners = [(40, 4, 0, 0), (0, 0, 30, 6), (60, 6, 70, 14)]
    found = [effects(*p, 100, 10, 100) for p in partners]
    assert sum(mix + rate for mix, rate in found) == 100 * (Decimal(20) - 10) / 100
    assert found[0][1] == 0 and found[1][0] == 0


def test_an_empty_book_explains_nothing():
    assert effects(0, 0, 5, 1, 0, 0, 5) == (None, None)
    assert effects(5, 1, 0, 0, 5, 1, 0) == (None, None)


def test_halves_go_away_from_zero():
    # The new rate differs by one loan in 200,000,000: half of the last place.
    loans = 200_000_000
    assert effects(loans, 1, loans, 2, loans, 1, loans)[1] == Decimal("0.000001")
    assert effects(loans, 2, loans, 1, loans, 2, loans)[1] == Decimal("-0.000001")
