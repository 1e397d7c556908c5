"""Classification labels used by the reports.

Each label is a ``when`` chain over native columns; the first matching branch
wins. Thresholds are keyword arguments defaulting to the published rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanscope.functions.exact import exact_ratio_above, exact_ratio_at_least

ACTIVE, CLOSED, DEFAULTED, OVERDUE = "Active", "Closed", "Defaulted", "Overdue"
STATUSES = (ACTIVE, CLOSED, DEFAULTED, OVERDUE)

# Health label and board action per loan status (exact match; others get null).
HEALTH_BY_STATUS = {
    "Active": "Healthy",
    "Closed": "Completed",
    "Defaulted": "Loss Category",
    "Overdue": "High Risk",
}
BOARD_ACTION_BY_STATUS = {
    "Active": "Maintain & Monitor",
    "Closed": "Incentivize Renewal",
    "Defaulted": "Immediate Legal Action",
    "Overdue": "Aggressive Collection",
}

# Income brackets in rupees a year: below 5 lakh, 5 to 15 lakh inclusive, above.
LOW_INCOME, MID_INCOME, HIGH_INCOME = "Low Income (<5L)", "Mid Income (5L-15L)", "High Income (>15L)"


def _lookup(status: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for key, label in mapping.items():
        expr = (F.when(status == key, label) if expr is None else expr.when(status == key, label))
    return expr


def health_classification(status: Column) -> Column:
    return _lookup(status, HEALTH_BY_STATUS)


def board_action(status: Column) -> Column:
    return _lookup(status, BOARD_ACTION_BY_STATUS)


def city_tier_exact(defaults: Column, loans: Column, critical=15, high=10, monitor=5) -> Column:
    """City risk tier from the exact rate 100*defaults/loans.

    No loans means no rate, which falls through to 'SAFE'.
    """
    has = loans > 0
    return (
        F.when(has & exact_ratio_above(defaults, loans, critical), "CRITICAL")
        .when(has & exact_ratio_above(defaults, loans, high), "HIGH RISK")
        .when(has & exact_ratio_above(defaults, loans, monitor), "MONITOR")
        .otherwise("SAFE")
    )


def city_tier_rounded(rate: Column, critical=15, high=10, monitor=5) -> Column:
    """City risk class from an already rounded rate."""
    return (
        F.when(rate > F.lit(Decimal(critical)), "CRITICAL")
        .when(rate > F.lit(Decimal(high)), "HIGH RISK")
        .when(rate > F.lit(Decimal(monitor)), "MONITOR")
        .otherwise("SAFE")
    )


def partner_status_exact(defaults: Column, loans: Column, blacklist=15, probation=5) -> Column:
    """Partnership status from the exact rate: above 15, 5 to 15 inclusive, below 5."""
    has = loans > 0
    return (
        F.when(has & exact_ratio_above(defaults, loans, blacklist), "BLACKLIST CANDIDATE")
        .when(has & exact_ratio_at_least(defaults, loans, probation), "PROBATION")
        .otherwise("PREFERRED PARTNER")
    )


def final_status_rounded(rate: Column, blacklist=15, probation=10) -> Column:
    """Scorecard status from an already rounded rate."""
    return (
        F.when(rate > F.lit(Decimal(blacklist)), "BLACKLIST")
        .when(rate > F.lit(Decimal(probation)), "PROBATION")
        .otherwise("PREFERRED")
    )


def income_bracket(income: Column, low_below=500_000, high_above=1_500_000) -> Column:
    """Income bracket; a null income falls through to the high bracket."""
    return (
        F.when(income < F.lit(Decimal(low_below)), LOW_INCOME)
        .when(income.between(F.lit(Decimal(low_below)), F.lit(Decimal(high_above))), MID_INCOME)
        .otherwise(HIGH_INCOME)
    )
