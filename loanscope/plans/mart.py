"""One wide row per loan, so that reports and analysts need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.joins import sized_broadcast

LOAN_COLUMNS = (
    "loan_id", "customer_id", "institution_id", "loan_amount", "loan_status", "disbursement_date", "updated_at"
)


def loan_risk_mart(current: DataFrame, borrowers: DataFrame, geography: DataFrame, partners: DataFrame) -> DataFrame:
    """Current loans with their borrower, the borrower's place and the partner's name.

    Loans stay whatever is missing, with nulls in its place. Each joined table has
    one row per key; of a partner's several names the smallest counts.
    """
    people = borrowers.select("customer_id", "employment_type", "annual_income", "cibil_score", "city_id")
    names = partners.groupBy("institution_id").agg(F.min("institution_name").alias("institution_name"))
    return (
        current.join(people, "customer_id", "left")
        .join(sized_broadcast(geography.drop("state_id")), "city_id", "left")
        .join(sized_broadcast(names), "institution_id", "left")
        .select(
            *LOAN_COLUMNS,
            "employment_type",
            "annual_income",
            "cibil_score",
            "city_id",
            "city_name",
            "tier_classification",
            "state_name",
            "region",
            "institution_name",
        )
    )
