"""Borrower risk reports.

Loans are reduced to measures per borrower before they meet the borrower table,
so a borrower with many loans costs one row after map-side aggregation and the
join is between two tables of borrower size, co-partitioned on customer_id.

The defaulter reports (``customer_defaulters``, ``customer_high_exposure``,
``collection_priority``) count every book row, disbursed or not; the others
count disbursed rows only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.exact import LAKH, in_lakhs, mean_in_lakhs, pct, round_quotient
from loanscope.functions.labels import income_bracket
from loanscope.functions.text import fold_key
from loanscope.operators.book import disbursed
from loanscope.operators.measures import loan_measures, sum_measures


def borrower_measures(book: DataFrame, borrowers: DataFrame, disbursed_only: bool = True) -> DataFrame:
    """Loan measures per borrower joined to the borrower's latest row (inner)."""
    rows = disbursed(book) if disbursed_only else book
    return loan_measures(rows, "customer_id").join(borrowers, "customer_id")


def customer_loan_summary(measures: DataFrame) -> DataFrame:
    """Per borrower: disbursed loans, total in lakhs and mean loan size in lakhs."""
    return measures.select(
        "customer_id",
        "full_name",
        F.col("loans").alias("total_loan_count"),
        in_lakhs(F.col("amount")).alias("total_disbursed_amount_lakhs"),
        mean_in_lakhs(F.col("amount"), F.col("amounts")).alias("average_loan_size_lakhs"),
    ).orderBy(F.col("total_disbursed_amount_lakhs").desc_nulls_last(), "customer_id")


def customer_defaulters(all_measures: DataFrame) -> DataFrame:
    """Borrowers with at least one defaulted book row, disbursed or not."""
    return (
        all_measures.where(F.col("defaulted") >= 1)
        .select(
            "customer_id",
            "full_name",
            F.col("loans").alias("total_loans_held"),
            F.col("defaulted").alias("defaulted_loan_count"),
            in_lakhs(F.col("loss")).alias("total_defaulted_amount_lakhs"),
        )
        .orderBy(F.col("total_defaulted_amount_lakhs").desc_nulls_last(), "customer_id")
    )


def customer_high_exposure(all_measures: DataFrame, above_lakhs: int = 5) -> DataFrame:
    """Borrowers whose defaulted principal is strictly above ``above_lakhs`` lakhs.

    The limit is tested on the exact sum before rounding.
    """
    limit = F.lit(Decimal(above_lakhs * LAKH))
    return (
        all_measures.where(F.col("loss") > limit)
        .select(
            "customer_id",
            "full_name",
            F.col("defaulted").alias("defaulted_loan_count"),
            in_lakhs(F.col("loss")).alias("total_defaulted_amount_lakhs"),
        )
        .orderBy(F.col("total_defaulted_amount_lakhs").desc_nulls_last(), "customer_id")
    )


def collection_priority(all_measures: DataFrame) -> DataFrame:
    """Defaulting borrowers scored by defaulted lakhs times (1000 - credit score).

    The score is computed exactly from the unrounded loss and rounded once to a
    whole number; a null score gives a null priority, sorted last.
    """
    score = round_quotient(F.col("loss") * (F.lit(1000) - F.col("cibil_score")), F.lit(LAKH), places=0)
    return (
        all_measures.where(F.col("defaulted") >= 1)
        .select(
            "customer_id",
            "full_name",
            "cibil_score",
            in_lakhs(F.col("loss")).alias("total_defaulted_lakhs"),
            score.cast("bigint").alias("collection_priority_score"),
        )
        .orderBy(F.col("collection_priority_score").desc_nulls_last(), "customer_id")
    )


def _rate_columns(m: DataFrame, *keys) -> DataFrame:
    return m.select(
        *keys,
        F.col("loans").alias("total_loans"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
    )


def segment_default_rates(measures: DataFrame) -> DataFrame:
    """Default rate per (employment type, exact annual income), labelled with the bracket.

    The income is not printed, so equal output rows can repeat; they are kept.
    """
    m = sum_measures(measures, "employment_type", "annual_income")
    return _rate_columns(
        m.withColumn("income_bracket", income_bracket(F.col("annual_income"))),
        "employment_type",
        "income_bracket",
    ).orderBy(
        F.col("default_rate_pct").desc_nulls_last(),
        F.col("employment_type").asc_nulls_last(),
        "income_bracket",
        "total_loans",
    )


def income_bracket_default_rates(measures: DataFrame) -> DataFrame:
    """Default rate per (employment type as stored, income bracket)."""
    m = sum_measures(measures, "employment_type", income_bracket(F.col("annual_income")).alias("income_bracket"))
    return _rate_columns(m, "employment_type", "income_bracket").orderBy(
        F.col("employment_type").asc_nulls_last(), "income_bracket"
    )


def normalized_segment_default_rates(measures: DataFrame) -> DataFrame:
    """Default rate per (employment type folded for case and blanks, income bracket)."""
    m = sum_measures(
        measures,
        fold_key(F.col("employment_type")).alias("employment_key"),
        income_bracket(F.col("annual_income")).alias("income_bracket"),
    )
    return _rate_columns(m, "employment_key", "income_bracket").orderBy(
        F.col("employment_key").asc_nulls_last(), "income_bracket"
    )


def cibil_band_default_rates(measures: DataFrame, band: int = 50) -> DataFrame:
    """Default rate per band of ``band`` credit-score points (null scores one band)."""
    start = (F.floor(F.col("cibil_score") / F.lit(band)) * F.lit(band)).cast("int")
    m = sum_measures(measures, start.alias("score_band_start"))
    return _rate_columns(m, "score_band_start").orderBy(F.col("score_band_start").asc_nulls_last())


def customers_without_loans(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Current borrowers whose id appears in no loans row of any version or status."""
    # Distinct ids first: partial aggregation collapses borrowers with many rows.
    holders = loans.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return borrowers.join(holders, "customer_id", "left_anti").select("customer_id", "full_name", "city_id")


def customer_history_scd2(customers: DataFrame) -> DataFrame:
    """Type-2 history: one row per (customer_id, updated_at) with its validity interval.

    ``valid_to`` is the customer's next later extract time (null for the
    current version), so one customer's intervals neither overlap nor leave gaps.
    """
    versions = customers.dropDuplicates(["customer_id", "updated_at"])
    nxt = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at"))
    return versions.select(
        "customer_id",
        "full_name",
        "city_id",
        "employment_type",
        "annual_income",
        "cibil_score",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


HISTORY_ATTRIBUTES = ["full_name", "city_id", "employment_type", "annual_income", "cibil_score"]


def merge_customer_history(history: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge newly extracted borrower rows into a type-2 history table.

    Only borrowers present in ``new_rows`` are rebuilt: their stored versions
    and the new ones are combined (a version already on file counts once), and
    validity intervals are recomputed, which closes each previously current row
    at the next version's extract time. Other borrowers' rows pass unchanged.
    """
    incoming = new_rows.select("customer_id", *HISTORY_ATTRIBUTES, "updated_at")
    if history is None:
        return customer_history_scd2(incoming)
    touched = incoming.select("customer_id").distinct()
    kept = history.join(touched, "customer_id", "left_anti")
    stored = history.join(touched, "customer_id", "left_semi").select(
        "customer_id", *HISTORY_ATTRIBUTES, F.col("valid_from").alias("updated_at")
    )
    rebuilt = customer_history_scd2(stored.unionByName(incoming))
    return kept.select(*rebuilt.columns).unionByName(rebuilt)
