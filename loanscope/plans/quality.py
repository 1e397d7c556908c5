"""Data-quality checks over the raw extracts.

Reference checks (does a loan's borrower or partner exist?) are computed on the
distinct keys first: the loans table is reduced to its distinct foreign keys by
partial aggregation, the few missing keys are found by an anti join against the
master table, and only that small set is joined back to the loan rows. The hot
partner therefore never meets a shuffle join as raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import STATUSES
from loanscope.functions.text import name_key
from loanscope.operators.joins import sized_broadcast

# Known-missing keys are broadcast only below this many rows.
MISSING_KEYS_BROADCAST_ROWS = 1_000_000


def missing_keys(df: DataFrame, key: str, master: DataFrame) -> DataFrame:
    """Distinct non-null values of ``key`` in ``df`` that do not occur in ``master``."""
    used = df.select(key).where(F.col(key).isNotNull()).distinct()
    known = master.select(key).where(F.col(key).isNotNull()).distinct()
    return used.join(known, key, "left_anti")


def flag_missing(df: DataFrame, key: str, master: DataFrame, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: its ``key`` is null or absent from ``master``."""
    missing = missing_keys(df, key, master).withColumn("_missing", F.lit(True))
    joined = df.join(sized_broadcast(missing, MISSING_KEYS_BROADCAST_ROWS), key, "left")
    absent = F.col("_missing").isNotNull() | F.col(key).isNull()
    return joined.withColumn(flag, absent).drop("_missing")


VALIDATION_RULES = (
    "null_loan_id",
    "bad_amount",
    "bad_status",
    "unknown_customer",
    "unknown_institution",
)


def validate_loans(loans: DataFrame, customers: DataFrame, institutions: DataFrame) -> DataFrame:
    """Every loans row (repeats included) with ``reason``: the first rule it breaks, or null."""
    flagged = flag_missing(loans, "customer_id", customers, "_no_customer")
    flagged = flag_missing(flagged, "institution_id", institutions, "_no_institution")
    amount = F.col("loan_amount")
    reason = (
        F.when(F.col("loan_id").isNull(), "null_loan_id")
        .when(amount.isNull() | (amount <= 0), "bad_amount")
        .when(F.col("loan_status").isNull() | ~F.col("loan_status").isin(*STATUSES), "bad_status")
        .when(F.col("_no_customer"), "unknown_customer")
        .when(F.col("_no_institution"), "unknown_institution")
    )
    columns = list(loans.columns)
    return flagged.select(*columns, reason.alias("reason"))


def quarantine_invalid_loans(validated: DataFrame) -> DataFrame:
    """Rows that break a rule, with the rule."""
    return validated.where(F.col("reason").isNotNull())


def valid_loans(validated: DataFrame) -> DataFrame:
    """Rows that break no rule, columns unchanged."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def orphan_loan_references(loans: DataFrame, customers: DataFrame, institutions: DataFrame) -> DataFrame:
    """Distinct (loan_id, customer_id, institution_id) triples whose borrower or partner is unknown."""
    triples = loans.select("loan_id", "customer_id", "institution_id").distinct()
    flagged = flag_missing(triples, "customer_id", customers, "missing_customer")
    flagged = flag_missing(flagged, "institution_id", institutions, "missing_institution")
    return flagged.where(F.col("missing_customer") | F.col("missing_institution")).select(
        "loan_id", "customer_id", "institution_id", "missing_customer", "missing_institution"
    )


def conflicting_loan_snapshots(loans: DataFrame) -> DataFrame:
    """Loans delivered with two or more distinct rows, with their first and last status."""
    # The distinct drops copies map-side before its shuffle, and the per-loan
    # count and min_by/max_by aggregate partially before theirs, so a loan
    # delivered many times never sends its raw rows to one task.
    distinct_rows = loans.where(F.col("loan_id").isNotNull()).distinct()
    first = F.min_by("loan_status", "updated_at")
    last = F.max_by("loan_status", "updated_at")
    m = distinct_rows.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        first.alias("first_status"),
        last.alias("last_status"),
    )
    return m.where(F.col("snapshot_rows") >= 2).withColumn(
        "status_changed", ~F.col("first_status").eqNullSafe(F.col("last_status"))
    )


def namesake_institutions(institutions: DataFrame) -> DataFrame:
    """Name keys (case and blanks ignored) shared by two or more institution ids."""
    rows = institutions.where(F.col("institution_name").isNotNull()).distinct()
    m = rows.groupBy(name_key(F.col("institution_name")).alias("name_key")).agg(
        F.count_distinct("institution_id").alias("ids"),
        F.count_distinct("institution_name").alias("spellings"),
    )
    return m.where(F.col("ids") >= 2).orderBy("name_key")


def column_profile(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Row, null and distinct counts of one column of a table, as one row."""
    value = F.col(f"`{column}`")
    rows = F.count(F.lit(1))
    return df.select(value).agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        rows.alias("row_count"),
        (rows - F.count(value)).alias("null_count"),
        F.count_distinct(value).alias("distinct_count"),
    )


def loan_data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, null and distinct counts for every column of every given raw table.

    Each column is counted on its own, so a task holds the distinct values of one
    column only. Distinct counts of several columns in one aggregation would copy
    every row once per column and hold the values of all of them together. A table
    is read once per column, so it is best stored by column.
    """
    parts = [column_profile(name, df, c) for name, df in tables.items() for c in df.columns]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "column_name")
