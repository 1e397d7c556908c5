"""Additive risk measures, the building block the reports share.

``loan_measures`` groups book rows by any key list and returns unrounded,
additive measures. Because every measure is a count or a sum, measures grouped
by a fine key (a borrower, a partner id) can be joined to a dimension and summed
again by a coarse key (a city, a partner name) with the same result as joining
every loan row first. The fine grouping runs with map-side partial aggregation,
which also takes the skew out of hot keys before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import ACTIVE, CLOSED, DEFAULTED, OVERDUE

SUM_TYPE = "decimal(28,2)"

MEASURES = ("rows", "loans", "active", "closed", "overdue", "defaulted", "amount", "amounts", "loss")
_COUNTS = ("rows", "loans", "active", "closed", "overdue", "defaulted", "amounts")


def is_defaulted(status: Column | None = None) -> Column:
    """Only the exact spelling 'Defaulted' counts as a default."""
    return (F.col("loan_status") if status is None else status) == DEFAULTED


def _count_status(word: str) -> Column:
    return F.count(F.when(F.col("loan_status") == word, 1))


def measure_aggregates() -> list[Column]:
    """Aggregate expressions for the measures over raw book rows."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("loan_id").alias("loans"),
        _count_status(ACTIVE).alias("active"),
        _count_status(CLOSED).alias("closed"),
        _count_status(OVERDUE).alias("overdue"),
        _count_status(DEFAULTED).alias("defaulted"),
        F.sum("loan_amount").cast(SUM_TYPE).alias("amount"),
        F.count("loan_amount").alias("amounts"),
        F.coalesce(F.sum(F.when(is_defaulted(), F.col("loan_amount"))), F.lit(0))
        .cast(SUM_TYPE)
        .alias("loss"),
        F.coalesce(F.sum(F.when(F.col("loan_status") == OVERDUE, F.col("loan_amount"))), F.lit(0))
        .cast(SUM_TYPE)
        .alias("overdue_amount"),
    ]


def loan_measures(book: DataFrame, *by: str | Column) -> DataFrame:
    """Measures of book rows grouped by ``by`` (no keys: one global row).

    rows: row count; loans: non-null loan ids; active/closed/overdue/defaulted:
    rows with exactly that status; amount: sum of loan_amount (null if none);
    amounts: non-null amounts; loss: amount of defaulted rows, 0 if none;
    overdue_amount: amount of overdue rows, 0 if none.
    """
    return book.groupBy(*by).agg(*measure_aggregates())


def sum_measures(measures: DataFrame, *by: str | Column) -> DataFrame:
    """Re-aggregate measure rows to a coarser key, keeping every measure additive."""
    aggs = [F.sum(m).cast("bigint").alias(m) for m in _COUNTS]
    aggs.append(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    aggs.append(F.coalesce(F.sum("loss"), F.lit(0)).cast(SUM_TYPE).alias("loss"))
    aggs.append(F.coalesce(F.sum("overdue_amount"), F.lit(0)).cast(SUM_TYPE).alias("overdue_amount"))
    return measures.groupBy(*by).agg(*aggs)


def grand_total(df: DataFrame, column: str) -> Column:
    """Uncorrelated scalar subquery: the sum of ``column`` over all rows of ``df``.

    Spark evaluates it once and inlines the value, so the groups are never
    gathered into a single partition.
    """
    return df.agg(F.sum(column)).scalar()


def with_grand_totals(df: DataFrame, **totals: str) -> DataFrame:
    """``df`` pinned once (reliable checkpoint) with columns holding sums over all its rows.

    ``with_grand_totals(m, total_loss="loss")`` adds ``total_loss``. The sums
    are scalar subqueries over the checkpointed rows, so the pipeline that
    produced ``df`` runs once, and no group is moved into a single partition.
    Meant for aggregated tables (one row per partner, per borrower).
    """
    from loanscope.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    pinned = df.checkpoint()
    return pinned.select("*", *[grand_total(pinned, col).alias(name) for name, col in totals.items()])
