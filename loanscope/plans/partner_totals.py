"""Loan totals per partner and status, kept up to date from new rows alone.

Beside the totals, a table holds each loan's newest row. A refresh looks up only the
loans that have new rows, logs what each of them was and is now, and moves it from its
old total to its new one. The totals of earlier loans are never summed again.

The log of a refresh is complete before its totals are published. If a refresh stops in
between, the next one first publishes those totals from the log. Rows that bring nothing
newer than what is stored change nothing, so the same rows can be applied again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.book import latest_version
from loanscope.operators.joins import sized_broadcast
from loanscope.session import checkpoint_root
from loanscope.sources.sinks import complete_batches, complete_versions, find_version, publish
from loanscope.streaming.upsert import KeyedUpsert

LOAN_STATE = """
    loan_id bigint, updated_at timestamp_ntz,
    institution_id bigint, loan_status string, loan_amount decimal(18,2), counts boolean,
    old_institution_id bigint, old_loan_status string, old_loan_amount decimal(18,2), old_counts boolean
"""
# Refreshes with at most this many changed loans look them up without moving the stored loans.
CHANGED_BROADCAST_ROWS = 1_000_000
TOTAL_KEYS = ("institution_id", "loan_status")


class PartnerTotals:
    """Totals stored under ``folder``: loans and amount per partner and status, of disbursed loans."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.totals_dir = os.path.join(folder, "totals")
        schema = spark.createDataFrame([], LOAN_STATE).schema
        self.loans = KeyedUpsert(os.path.join(folder, "loans"), ["loan_id"], [F.col("updated_at").desc()], schema)

    def refreshes(self) -> int:
        """How many refreshes are complete."""
        return len(complete_versions(self.spark, self.totals_dir))

    def totals(self, refresh: int | None = None) -> DataFrame:
        """``institution_id, loan_status, loans, amount`` after a refresh, the last one by default."""
        number = self.refreshes() - 1 if refresh is None else refresh
        return self.spark.read.parquet(find_version(self.spark, self.totals_dir, f"{number:012d}"))

    def refresh(self, rows: DataFrame) -> DataFrame:
        """Apply newly extracted loan rows; returns the new totals."""
        number = self.refreshes()
        if number in complete_batches(self.spark, self.loans.log_dir):
            self._publish(number)
            number += 1
        self.loans(self._changes(rows), number)
        self._publish(number)
        return self.totals(number)

    def _changes(self, rows: DataFrame) -> DataFrame:
        """Loans with a newer row than the stored one: as they are now, and as they were."""
        checkpoint_root(self.spark)
        now = latest_version(rows, "loan_id", "updated_at", keep_null_keys=False).select(
            "loan_id", "updated_at", *TOTAL_KEYS, "loan_amount", F.col("disbursement_date").isNotNull().alias("counts")
        ).checkpoint()
        wanted = sized_broadcast(now.select("loan_id"), CHANGED_BROADCAST_ROWS)
        before = self.loans.result(self.spark).join(wanted, "loan_id", "left_semi").select(
            "loan_id",
            F.col("updated_at").alias("_stored"),
            *[F.col(c).alias(f"old_{c}") for c in (*TOTAL_KEYS, "loan_amount", "counts")],
        )
        newer = F.col("_stored").isNull() | (F.col("updated_at") > F.col("_stored"))
        return now.join(before, "loan_id", "left").where(newer).drop("_stored")

    def _publish(self, number: int) -> None:
        """Publish the totals of refresh ``number`` from those before it and its log."""
        log = self.spark.read.schema(self.loans.schema).parquet(complete_batches(self.spark, self.loans.log_dir)[number])

        def side(prefix: str, sign: int) -> DataFrame:
            return log.where(f"{prefix}counts").select(
                *[F.col(prefix + c).alias(c) for c in TOTAL_KEYS],
                F.lit(sign).cast("bigint").alias("loans"),
                (F.coalesce(F.col(f"{prefix}loan_amount"), F.lit(0)) * sign).cast("decimal(28,2)").alias("amount"),
            )

        moved = side("", 1).unionByName(side("old_", -1))
        if number:
            moved = moved.unionByName(self.totals(number - 1))
        summed = moved.groupBy(*TOTAL_KEYS).agg(
            F.sum("loans").alias("loans"), F.sum("amount").cast("decimal(28,2)").alias("amount")
        )
        publish(summed.where("loans > 0"), self.totals_dir, f"{number:012d}")


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both totals side by side, one row per partner and status that either of them has."""
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(28,2)")
    old = before.select(*TOTAL_KEYS, "loans", "amount", none.alias("loans_after"), nothing.alias("amount_after"))
    new = after.select(*TOTAL_KEYS, none, nothing, "loans", "amount")
    return (
        old.union(new)
        .groupBy(*TOTAL_KEYS)
        .agg(
            F.sum("loans").alias("loans_before"),
            F.sum("amount").cast("decimal(28,2)").alias("amount_before"),
            F.sum("loans_after").alias("loans_after"),
            F.sum("amount_after").cast("decimal(28,2)").alias("amount_after"),
        )
    )
