"""Partner risk seen against time and against the borrowers a partner serves."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.exact import pct
from loanscope.functions.labels import income_bracket
from loanscope.operators.book import disbursed
from loanscope.operators.measures import is_defaulted, loan_measures, sum_measures
from loanscope.session import checkpoint_root

SCORE_BAND = 50
# A partner is taken to have changed once its score reaches this.
ALARM_SCORE = 4.0
# The change looked for: defaults half as many again as expected.
WORSE_BY = 1.5


def partner_vintage_default_rates(book: DataFrame, partners: DataFrame) -> DataFrame:
    """Default rate per partner name and calendar year of disbursement."""
    per_id = loan_measures(disbursed(book), "institution_id", F.year("disbursement_date").alias("vintage_year"))
    return (
        sum_measures(per_id.join(partners, "institution_id"), "institution_name", "vintage_year")
        .select(
            "institution_name",
            "vintage_year",
            F.col("loans").alias("total_loans"),
            F.col("defaulted").alias("defaulted_loans"),
            pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
        )
        .orderBy(F.col("institution_name").asc_nulls_last(), "vintage_year")
    )


def partner_defaults_adjusted_for_borrowers(
    current: DataFrame, borrowers: DataFrame, partners: DataFrame, min_loans: int = 50
) -> DataFrame:
    """Each partner name's defaults against those its borrowers' scores and incomes predict.

    Borrowers fall into segments of credit-score band and income bracket. A loan is
    expected to default at its segment's rate over all partners. Loans are counted
    per borrower and partner before they meet the borrowers, and per segment and
    partner afterwards; everything else works on that small table.
    """
    checkpoint_root(current.sparkSession)
    segment = ["_band", "_bracket"]
    placed = borrowers.select(
        "customer_id",
        F.floor(F.col("cibil_score") / SCORE_BAND).alias("_band"),
        income_bracket(F.col("annual_income")).alias("_bracket"),
    )
    counts = (
        loan_measures(disbursed(current), "customer_id", "institution_id")
        .join(placed, "customer_id")
        .groupBy(*segment, "institution_id")
        .agg(F.sum("rows").alias("loans"), F.sum("defaulted").alias("defaults"))
        .checkpoint()
    )
    rates = counts.groupBy(*segment).agg((F.sum("defaults") / F.sum("loans")).alias("rate")).alias("r")
    same = F.col("c._band").eqNullSafe(F.col("r._band")) & (F.col("c._bracket") == F.col("r._bracket"))
    expected = F.col("expected_defaults")
    return (
        counts.alias("c")
        .join(rates, same)
        .select("institution_id", "loans", "defaults", (F.col("loans") * F.col("rate")).alias("expected"))
        .join(partners, "institution_id")
        .groupBy("institution_name")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("defaults").alias("defaults"),
            F.sum("expected").alias("expected_defaults"),
        )
        .where(F.col("loans") >= min_loans)
        .withColumn("default_ratio", F.when(expected > 0, F.col("defaults") / expected))
        .orderBy(F.col("default_ratio").desc_nulls_last(), F.col("institution_name").asc_nulls_last())
    )



def partner_change_points(current: DataFrame, partners: DataFrame, min_loans: int = 50) -> DataFrame:
    """Partner names whose defaults rose above their own past, and since when.

    The score of a partner adds up, month by month of disbursement, how much better its
    defaults fit a rate ``WORSE_BY`` times its usual one, and starts again whenever it
    falls to 0. A month's expected defaults are the partner's share of the book's in that
    month, scaled to the partner's own level. Loans are summed per partner and month
    first; one partner's months, a few hundred at most, are then folded in one row.
    """
    checkpoint_root(current.sparkSession)
    month = F.trunc("disbursement_date", "month")
    per_id = (
        disbursed(current)
        .groupBy("institution_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(is_defaulted(), 1)).alias("defaults"))
        .checkpoint()
    )
    book = per_id.groupBy("month").agg((F.sum("defaults") / F.sum("loans")).alias("rate"))
    per_name = (
        per_id.join(partners, "institution_id")
        .groupBy("institution_name", "month")
        .agg(F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))
        .join(F.broadcast(book), "month")
        .withColumn("usual", F.col("loans") * F.col("rate"))
        .groupBy("institution_name")
        .agg(
            F.sum("loans").alias("loans"),
            F.coalesce(F.sum("defaults") / F.nullif(F.sum("usual"), F.lit(0.0)), F.lit(0.0)).alias("level"),
            F.array_sort(F.collect_list(F.struct("month", "defaults", "usual"))).alias("months"),
        )
        .where(F.col("loans") >= min_loans)
    )
    nothing = F.lit(None).cast("date")
    start = F.struct(
        F.lit(0.0).alias("score"), F.lit(0.0).alias("peak"), nothing.alias("since"), nothing.alias("alarm"), nothing.alias("shift")
    )

    def next_month(state: Column, seen: Column) -> Column:
        gain = seen.defaults * math.log(WORSE_BY) - (WORSE_BY - 1) * seen.usual * F.col("level")
        score = F.greatest(state.score + gain, F.lit(0.0))
        since = F.when(state.score > 0, state.since).otherwise(seen.month)
        alarm = state.alarm.isNull() & (score >= ALARM_SCORE)
        return F.struct(
            score.alias("score"),
            F.greatest(state.peak, score).alias("peak"),
            since.alias("since"),
            F.when(alarm, seen.month).otherwise(state.alarm).alias("alarm"),
            F.when(alarm, since).otherwise(state.shift).alias("shift"),
        )

    return per_name.withColumn("end", F.aggregate("months", start, next_month)).select(
        "institution_name",
        F.col("end.peak").alias("peak_score"),
        F.col("end.alarm").alias("alarm_month"),
        F.col("end.shift").alias("shift_month"),
    )
