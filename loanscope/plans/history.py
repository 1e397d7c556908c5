"""How the book's risk developed: month by month, and by age of the loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.exact import in_crores, pct
from loanscope.functions.labels import DEFAULTED, OVERDUE
from loanscope.operators.book import version_keys
from loanscope.plans.feed import timed, whole_months_between

BEFORE_DISBURSEMENT = -1


def month_end_risk_trend(loans: DataFrame) -> DataFrame:
    """The disbursed book at the end of every month between the first and the last extract.

    A row joins the book in the month of its extract and leaves it in the month of
    its loan's next row, so summing arrivals and departures over the months gives
    every month's book without rebuilding it. Copies replace each other within
    their month and cancel out. The running sums go over one row per month.
    """
    month = F.trunc(F.col("updated_at").cast("date"), "month")
    versions = Window.partitionBy(*version_keys(loans, "loan_id")).orderBy("updated_at")
    rows = (
        loans.withColumn("_from", month)
        .withColumn("_to", F.lead("_from").over(versions))
        .where(F.col("disbursement_date").isNotNull() & ~F.col("_from").eqNullSafe(F.col("_to")))
    )
    moves = F.array(
        F.struct(F.col("_from").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.col("_to").alias("month"), F.lit(-1).alias("sign")),
    )

    def amount(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("loan_amount") * F.col("sign"))), F.lit(0)).cast("decimal(28,2)")

    defaulted, overdue = F.col("loan_status") == DEFAULTED, F.col("loan_status") == OVERDUE
    changes = (
        rows.select("loan_status", "loan_amount", F.inline(moves))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("sign").alias("loans"),
            F.sum(F.when(defaulted, F.col("sign"))).alias("defaulted"),
            F.sum(F.when(overdue, F.col("sign"))).alias("overdue"),
            amount(F.lit(True)).alias("amount"),
            amount(defaulted).alias("loss"),
        )
    )
    months = loans.agg(F.min(month).alias("first"), F.max(month).alias("last")).where(F.col("first").isNotNull())
    calendar = months.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def standing(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name)

    book = calendar.join(changes, "month", "left").select(
        "month",
        *[standing(c, "bigint") for c in ("loans", "defaulted", "overdue")],
        *[standing(c, "decimal(28,2)") for c in ("amount", "loss")],
    )
    return book.select(
        F.last_day("month").alias("month_end"),
        "loans",
        F.col("defaulted").alias("defaulted_loans"),
        F.col("overdue").alias("overdue_loans"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
        pct(F.col("defaulted") + F.col("overdue"), F.col("loans")).alias("portfolio_at_risk_pct"),
        in_crores(F.col("amount")).alias("portfolio_crores"),
        in_crores(F.col("loss")).alias("losses_crores"),
    ).orderBy("month_end")


def vintage_loss_curve(current: DataFrame, events: DataFrame) -> DataFrame:
    """Cumulative default share of each disbursement year by whole months since disbursement.

    A loan defaults at its first Defaulted event. Defaults dated before the
    disbursement stand in month -1 and stay in the running count. Each month counts
    only the loans that had reached that age when the feed ends (``loans_observed``)
    and their defaults, so young loans don't lower the rate. ``starts_before_feed``
    marks years with loans older than the feed, whose early defaults are unseen.
    """
    feed = timed(events)
    first = (
        feed.where(F.col("loan_status") == DEFAULTED).groupBy("loan_id").agg(F.min("event_time").alias("_first_default"))
    )
    feed_start = feed.agg(F.min("event_time").cast("date")).scalar()
    feed_end = feed.agg(F.max("event_time").cast("date")).scalar()

    def months_to(day: Column) -> Column:
        return F.greatest(whole_months_between(F.col("disbursement_date"), day), F.lit(BEFORE_DISBURSEMENT))

    defaulted = F.col("_first_default").isNotNull()
    by_age = (
        current.where(F.col("disbursement_date").isNotNull())
        .select("loan_id", "disbursement_date")
        .join(first, "loan_id", "left")
        .withColumn("_end", feed_end)
        .groupBy(
            F.year("disbursement_date").alias("vintage"),
            months_to(F.col("_end")).alias("_age"),
            F.when(defaulted, months_to(F.col("_first_default").cast("date"))).alias("_default_age"),
        )
        .agg(F.count(F.lit(1)).alias("_loans"), F.min("disbursement_date").alias("_oldest"))
    )
    month = F.col("months_since_disbursement")

    def loans_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_loans"))), F.lit(0))

    return (
        by_age.withColumn("months_since_disbursement", F.explode(F.sequence(F.lit(BEFORE_DISBURSEMENT), "_age")))
        .groupBy("vintage", "months_since_disbursement")
        .agg(
            F.sum("_loans").alias("loans_observed"),
            loans_where(F.col("_default_age") == month).alias("new_defaults"),
            loans_where(F.col("_default_age") <= month).alias("cumulative_defaults"),
            F.min("_oldest").alias("_oldest"),  # the oldest loan reaches every month of its year's curve
        )
        .withColumn("_start", feed_start)
        .select(
            "vintage",
            "months_since_disbursement",
            "loans_observed",
            "new_defaults",
            "cumulative_defaults",
            pct(F.col("cumulative_defaults"), F.col("loans_observed")).alias("cumulative_default_rate_pct"),
            F.coalesce(F.col("_oldest") < F.col("_start"), F.lit(True)).alias("starts_before_feed"),
        )
        .orderBy("vintage", "months_since_disbursement")
    )
