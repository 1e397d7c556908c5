"""Where today's loans will stand in the coming months, from how loans moved before."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.text import fold_key
from loanscope.plans.feed import first_deliveries, timed
from loanscope.session import checkpoint_root

FORECAST = "month_end date, status_key string, forecast_loans double"


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(number: int) -> dt.date:
    return dt.date((number + 1) // 12, (number + 1) % 12 + 1, 1) - dt.timedelta(days=1)


def month_end_statuses(events: DataFrame) -> DataFrame:
    """How many loans held a status from one month end until another.

    ``status_key`` holds from the end of month ``since`` until that of ``until``, when
    ``next_key`` follows (both null if nothing does). ``first`` is the month of the
    loan's first event. Months are numbered, and the result has a row per combination,
    however many loans there are.
    """
    order = Window.partitionBy("loan_id").orderBy("event_time", "event_id")
    month = _month_number(F.col("event_time"))
    marked = timed(first_deliveries(events)).select(
        "loan_id", "event_time", "event_id", fold_key(F.col("loan_status")).alias("status_key"), month.alias("since")
    )
    last_of_month = marked.withColumn("_next", F.lead("since").over(order)).where("_next is null or _next > since")
    return (
        last_of_month.withColumn("until", F.lead("since").over(order))
        .withColumn("next_key", F.lead("status_key").over(order))
        .withColumn("first", F.min("since").over(Window.partitionBy("loan_id")))
        .groupBy("status_key", "since", "until", "next_key", "first")
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def status_forecast(events: DataFrame, start: str = "2025-12-01", months: int = 12) -> DataFrame:
    """Loans per status at the end of each of the ``months`` after ``start``, forecast and actual.

    Move rates pool all month ends before ``start``'s. Each forecast month moves the
    loans of a status by them; a status that no loan ever held before keeps its loans.
    Only the rates and the counts at the start, one row per pair of statuses, reach the
    driver.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    day = dt.date.fromisoformat(start)
    now = day.year * 12 + day.month - 1
    held = month_end_statuses(events).checkpoint()
    until = F.coalesce("until", F.lit(now + months + 2))

    # A status held from one month end to the next is a move to itself.
    stays = F.greatest(F.least(until - 1, F.lit(now)) - F.col("since"), F.lit(0))
    moves = (
        held.select("status_key", F.col("status_key").alias("next_key"), (stays * F.col("loans")).alias("loans"))
        .union(held.where(F.col("until") <= now).select("status_key", "next_key", "loans"))
        .where("loans > 0")
        .groupBy("status_key", "next_key")
        .agg(F.sum("loans").alias("loans"))
        .collect()
    )
    at_start = held.where((F.col("since") <= now) & (until > now)).groupBy("status_key").agg(F.sum("loans").alias("loans"))
    total = defaultdict(int)
    for move in moves:
        total[move.status_key] += move.loans
    # Statuses that only appear later are known as well, so that each month lists them all.
    keys = fold_key(F.col("loan_status"))
    statuses = [row[0] for row in events.select(keys).distinct().collect()]
    book = dict.fromkeys(statuses, 0.0) | {row.status_key: float(row.loans) for row in at_start.collect()}
    rows = []
    for month in range(now + 1, now + months + 1):
        moved = {key: 0.0 if total[key] else loans for key, loans in book.items()}
        for move in moves:
            moved[move.next_key] += book[move.status_key] * move.loans / total[move.status_key]
        book = moved
        rows += [(_month_end(month), key, loans) for key, loans in book.items()]

    reached = F.sequence(F.greatest("since", F.lit(now + 1)), F.least(until - 1, F.lit(now + months)))
    actual = (
        held.where((F.col("first") <= now) & (until > now + 1) & (F.col("since") <= now + months))
        .select("status_key", "loans", F.explode(reached).alias("month"))
        .groupBy(F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"), "status_key")
        .agg(F.sum("loans").alias("actual_loans"))
    )
    return spark.createDataFrame(rows, FORECAST).join(F.broadcast(actual), ["month_end", "status_key"], "left").na.fill(
        0, ["actual_loans"]
    )
