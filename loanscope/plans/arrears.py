"""How long loans stay overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.labels import OVERDUE
from loanscope.plans.feed import first_deliveries, timed


def overdue_days_by_month(events: DataFrame) -> DataFrame:
    """``loan_id, month, overdue_days``: days on which a loan ended the day Overdue.

    A loan's last event of a day holds until the day of its next event, or to the end of
    the feed. In a month with events, the days add up along the loan's events, the days
    carried in from the month before included. The months after a loan's last event of a
    month, up to its next event, follow from that event alone. So one ordering of the
    events gives all months, and they needn't be gathered again.
    """
    day, starts = F.col("event_time").cast("date"), lambda date: F.trunc(date, "month")
    feed = timed(first_deliveries(events))
    feed_end = F.date_add(feed.agg(F.max(day)).scalar(), 1)
    # The month comes first in the order, so the events of a month are already together.
    along = Window.partitionBy("loan_id").orderBy("month", "event_time", "event_id")
    within = Window.partitionBy("loan_id", "month").orderBy("event_time", "event_id")
    held = feed.select(
        "loan_id", "event_id", "event_time", day.alias("day"), starts(day).alias("month"),
        (F.col("loan_status") == OVERDUE).alias("overdue"),
    ).select(
        "*",
        F.lead("day").over(along).alias("next_day"),
        (F.lag("overdue").over(along) & (F.lag("month").over(along) < F.col("month"))).alias("carried"),
    ).withColumn("until", F.coalesce("next_day", feed_end))
    after = F.add_months("month", 1)
    days = F.when(F.col("overdue"), F.datediff(F.least("until", after), "day")).otherwise(0) + F.when(
        F.col("carried"), F.datediff("day", "month")
    ).otherwise(0)
    last = held.withColumn("days", F.sum(days).over(within)).where(
        F.col("next_day").isNull() | (F.col("next_day") >= after)
    )
    # The month of the next event is counted there.
    end = F.coalesce(starts("next_day"), F.col("until"))
    later = F.transform(
        F.sequence(after, starts(F.date_sub(end, 1)), F.expr("INTERVAL 1 MONTH")),
        lambda month: F.struct(month.alias("month"), F.datediff(F.least(end, F.add_months(month, 1)), month).alias("days")),
    )
    own = F.array(F.struct("month", F.col("days").cast("int").alias("days")))
    months = F.when(F.col("overdue") & (end > after), F.concat(own, later)).otherwise(own)
    return (
        last.select("loan_id", F.inline(months))
        .where(F.col("days") > 0)
        .select("loan_id", "month", F.col("days").alias("overdue_days"))
    )
