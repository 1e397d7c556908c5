"""Reports over the loan status change feed.

The feed is delivered at least once: exact copies and re-sends of an event id
with a later ``received_at``. ``first_deliveries`` keeps each event id at its
earliest delivery; the other reports build on it. Picks of one row per key
use ``row_number() = 1`` windows, which Spark limits map-side before the
shuffle; each event's successor comes from a window over its loan's events, of
which a loan has a handful.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.exact import pct
from loanscope.functions.labels import DEFAULTED, OVERDUE

MICROS_PER_SECOND = 1_000_000
LATE_AFTER_MICROS = 24 * 3600 * MICROS_PER_SECOND


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its delivery with the earliest received_at."""
    w = Window.partitionBy("event_id").orderBy(F.col("received_at").asc())
    return events.withColumn("_d", F.row_number().over(w)).where(F.col("_d") == 1).drop("_d")


def dedupe_status_events(events: DataFrame) -> DataFrame:
    """The clean change feed: one row per event id, first delivery kept."""
    return first_deliveries(events).select(
        "event_id", "loan_id", "loan_status", "event_time", "received_at", "channel"
    )


def timed(events: DataFrame) -> DataFrame:
    """Events that carry an event time."""
    return events.where(F.col("event_time").isNotNull())


def _latest_per_loan(events: DataFrame) -> DataFrame:
    """Each loan's event with the latest event_time, ties to the larger event_id."""
    w = Window.partitionBy("loan_id").orderBy(F.col("event_time").desc(), F.col("event_id").desc())
    return events.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def latest_status_per_loan(events: DataFrame) -> DataFrame:
    """loan_id, loan_status, event_time, event_id of each loan's last timed event."""
    return _latest_per_loan(timed(events)).select("loan_id", "loan_status", "event_time", "event_id")


def loan_status_as_of(events: DataFrame, as_of: str) -> DataFrame:
    """Each loan's status as of ``as_of`` (inclusive), from events timed at or before it."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    upto = timed(events).where(F.col("event_time") <= moment)
    return _latest_per_loan(upto).select("loan_id", "loan_status", "event_time")


def apply_status_feed(current: DataFrame, events: DataFrame) -> DataFrame:
    """Each current loan's status after applying the feed.

    A loan takes its last event's status when that event is later than the
    snapshot row; otherwise it keeps the snapshot status. Applying the same
    feed again, or with repeated deliveries, gives the same table.
    """
    last = latest_status_per_loan(events).select(
        "loan_id", F.col("loan_status").alias("_feed_status"), F.col("event_time").alias("_feed_time")
    )
    joined = current.select("loan_id", "loan_status", "updated_at").join(last, "loan_id", "left")
    newer = F.col("_feed_time").isNotNull() & (F.col("_feed_time") > F.col("updated_at"))
    return joined.select(
        "loan_id",
        F.when(newer, F.col("_feed_status")).otherwise(F.col("loan_status")).alias("loan_status"),
        F.when(newer, F.lit("feed")).otherwise(F.lit("snapshot")).alias("status_source"),
        F.when(newer, F.col("_feed_time")).otherwise(F.col("updated_at")).alias("status_time"),
    )


def events_for_unknown_loans(events: DataFrame, current: DataFrame) -> DataFrame:
    """Feed rows whose loan_id is not in the current loan table."""
    return events.join(current.select("loan_id"), "loan_id", "left_anti")


def _ordered_events(events: DataFrame) -> DataFrame:
    """First deliveries with an event time, each with the loan's next event status."""
    upcoming = Window.partitionBy("loan_id").orderBy("event_time", "event_id")
    return timed(first_deliveries(events)).withColumn("_next_status", F.lead("loan_status").over(upcoming))


def status_transition_matrix(events: DataFrame) -> DataFrame:
    """How often each status is followed by another for the same loan."""
    pairs = _ordered_events(events).where(F.col("_next_status").isNotNull())
    return (
        pairs.groupBy(F.col("loan_status").alias("from_status"), F.col("_next_status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
        .orderBy("from_status", "to_status")
    )


def cure_rate_by_month(events: DataFrame) -> DataFrame:
    """Per month of an Overdue event: overdue events, those whose next event is Active, and the rate."""
    overdue = _ordered_events(events).where(F.col("loan_status") == "Overdue")
    m = overdue.groupBy(F.trunc(F.col("event_time").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("overdue_events"),
        F.count(F.when(F.col("_next_status") == "Active", 1)).alias("cured"),
    )
    return m.select(
        "month", "overdue_events", "cured", pct(F.col("cured"), F.col("overdue_events")).alias("cure_rate_pct")
    ).orderBy("month")


# Each status's next worse state: a roll forward.
ROLLS_FORWARD_TO = {"Active": "Overdue", "Overdue": "Defaulted"}


def roll_rate_by_month(events: DataFrame) -> DataFrame:
    """Per month and status (Active, Overdue): events, those whose next event is the next worse state, and the rate."""
    rolls = F.create_map(*[F.lit(x) for pair in ROLLS_FORWARD_TO.items() for x in pair])
    ordered = _ordered_events(events).where(F.col("loan_status").isin(*ROLLS_FORWARD_TO))
    m = ordered.groupBy(
        F.trunc(F.col("event_time").cast("date"), "month").alias("month"), F.col("loan_status").alias("from_status")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_next_status") == rolls[F.col("loan_status")], 1)).alias("rolled_forward"),
    )
    return m.select(
        "month",
        "from_status",
        "events",
        "rolled_forward",
        pct(F.col("rolled_forward"), F.col("events")).alias("roll_rate_pct"),
    ).orderBy("month", "from_status")


def overdue_outcomes_per_loan(events: DataFrame) -> DataFrame:
    """Per loan: Overdue events, those whose next event is Active (cured) and those whose next is Defaulted."""
    overdue = _ordered_events(events).where(F.col("loan_status") == "Overdue")
    return overdue.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("overdue_events"),
        F.count(F.when(F.col("_next_status") == "Active", 1)).alias("cured"),
        F.count(F.when(F.col("_next_status") == DEFAULTED, 1)).alias("rolled_to_default"),
    )


def lateness_micros(event_time: Column, received_at: Column) -> Column:
    """Microseconds from event_time to received_at (wall-clock, no time zone)."""
    return F.timestamp_diff("MICROSECOND", event_time, received_at)


def whole_seconds_floor(micros: Column) -> Column:
    """Whole seconds, rounded down, of a microsecond count."""
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Per channel: events, events received more than a day late, share and worst delay."""
    e = timed(first_deliveries(events)).withColumn(
        "_late_us", lateness_micros(F.col("event_time"), F.col("received_at"))
    )
    m = e.groupBy("channel").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_late_us") > LATE_AFTER_MICROS, 1)).alias("late_events"),
        F.max("_late_us").alias("_max_us"),
    )
    return m.select(
        "channel",
        "events",
        "late_events",
        pct(F.col("late_events"), F.col("events")).alias("late_share_pct"),
        whole_seconds_floor(F.col("_max_us")).alias("max_lateness_seconds"),
    ).orderBy(F.col("channel").asc_nulls_last())


def time_to_default(current: DataFrame, events: DataFrame) -> DataFrame:
    """Days from disbursement to the first reported default, per current disbursed loan.

    The first default per loan is a plain min aggregate (partial aggregation)
    before it meets the loan table.
    """
    first = (
        timed(events)
        .where(F.col("loan_status") == DEFAULTED)
        .groupBy("loan_id")
        .agg(F.min("event_time").alias("first_default_time"))
    )
    loans = current.where(F.col("disbursement_date").isNotNull()).select("loan_id", "disbursement_date")
    return loans.join(first, "loan_id").select(
        "loan_id",
        "disbursement_date",
        "first_default_time",
        F.datediff(F.col("first_default_time").cast("date"), F.col("disbursement_date")).alias("days_to_default"),
    )


def whole_months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from date ``start`` to date ``end`` (a partial month does not count)."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return (months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def reconcile_feed_with_snapshot(current: DataFrame, events: DataFrame) -> DataFrame:
    """Loans whose snapshot row and last event by then differ in status, or that only the feed knows.

    Case and outer blanks of a status don't matter. A loan that the snapshot lacks
    is shown with its last event of all.
    """
    snapshot = current.select(
        "loan_id", F.col("loan_status").alias("snapshot_status"), F.col("updated_at").alias("snapshot_time")
    )
    known = F.col("snapshot_time").isNotNull()
    last = (
        timed(first_deliveries(events))
        .join(snapshot, "loan_id", "left")
        .where(~known | (F.col("event_time") <= F.col("snapshot_time")))
        .groupBy("loan_id", "snapshot_status", "snapshot_time")
        .agg(F.max(F.struct("event_time", "event_id", "loan_status")).alias("last"))
    )
    same = F.lower(F.trim("snapshot_status")).eqNullSafe(F.lower(F.trim("last.loan_status")))
    return last.where(~known | ~same).select(
        "loan_id",
        F.when(known, "status differs").otherwise("not in snapshot").alias("issue"),
        "snapshot_status",
        "snapshot_time",
        F.col("last.loan_status").alias("feed_status"),
        F.col("last.event_time").alias("feed_time"),
    )


def daily_new_defaults_trend(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Loans reported Defaulted per calendar day with a trailing mean, every day of the span.

    The calendar is generated from the span of event dates (a few thousand
    days at most), so the trailing window runs over one small ordered table.
    """
    t = timed(events).withColumn("event_date", F.col("event_time").cast("date"))
    span = t.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("event_date")
    )
    per_day = (
        t.where(F.col("loan_status") == DEFAULTED)
        .groupBy("event_date")
        .agg(F.count_distinct("loan_id").alias("defaults"))
    )
    filled = days.join(per_day, "event_date", "left").select(
        "event_date", F.coalesce(F.col("defaults"), F.lit(0)).cast("bigint").alias("defaults")
    )
    w = Window.orderBy("event_date").rowsBetween(-(window_days - 1), 0)
    return filled.withColumn("avg_7d", F.avg(F.col("defaults").cast("double")).over(w)).orderBy("event_date")


def stalled_overdue(events: DataFrame, days: int = 30) -> DataFrame:
    """Overdue events after which their loan had no other event for ``days`` days.

    ``events`` has one row per event id. The latest event time of all is taken as now, so
    an alert needs no further event of its own loan. ``alert_time`` is when it became due.
    """
    known = timed(events).select("event_id", "loan_id", "loan_status", "event_time").checkpoint()
    now = known.agg(F.max("event_time")).scalar()
    order = Window.partitionBy("loan_id").orderBy("event_time", "event_id")
    alert_time = F.col("event_time") + F.make_dt_interval(F.lit(days))
    return (
        known.withColumn("next_time", F.lead("event_time").over(order))
        .withColumn("alert_time", alert_time)
        .where((F.col("loan_status") == OVERDUE) & (F.col("alert_time") <= now))
        .where(F.col("next_time").isNull() | (F.col("next_time") > F.col("alert_time")))
        .select("event_id", "loan_id", F.col("event_time").alias("overdue_since"), "alert_time")
    )
