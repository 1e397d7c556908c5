"""Streaming jobs resume after a stop with no lost or doubled rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanscope.sources.sinks import read_published
from loanscope.sources.tables import STATUS_EVENTS_SCHEMA, read_table
from loanscope.streaming import jobs as streams
from loanscope.streaming.upsert import KeyedUpsert

from compare import assert_same_rows, duck
from loanscope.plans import reference_sql


def _land(df, folder: str, parts: list[int], name: str):
    """Write the rows whose part number is in ``parts`` as one file per part."""
    for p in parts:
        (
            df.where(F.col("_part") == p)
            .drop("_part")
            .coalesce(1)
            .write.mode("errorifexists")
            .parquet(os.path.join(folder, f"{name}-{p:03d}"))
        )


def _parts(df, n: int):
    # A deterministic shuffle of rows into n parts, so copies land in different files.
    return df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loanscope-stream-")


def _staged_files(folder: str) -> list[str]:
    out = []
    for d in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, d)):
            if f.endswith(".parquet"):
                out.append(os.path.join(folder, d, f))
    return out


def _run_twice(spark, run, scratch, name):
    """Land half the files, drain, stop; land the rest, drain again from the same checkpoint."""
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = _staged_files(staged)
    half = len(files) // 2
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, f in enumerate(files[:half]):
        os.link(f, os.path.join(landing, f"{name}-{i:03d}.parquet"))
    q = run(spark, landing, out, ckpt, max_files=1)
    q.awaitTermination()
    for i, f in enumerate(files[half:], start=half):
        os.link(f, os.path.join(landing, f"{name}-{i:03d}.parquet"))
    q = run(spark, landing, out, ckpt, max_files=1)
    q.awaitTermination()
    return out


def test_status_feed_survives_restart(spark, sf_small, scratch):
    events = read_table(spark, sf_small, "loan_status_events")
    _land(_parts(events, 6), os.path.join(scratch, "staged"), list(range(6)), "events")
    out = _run_twice(spark, streams.run_loan_status_feed, scratch, "events")
    assert_same_rows(
        streams.loan_status_feed_result(spark, out), duck(sf_small), reference_sql.STREAM_LOAN_STATUS_FEED_SQL
    )


def test_status_counts_survive_restart(spark, sf_small, scratch):
    events = read_table(spark, sf_small, "loan_status_events")
    _land(_parts(events, 6), os.path.join(scratch, "staged"), list(range(6)), "events")
    out = _run_twice(spark, streams.run_status_event_counts, scratch, "events")
    assert_same_rows(
        streams.status_event_counts_result(spark, out), duck(sf_small), reference_sql.STREAM_STATUS_EVENT_COUNTS_SQL
    )


def test_late_quarantine_survives_restart(spark, sf_small, scratch):
    events = read_table(spark, sf_small, "loan_status_events")
    _land(_parts(events, 5), os.path.join(scratch, "staged"), list(range(5)), "events")
    out = _run_twice(spark, streams.run_late_event_quarantine, scratch, "events")
    assert_same_rows(
        streams.late_event_quarantine_result(spark, out),
        duck(sf_small),
        reference_sql.STREAM_LATE_EVENT_QUARANTINE_SQL,
    )
    late, on_time = (read_published(spark, os.path.join(out, name)) for name in ("late_quarantine", "on_time"))
    ids = late.select("event_id").unionByName(on_time.select("event_id"))
    assert ids.count() == ids.distinct().count() == events.select("event_id").distinct().count()


def test_late_folders_go_by_the_earliest_delivery_even_if_it_lands_last(spark, scratch):
    # Made-up events: 1 came on time and was sent again two days later, 2 was late both times.
    day = dt.datetime(2026, 1, 1)

    def delivered(days: dict[int, int]):
        rows = [(i, i, "Active", day, day + dt.timedelta(days=late), "api") for i, late in days.items()]
        return spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA)

    os.makedirs(os.path.join(scratch, "in"))
    out, state = os.path.join(scratch, "out"), os.path.join(scratch, "state")
    for name, events in (("a", delivered({1: 2, 2: 3})), ("b", delivered({1: 0, 2: 2}))):
        events.coalesce(1).write.parquet(os.path.join(scratch, "staged", name))
        os.link(_staged_files(os.path.join(scratch, "staged"))[-1], os.path.join(scratch, "in", f"{name}.parquet"))
        streams.run_late_event_quarantine(spark, os.path.join(scratch, "in"), out, state).awaitTermination()
        returned = streams.late_event_quarantine_result(spark, out)
    assert [(r.event_id, r.received_at) for r in returned.collect()] == [(2, day + dt.timedelta(days=2))]
    assert [r.event_id for r in read_published(spark, os.path.join(out, "late_quarantine")).collect()] == [2]
    assert [r.event_id for r in read_published(spark, os.path.join(out, "on_time")).collect()] == [1]


def test_snapshot_ingest_survives_restart(spark, sf_small, scratch):
    loans = read_table(spark, sf_small, "loans")
    _land(_parts(loans, 6), os.path.join(scratch, "staged"), list(range(6)), "loans")
    out = _run_twice(spark, streams.run_loan_snapshot_ingest, scratch, "loans")
    assert_same_rows(
        streams.snapshot_ingest_result(spark, out), duck(sf_small), reference_sql.INGEST_LOAN_SNAPSHOT_SQL
    )
    nulls = loans.where(F.col("loan_id").isNull()).count()
    assert streams.snapshot_quarantine(spark, out).count() == nulls


def test_replayed_batch_is_applied_once(spark, scratch):
    # Made-up rows for the test: two versions of loan 1 and one of loan 2.
    rows = [(1, "Active", 1), (1, "Overdue", 2), (2, "Closed", 1)]
    df = spark.createDataFrame(rows, "loan_id long, loan_status string, v int")
    sink = KeyedUpsert(os.path.join(scratch, "t"), ["loan_id"], [F.col("v").desc()], df.schema, compact_every=2)
    sink(df, 0)
    later = spark.createDataFrame([(1, "Active", 1), (3, "Active", 5)], df.schema)
    sink(later, 1)
    sink(later, 1)
    sink(spark.createDataFrame([(3, "Closed", 4)], df.schema), 2)
    got = sorted(tuple(r) for r in sink.result(spark).collect())
    assert got == [(1, "Overdue", 2), (2, "Closed", 1), (3, "Active", 5)]


def test_stalled_alerts_survive_restart(spark, sf_small, scratch):
    events = read_table(spark, sf_small, "loan_status_events")
    _land(_parts(events, 4), os.path.join(scratch, "staged"), list(range(4)), "events")
    out = _run_twice(spark, streams.run_stalled_overdue_alerts, scratch, "events")
    alerts = streams.stalled_overdue_alerts_result(spark, out)
    assert_same_rows(alerts, duck(sf_small), reference_sql.STALLED_OVERDUE_ALERTS_SQL)


def test_stalled_alert_is_raised_by_time_and_withdrawn_by_a_late_event(spark, scratch):
    """Made-up events: loan 1 falls overdue, loan 2 moves time on, then loan 1's payment arrives late."""

    def deliver(event_id, loan_id, status, when):
        row = (event_id, loan_id, status, when, dt.datetime(2025, 6, event_id), None)
        spark.createDataFrame([row], STATUS_EVENTS_SCHEMA).write.mode("append").parquet(os.path.join(scratch, "in"))
        args = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
        streams.run_stalled_overdue_alerts(spark, *args).awaitTermination()
        return [r.event_id for r in streams.stalled_overdue_alerts_result(spark, os.path.join(scratch, "out")).collect()]

    assert deliver(1, 1, "Overdue", dt.datetime(2025, 1, 1)) == []
    assert deliver(2, 2, "Active", dt.datetime(2025, 1, 30)) == []
    assert deliver(3, 2, "Active", dt.datetime(2025, 1, 31)) == [1]
    assert deliver(4, 1, "Active", dt.datetime(2025, 1, 20)) == []
