"""Streaming jobs: snapshot ingestion and change-feed monitors.

Every job reads Parquet files from a folder as they land (each file once, with
an explicit schema), keeps its progress in a checkpoint folder and writes
through a restartable sink (``streaming.upsert.KeyedUpsert`` or an append-only
batch folder), so a stopped job resumes with no lost or doubled rows. ``run_*``
functions start a query and return it; ``available_now`` drains what has
landed and stops. ``*_result`` functions read a job's output table.

Static lookups joined to the feed (current loans with their borrower city or
partner name) are passed in already materialised, so micro-batches do not
recompute them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanscope.functions.labels import DEFAULTED
from loanscope.plans.feed import LATE_AFTER_MICROS, lateness_micros, stalled_overdue, whole_seconds_floor
from loanscope.session import checkpoint_root
from loanscope.sources.sinks import append_batch, publish, read_appended
from loanscope.sources.tables import LOANS_SCHEMA, STATUS_EVENTS_SCHEMA
from loanscope.streaming.upsert import KeyedUpsert


# Files that one micro-batch takes, so that a first run over a long backlog can stop and resume.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession, source_dir: str, schema, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir`` (names matching ``file_glob``).

    If ``file_glob`` names a table stored as a folder, its part files are
    streamed. A name without a wildcard that matches nothing is an error.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(source_dir, file_glob)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if "*" not in file_glob:
        if not files.exists(target):
            raise FileNotFoundError(f"no {file_glob} in {source_dir}")
        if files.getFileStatus(target).isDirectory():
            source_dir, file_glob = target.toString(), "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files or FILES_PER_BATCH).parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Snapshot ingestion


def snapshot_sink(out_dir: str) -> KeyedUpsert:
    """Current loan table: one row per loan_id, its latest snapshot row."""
    return KeyedUpsert(os.path.join(out_dir, "loans"), ["loan_id"], [F.col("updated_at").desc()], LOANS_SCHEMA)


class _SnapshotBatch:
    """Quarantine rows without a loan_id; upsert the rest by loan_id, latest row wins."""

    def __init__(self, out_dir: str):
        self.quarantine_dir = os.path.join(out_dir, "quarantine")
        self.upsert = snapshot_sink(out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.where(F.col("loan_id").isNull()), self.quarantine_dir, batch_id)
        self.upsert(batch.where(F.col("loan_id").isNotNull()), batch_id)
        batch.unpersist()


def run_loan_snapshot_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current loan table under ``out_dir`` up to date as snapshot files land."""
    stream = file_stream(spark, source_dir, LOANS_SCHEMA, file_glob, max_files)
    writer = stream.writeStream.foreachBatch(_SnapshotBatch(out_dir))
    return _start(writer, checkpoint, available_now, "loan_snapshot_ingest")


def snapshot_ingest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return snapshot_sink(out_dir).result(spark)


def snapshot_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, os.path.join(out_dir, "quarantine"), LOANS_SCHEMA)


# Latest status per loan from the feed

LATEST_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_id", T.LongType()),
    ]
)


def latest_status_sink(out_dir: str) -> KeyedUpsert:
    """Each loan's event with the latest event time, ties to the larger event id."""
    order = [F.col("event_time").desc(), F.col("event_id").desc()]
    return KeyedUpsert(os.path.join(out_dir, "latest_status"), ["loan_id"], order, LATEST_STATUS_SCHEMA)


def run_loan_status_feed(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each loan's latest timed event; copies, re-sends and late events never overwrite it."""
    stream = file_stream(spark, source_dir, STATUS_EVENTS_SCHEMA, file_glob, max_files).where(
        F.col("event_time").isNotNull()
    )
    writer = stream.writeStream.foreachBatch(latest_status_sink(out_dir))
    return _start(writer, checkpoint, available_now, "loan_status_feed")


def loan_status_feed_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_status_sink(out_dir).result(spark)


# Event counts per day and status (native stateful operators)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def counts_sink(out_dir: str) -> KeyedUpsert:
    """Running counts emitted in update mode: counts only grow, so the largest is the newest."""
    return KeyedUpsert(
        os.path.join(out_dir, "status_counts"), ["event_date", "loan_status"], [F.col("events").desc()], COUNTS_SCHEMA
    )


def run_status_event_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of distinct events per (event date, status), however late they arrive.

    Deduplication of (event_id, day, status) and the count are Structured
    Streaming state kept in the checkpoint (RocksDB state store, set by
    ``build_session``); each micro-batch's changed counts go to the sink.
    """
    events = file_stream(spark, source_dir, STATUS_EVENTS_SCHEMA, file_glob, max_files)
    counts = (
        events.where(F.col("event_time").isNotNull())
        .select("event_id", F.col("event_time").cast("date").alias("event_date"), "loan_status")
        .dropDuplicates(["event_id", "event_date", "loan_status"])
        .groupBy("event_date", "loan_status")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(counts_sink(out_dir))
    return _start(writer, checkpoint, available_now, "status_event_counts")


def status_event_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return counts_sink(out_dir).result(spark)


# Late-event quarantine


def first_delivery_sink(out_dir: str) -> KeyedUpsert:
    """Each event id at its earliest delivery."""
    return KeyedUpsert(
        os.path.join(out_dir, "first_deliveries"), ["event_id"], [F.col("received_at").asc()], STATUS_EVENTS_SCHEMA
    )


def _is_late():
    late_us = lateness_micros(F.col("event_time"), F.col("received_at"))
    return F.col("event_time").isNull() | (late_us > LATE_AFTER_MICROS)


def _late_columns(df: DataFrame) -> DataFrame:
    late_us = lateness_micros(F.col("event_time"), F.col("received_at"))
    return df.select(
        "event_id", "loan_id", "event_time", "received_at", whole_seconds_floor(late_us).alias("lateness_seconds")
    )


def run_late_event_quarantine(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Log each event id's earliest delivery; ``late_event_quarantine_result`` splits the log.

    An earlier delivery may still land after a later one, so an id is judged only
    when the log is read. A micro-batch writes its own rows and reads no others.
    """
    stream = file_stream(spark, source_dir, STATUS_EVENTS_SCHEMA, file_glob, max_files)
    writer = stream.writeStream.foreachBatch(first_delivery_sink(out_dir))
    return _start(writer, checkpoint, available_now, "late_event_quarantine")


def late_event_quarantine_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Publish late (or untimed) events to ``late_quarantine`` and the others to ``on_time``; return the late ones."""
    firsts = first_delivery_sink(out_dir).result(spark)
    publish(firsts.where(~_is_late()), os.path.join(out_dir, "on_time"))
    return spark.read.parquet(publish(_late_columns(firsts.where(_is_late())), os.path.join(out_dir, "late_quarantine")))


# Loans stuck in Overdue


def run_stalled_overdue_alerts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Log each event id's earliest delivery; ``stalled_overdue_alerts_result`` judges the log.

    Events may arrive any time late, which rules out a watermark: it would drop those
    that disprove an alert.
    """
    stream = file_stream(spark, source_dir, STATUS_EVENTS_SCHEMA, file_glob, max_files)
    writer = stream.writeStream.foreachBatch(first_delivery_sink(out_dir))
    return _start(writer, checkpoint, available_now, "stalled_overdue_alerts")


def stalled_overdue_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Publish the alerts that stand by now to ``alerts`` and return them.

    Each call raises the alerts that came due since the last one and withdraws those
    that late events disproved.
    """
    checkpoint_root(spark)
    alerts = stalled_overdue(first_delivery_sink(out_dir).result(spark))
    return spark.read.parquet(publish(alerts, os.path.join(out_dir, "alerts")))


# Defaults per city and day, defaults per partner

CITY_DEFAULT_SCHEMA = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("loan_id", T.LongType()),
    ]
)


def city_default_sink(out_dir: str) -> KeyedUpsert:
    """One row per (city, date, defaulted loan)."""
    return KeyedUpsert(
        os.path.join(out_dir, "default_loans"),
        ["city_name", "event_date", "loan_id"],
        [F.col("loan_id").asc()],
        CITY_DEFAULT_SCHEMA,
    )


def run_city_default_alerts(
    spark: SparkSession,
    source_dir: str,
    loan_cities: DataFrame,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct loans moving to Defaulted per (borrower city, event date).

    ``loan_cities`` maps loan_id to city_name (a static, materialised lookup).
    """
    events = file_stream(spark, source_dir, STATUS_EVENTS_SCHEMA, file_glob, max_files)
    defaults = events.where((F.col("loan_status") == DEFAULTED) & F.col("event_time").isNotNull())
    keyed = defaults.join(loan_cities, "loan_id").select(
        "city_name", F.col("event_time").cast("date").alias("event_date"), "loan_id"
    )
    writer = keyed.writeStream.foreachBatch(city_default_sink(out_dir))
    return _start(writer, checkpoint, available_now, "city_default_alerts")


def city_default_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    table = city_default_sink(out_dir).result(spark)
    return table.groupBy("city_name", "event_date").agg(F.count(F.lit(1)).alias("new_defaults"))


PARTNER_DEFAULT_SCHEMA = T.StructType(
    [
        T.StructField("institution_name", T.StringType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
)


def partner_default_sink(out_dir: str) -> KeyedUpsert:
    """One row per (partner name, defaulted loan) with the latest default time seen."""
    return KeyedUpsert(
        os.path.join(out_dir, "defaulted_loans"),
        ["institution_name", "loan_id"],
        [F.col("event_time").desc_nulls_last()],
        PARTNER_DEFAULT_SCHEMA,
    )


def run_institution_default_watch(
    spark: SparkSession,
    source_dir: str,
    loan_partners: DataFrame,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Defaulted loans per partner name with the latest default time.

    ``loan_partners`` maps loan_id to institution_name (static, materialised).
    """
    events = file_stream(spark, source_dir, STATUS_EVENTS_SCHEMA, file_glob, max_files)
    defaults = events.where(F.col("loan_status") == DEFAULTED).join(loan_partners, "loan_id")
    per_loan = defaults.select("institution_name", "loan_id", "event_time")
    writer = per_loan.writeStream.foreachBatch(partner_default_sink(out_dir))
    return _start(writer, checkpoint, available_now, "institution_default_watch")


def institution_default_watch_result(spark: SparkSession, out_dir: str) -> DataFrame:
    table = partner_default_sink(out_dir).result(spark)
    return table.groupBy("institution_name").agg(
        F.count(F.lit(1)).alias("defaulted_loans"), F.max("event_time").alias("last_default_time")
    )
