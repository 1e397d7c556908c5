"""Ingestion jobs: raw extracts in, current tables out.

Each job reads a raw table with its fixed schema (a type mismatch fails the
scan), derives the current table and publishes it with
``loanscope.sources.sinks.publish``, so a rerun after a stop publishes the same
result and readers never see a partial table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.book import current_borrowers, current_loans
from loanscope.sources.sinks import publish, read_published
from loanscope.sources.tables import (
    CUSTOMERS_SCHEMA,
    DIM_CITY_SCHEMA,
    DIM_STATE_SCHEMA,
    LOANS_SCHEMA,
    read_table,
)

LOAN_COLUMNS = [f.name for f in LOANS_SCHEMA.fields]
BORROWER_COLUMNS = [f.name for f in CUSTOMERS_SCHEMA.fields]


def loans_without_id(loans: DataFrame) -> DataFrame:
    """Raw loan rows that cannot be keyed: those with a null loan_id."""
    return loans.where(F.col("loan_id").isNull())


def current_loan_table(loans: DataFrame) -> DataFrame:
    """One row per non-null loan_id, its row with the latest updated_at, values as stored."""
    return current_loans(loans).select(*LOAN_COLUMNS)


def current_borrower_table(customers: DataFrame) -> DataFrame:
    """One row per customer_id, its latest row, values as stored."""
    return current_borrowers(customers).select(*BORROWER_COLUMNS)


def partner_table(institutions: DataFrame) -> DataFrame:
    """One row per institution_id; several names keep the smallest in binary order.

    ``min`` skips nulls, so a null name survives only for an id with no other.
    """
    return (
        institutions.where(F.col("institution_id").isNotNull())
        .groupBy("institution_id")
        .agg(F.min("institution_name").alias("institution_name"))
    )


def ingest_loan_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the current loan table and quarantine rows without a loan_id.

    Writes ``<out_dir>/quarantine`` and ``<out_dir>/loans``; returns the
    published loan table.
    """
    raw = read_table(spark, data_dir, "loans")
    publish(loans_without_id(raw), os.path.join(out_dir, "quarantine"))
    publish(current_loan_table(raw), os.path.join(out_dir, "loans"))
    return read_published(spark, os.path.join(out_dir, "loans"), LOANS_SCHEMA)


def ingest_customer_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the current borrower table (``employment_type`` spelled correctly)."""
    raw = read_table(spark, data_dir, "customers")
    publish(current_borrower_table(raw), os.path.join(out_dir, "customers"))
    return read_published(spark, os.path.join(out_dir, "customers"), CUSTOMERS_SCHEMA)


def ingest_institutions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the partner table, one row per institution_id."""
    raw = read_table(spark, data_dir, "institutions")
    publish(partner_table(raw), os.path.join(out_dir, "institutions"))
    return read_published(spark, os.path.join(out_dir, "institutions"))


def read_city_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered city CSV: header, UTF-8 byte-order mark, CRLF, empty = null.

    The schema is fixed and the read fails on a row whose id is not a number.
    Spark's CSV reader drops the byte-order mark and the carriage returns.
    """
    return _read_delivered_csv(spark, path, DIM_CITY_SCHEMA)


def read_state_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered state CSV (same format as the city file)."""
    return _read_delivered_csv(spark, path, DIM_STATE_SCHEMA)


def _read_delivered_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("nullValue", "")
        .option("quote", "")  # the files have no quoting: quote characters belong to the names
        .csv(path)
    )
