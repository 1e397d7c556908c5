"""Explicit schemas and readers for the raw tables.

Every table is read with a fixed schema, never inferred, so a file whose column
types drift fails the read instead of silently changing report types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LOANS_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("institution_id", T.LongType()),
        T.StructField("loan_amount", MONEY),
        T.StructField("loan_status", T.StringType()),
        T.StructField("disbursement_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# The source system misspells the employment column; both spellings are accepted
# on read and the library works with ``employment_type``.
SOURCE_EMPLOYMENT_COLUMN = "employemnet_type"

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("annual_income", MONEY),
        T.StructField("cibil_score", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

INSTITUTIONS_SCHEMA = T.StructType(
    [
        T.StructField("institution_id", T.LongType()),
        T.StructField("institution_name", T.StringType()),
    ]
)

DIM_CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("tier_classification", T.StringType()),
    ]
)

DIM_STATE_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

STATUS_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "loans": LOANS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "institutions": INSTITUTIONS_SCHEMA,
    "dim_city": DIM_CITY_SCHEMA,
    "dim_state": DIM_STATE_SCHEMA,
    "loan_status_events": STATUS_EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _customers_source_schema(spark: SparkSession, path: str) -> T.StructType:
    """The customers schema under the employment column name the files use."""
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    if "employment_type" in stored or SOURCE_EMPLOYMENT_COLUMN not in stored:
        return CUSTOMERS_SCHEMA
    return T.StructType(
        [
            T.StructField(SOURCE_EMPLOYMENT_COLUMN, f.dataType)
            if f.name == "employment_type"
            else f
            for f in CUSTOMERS_SCHEMA.fields
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its fixed schema.

    A stored column whose type differs from the schema makes the scan fail.
    ``customers`` is returned with ``employment_type`` whichever spelling the
    files carry.
    """
    path = table_path(data_dir, name)
    if name == "customers":
        schema = _customers_source_schema(spark, path)
        df = spark.read.schema(schema).parquet(path)
        if SOURCE_EMPLOYMENT_COLUMN in df.columns:
            df = df.withColumnRenamed(SOURCE_EMPLOYMENT_COLUMN, "employment_type")
        return df
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` exactly as stored, column names included."""
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """The six raw tables of one data folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def loans(self) -> DataFrame:
        return self["loans"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def institutions(self) -> DataFrame:
        return self["institutions"]

    @property
    def dim_city(self) -> DataFrame:
        return self["dim_city"]

    @property
    def dim_state(self) -> DataFrame:
        return self["dim_state"]

    @property
    def events(self) -> DataFrame:
        return self["loan_status_events"]
