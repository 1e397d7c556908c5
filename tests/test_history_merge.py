"""Merging borrower extracts in two loads gives the same history as one load."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanscope.plans.customers import customer_history_scd2, merge_customer_history
from loanscope.sources.tables import read_table

from compare import normalize, spark_rows


def test_two_loads_equal_one(spark, sf_small):
    customers = read_table(spark, sf_small, "customers")
    cut = F.lit("2025-09-01 00:00:00").cast("timestamp_ntz")
    first = customers.where(F.col("updated_at") < cut)
    second = customers.where(F.col("updated_at") >= cut)
    history = merge_customer_history(None, first).checkpoint()
    merged = merge_customer_history(history, second)
    whole = customer_history_scd2(customers)
    assert normalize(spark_rows(merged)) == normalize(spark_rows(whole))


def test_merge_closes_previous_current_row(spark):
    # Made-up borrower versions for the test.
    old = spark.createDataFrame(
        [(7, "A", 1001, "Salaried", None, 700, "2025-01-01 00:00:00")],
        "customer_id long, full_name string, city_id int, employment_type string, "
        "annual_income decimal(18,2), cibil_score int, updated_at string",
    ).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    new = old.withColumn("city_id", F.lit(1002)).withColumn(
        "updated_at", F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    )
    history = merge_customer_history(None, old)
    merged = merge_customer_history(history, new).orderBy("valid_from").collect()
    assert [r.is_current for r in merged] == [False, True]
    assert merged[0].valid_to == merged[1].valid_from
