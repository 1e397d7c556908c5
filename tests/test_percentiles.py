"""Exact percentiles where one value fills most of a group."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from loanscope.plans.distribution import exact_percentiles


def test_very_common_value(spark):
    # Made-up amounts: group a holds 900 rows of 500000 and 100 others, the null group two rows.
    common = spark.range(1000).select(
        F.lit("a").alias("grp"), F.when(F.col("id") < 900, 500000).otherwise(F.col("id")).cast("decimal(18,2)").alias("v")
    )
    few = spark.createDataFrame([(None, 1), (None, 4)], "grp string, v int").select("grp", F.col("v").cast("decimal(18,2)"))
    got = exact_percentiles(common.unionByName(few), ["grp"], "v", {"p05": (1, 20), "p50": (1, 2)})
    rows = {r.grp: (r.n, r.p05, r.p50) for r in got.collect()}
    assert rows == {"a": (1000, Decimal("949.95"), Decimal("500000.00")), None: (2, Decimal("1.15"), Decimal("2.50"))}
