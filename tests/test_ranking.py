"""The distributed ranking operator equals a plain window on a skewed input."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanscope.operators.ranking import ranked_within


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: group 'hot' holds most rows; a null group and small groups follow.
    base = spark.range(0, 5000).select(
        F.col("id"),
        F.when(F.col("id") % 10 < 7, F.lit("hot"))
        .when(F.col("id") % 10 == 7, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string")))
        .alias("grp"),
        (F.pmod(F.xxhash64("id"), F.lit(997))).alias("v"),
    )
    return base.repartition(5)


@pytest.mark.parametrize("parts", [1, 7, 16])
def test_ranks_match_row_number(spark, skewed, parts):
    got = ranked_within(skewed, ["grp"], [F.col("v").desc(), F.col("id").asc()], num_partitions=parts)
    w = Window.partitionBy("grp").orderBy(F.col("v").desc(), F.col("id").asc())
    want = skewed.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.select("id", "rank").collect())) == sorted(
        map(tuple, want.select("id", "rank").collect())
    )


def test_running_sums_match_window(spark, skewed):
    got = ranked_within(skewed, ["grp"], [F.col("v").asc(), F.col("id").asc()], amount_paise="v", num_partitions=9)
    w = Window.partitionBy("grp").orderBy(F.col("v").asc(), F.col("id").asc())
    want = skewed.select(
        "id",
        F.row_number().over(w).alias("rank"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,0)").alias("running"),
    )
    assert sorted(map(tuple, got.select("id", "rank", "running").collect())) == sorted(
        map(tuple, want.collect())
    )


def test_global_ranking_without_groups(spark, skewed):
    got = ranked_within(skewed, [], [F.col("v").desc(), F.col("id").asc()], num_partitions=6)
    ranks = sorted(r["rank"] for r in got.select("rank").collect())
    assert ranks == list(range(1, skewed.count() + 1))
