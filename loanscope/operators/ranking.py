"""Exact ranks and running sums within groups, without gathering a group in one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one
task, which fails when one group holds a large share of the data (one partner
holds a tenth of all loans; a single global ranking is one group of everything).

``ranked_within`` instead:

1. range-partitions the rows by (group, order) and sorts each partition, so a
   large group is spread over consecutive partitions, in order;
2. numbers the rows of each (partition, group) run partition-locally, with no
   shuffle: a monotonically increasing id taken right after the sort, or, when
   a running sum is wanted, Arrow batches through ``mapInPandas``;
3. pins that result with a reliable ``checkpoint`` so partition ids stay fixed
   if a task is retried or an executor is lost;
4. aggregates one row per (partition, group) run -- at most groups + partitions
   rows -- and turns it into per-run offsets with a small window;
5. adds the offsets back with a join on (partition, group).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.operators.joins import sized_broadcast
from loanscope.session import checkpoint_root

# Run tables at or below this many rows are broadcast back to the data.
RUN_TABLE_BROADCAST_ROWS = 2_000_000

_KEY, _PID, _LRANK, _LSUM = "_run_key", "_run_pid", "_run_rank", "_run_sum"


def _local_positions(amount: str | None):
    """mapInPandas body: partition-local rank and running sum per run of equal keys.

    The runs of one partition arrive in sorted order, possibly split over
    several Arrow batches, so the last run's counters carry into the next batch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry_key, carry_rank, carry_sum = None, 0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[_KEY]
            run_id = keys.ne(keys.shift()).cumsum()
            continues = keys.iloc[0] == carry_key
            first_run = run_id == 1
            rank = pdf.groupby(run_id).cumcount().astype("int64") + 1
            if continues:
                rank = rank.mask(first_run, rank + carry_rank)
            pdf[_PID] = pid
            pdf[_LRANK] = rank
            if amount is not None:
                running = pdf[amount].astype("int64").groupby(run_id).cumsum()
                if continues:
                    running = running.mask(first_run, running + carry_sum)
                pdf[_LSUM] = running.astype("int64")
                carry_sum = int(pdf[_LSUM].iloc[-1])
            carry_key, carry_rank = keys.iloc[-1], int(rank.iloc[-1])
            yield pdf

    return run


def ranked_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    amount_paise: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``rank`` (1-based within the group, by ``order``) and optionally ``running``.

    ``order`` must make the order total within a group (end it with a unique
    key) when ranks must be unique; ties get distinct consecutive ranks in an
    arbitrary order. ``amount_paise`` names a non-null whole-number column
    whose running sum within the group, in rank order, is returned as
    ``running`` (``decimal(38,0)``). Null group values form their own group.

    Without ``amount_paise`` everything stays in the JVM: the partition-local
    position is ``monotonically_increasing_id`` taken right after the sort.
    Running sums go through Arrow batches (``mapInPandas``), still without a
    shuffle.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("{}")
    keyed = df.withColumn(_KEY, group)
    sort = [F.col(_KEY).asc(), *order]
    ordered = keyed.repartitionByRange(n, *sort).sortWithinPartitions(*sort)

    if amount_paise is None:
        local = ordered.select(
            "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias("_run_pos")
        ).checkpoint()
        runs = local.groupBy(_PID, _KEY).agg(
            F.min("_run_pos").alias("_run_first"), F.count(F.lit(1)).alias("_run_rows")
        )
        local_rank = F.col("_run_pos") - F.col("_run_first") + F.lit(1)
        keep = ["_run_first"]
    else:
        extra = [
            T.StructField(_PID, T.IntegerType()),
            T.StructField(_LRANK, T.LongType()),
            T.StructField(_LSUM, T.LongType()),
        ]
        schema = T.StructType(ordered.schema.fields + extra)
        local = ordered.mapInPandas(_local_positions(amount_paise), schema).checkpoint()
        runs = local.groupBy(_PID, _KEY).agg(
            F.max(_LRANK).alias("_run_rows"), F.max(_LSUM).cast("decimal(38,0)").alias("_run_total")
        )
        local_rank = F.col(_LRANK)
        keep = []

    before = Window.partitionBy(_KEY).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_run_rows").over(before), F.lit(0)).alias("_rank_before")]
    if amount_paise:
        offset_cols.append(
            F.coalesce(F.sum("_run_total").over(before), F.lit(0)).cast("decimal(38,0)").alias("_sum_before")
        )
    offsets = runs.select(_PID, _KEY, *keep, *offset_cols)

    joined = local.join(sized_broadcast(offsets, RUN_TABLE_BROADCAST_ROWS), [_PID, _KEY])
    out = [*df.columns, (F.col("_rank_before") + local_rank).cast("bigint").alias("rank")]
    if amount_paise:
        running = F.col("_sum_before") + F.col(_LSUM).cast("decimal(38,0)")
        out.append(running.cast("decimal(38,0)").alias("running"))
    return joined.select(*out)


def to_paise(amount: Column) -> Column:
    """A two-place rupee amount as whole paise (exact)."""
    return (amount * F.lit(100)).cast("bigint")
