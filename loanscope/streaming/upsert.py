"""A restartable keyed-upsert sink for ``foreachBatch``, merged on read.

Each micro-batch appends only its best row per key to a log folder
``<table>/log/batch=<id>/`` -- write cost grows with the batch, not with the
table -- and a batch replayed after a stop finds its folder complete and adds
nothing. Reading the table takes the best row per key over the latest
compacted base (``<table>/base/v=<last batch>/``) and the log batches after
it. Every ``compact_every`` batches the sink writes a new base, so reads stay
bounded. "Best" is decided by the row order (latest snapshot, latest event
time, earliest delivery), never by arrival, so late rows cannot overwrite
better ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.sources.sinks import append_batch, complete_versions, publish, read_appended

VERSION_PREFIX = "v="


def best_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (exact ties are identical rows)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_best", F.row_number().over(w)).where(F.col("_best") == 1).drop("_best")


class KeyedUpsert:
    """``foreachBatch`` callback keeping the best row per key of everything streamed."""

    def __init__(
        self,
        table_dir: str,
        keys: list[str],
        order: list[Column],
        schema: T.StructType,
        compact_every: int = 25,
    ):
        self.table_dir = table_dir
        self.keys = keys
        self.order = order
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.compact_every = compact_every

    @property
    def log_dir(self) -> str:
        return os.path.join(self.table_dir, "log")

    @property
    def base_dir(self) -> str:
        return os.path.join(self.table_dir, "base")

    def best(self, batch: DataFrame) -> DataFrame:
        """The best row per key of one batch."""
        return best_per_key(batch.select(*self.columns), self.keys, self.order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(self.best(batch), self.log_dir, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _base(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        """The latest compacted base and the last batch it covers."""
        names = complete_versions(spark, self.base_dir)
        if not names:
            return None, -1
        upto = int(names[-1][len(VERSION_PREFIX):].split(".")[0])
        return spark.read.schema(self.schema).parquet(os.path.join(self.base_dir, names[-1])), upto

    def result(self, spark: SparkSession) -> DataFrame:
        """The table: best row per key over the base and the newer log batches."""
        base, upto = self._base(spark)
        newer = read_appended(spark, self.log_dir, self.schema, after=upto)
        rows = newer if base is None else base.unionByName(newer)
        return best_per_key(rows, self.keys, self.order)

    def compact(self, spark: SparkSession, upto: int) -> str:
        """Write the table as of batch ``upto`` as the new base (idempotent per batch id)."""
        return publish(self.result(spark), self.base_dir, f"{upto:012d}")
