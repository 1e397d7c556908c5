"""Joining rows to per-key results when one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent when it holds at least one row in this many.
FREQUENT_ONE_IN = 1000


def join_results(rows: DataFrame, results: DataFrame, key: str, rows_of_key: str) -> DataFrame:
    """Inner join of ``rows`` with ``results``, which has one row per key and its row count.

    Keys with at least one row in ``FREQUENT_ONE_IN`` number no more than that,
    whatever the input, so they are broadcast and their rows stay where they
    are. The other rows are shuffled by key, none of which is then large.
    Both inputs are read more than once: pass checkpointed tables.
    """
    total = results.agg(F.sum(rows_of_key)).first()[0] or 0
    frequent = F.col(rows_of_key) * FREQUENT_ONE_IN >= F.lit(total)
    few = F.broadcast(results.filter(frequent))
    stay = rows.join(few, key)
    move = rows.join(few, key, "left_anti").join(results.filter(~frequent), key)
    return stay.unionByName(move)
