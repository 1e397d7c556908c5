"""Joins of loan measures to their dimensions.

Only tables with a checked row bound are broadcast: ``sized_broadcast`` counts
at most ``max_rows + 1`` rows of the candidate (a tiny job on a dimension) and
hints a broadcast only when the count is within the bound. Larger inputs join
by shuffle and AQE picks the strategy from runtime sizes.

Skewed keys (one partner holds a tenth of all loans; some borrowers hold many)
are handled by aggregating loan measures per key before the join, see
``loanscope.operators.measures``: each map task then sends one row per key, so
no hot key reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast.
DIMENSION_BROADCAST_ROWS = 100_000


def sized_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def city_geography(dim_city: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Each city with its state name and region; both null when the state is missing."""
    return dim_city.join(
        sized_broadcast(dim_state.select("state_id", "state_name", "region")), "state_id", "left"
    ).select("city_id", "city_name", "state_id", "state_name", "region", "tier_classification")
