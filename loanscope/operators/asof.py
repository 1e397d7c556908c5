"""As-of lookup: attach the version of an entity that was current at a moment.

Spark has no as-of join. The plain form joins every left row to every version
of its key and keeps the latest one at or before the moment; it emits all
(row, version) pairs of a key, which is cheap while keys have few versions but
grows as the product when one entity has many rows on both sides. So keys are
split by their version count:

- keys with at most ``pair_limit`` versions use the pair join (at most
  ``pair_limit`` pairs per left row; AQE splits a key with many left rows);
- keys with more versions use a sequence without pairs: left rows and
  versions go into one order per key (time, a version before a left row at
  the same time), ``ranked_within`` (range-partitioned, no key gathered in one
  task) gives every row the running number of versions at or before it, and
  each left row meets exactly that one version by an equi-join on
  (key, number), unique on the version side.

The set of many-version keys is found by one aggregation; when it is empty the
sequence path is not planned at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.joins import sized_broadcast
from loanscope.operators.ranking import ranked_within

# Keys with more versions than this take the sequence path.
VERSION_PAIR_LIMIT = 64
# Sets of many-version keys at or below this many rows are broadcast for the split.
HOT_KEYS_BROADCAST_ROWS = 1_000_000

_KEY, _TIME, _KIND, _ID, _IS_VERSION, _NUMBER = "_asof_key", "_asof_time", "_asof_kind", "_asof_id", "_asof_v", "_asof_j"


def as_of_lookup(
    left: DataFrame,
    left_id: str,
    key: str,
    moment: str,
    versions: DataFrame,
    version_time: str,
    attributes: list[str],
    pair_limit: int = VERSION_PAIR_LIMIT,
) -> DataFrame:
    """``left`` with the attributes of the latest version of ``key`` at or before ``moment``.

    ``left_id`` must be unique in ``left`` and ``versions`` must hold one row
    per (``key``, ``version_time``). Rows with no such version (an unknown or
    null key, a null moment, or only later versions) keep null attributes,
    including ``version_time``. Versions with a null key or time never match.
    """
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    many = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > pair_limit).select(key)
    if many.limit(1).count() == 0:
        best = _pair_pick(left, left_id, key, moment, known, version_time, attributes)
    else:
        hot = sized_broadcast(many, HOT_KEYS_BROADCAST_ROWS)
        best = _pair_pick(
            left.join(hot, key, "left_anti"), left_id, key, moment,
            known.join(hot, key, "left_anti"), version_time, attributes,
        ).unionByName(
            _sequence_pick(
                left.join(hot, key, "left_semi"), left_id, key, moment,
                known.join(hot, key, "left_semi"), version_time, attributes,
            )
        )
    out = left.join(best, left_id, "left")
    return out.select(*left.columns, version_time, *attributes)


def _pair_pick(
    left: DataFrame, left_id: str, key: str, moment: str, known: DataFrame, version_time: str, attributes: list[str]
) -> DataFrame:
    """left_id and the picked version's columns, by joining each row to every version of its key."""
    v = known.select(
        F.col(key).alias(_KEY),
        F.struct(F.col(version_time).alias(version_time), *[F.col(a) for a in attributes]).alias("_v"),
        F.col(version_time).alias(_TIME),
    )
    cand = left.select(left_id, key, moment).join(
        v, (F.col(key) == F.col(_KEY)) & (F.col(_TIME) <= F.col(moment)), "inner"
    )
    best = cand.groupBy(left_id).agg(F.max_by("_v", _TIME).alias("_v"))
    return best.select(
        left_id, F.col(f"_v.{version_time}").alias(version_time), *[F.col(f"_v.{a}").alias(a) for a in attributes]
    )


def _sequence_pick(
    left: DataFrame, left_id: str, key: str, moment: str, known: DataFrame, version_time: str, attributes: list[str]
) -> DataFrame:
    """left_id and the picked version's columns, by running version numbers (no pairs)."""
    time_type = known.schema[version_time].dataType
    id_type = left.schema[left_id].dataType
    version_rows = known.select(
        F.col(key).alias(_KEY),
        F.col(version_time).alias(_TIME),
        F.lit(0).alias(_KIND),
        F.lit(None).cast(id_type).alias(_ID),
        F.lit(1).cast("long").alias(_IS_VERSION),
    )
    left_rows = left.where(F.col(key).isNotNull() & F.col(moment).isNotNull()).select(
        F.col(key).alias(_KEY),
        F.col(moment).cast(time_type).alias(_TIME),
        F.lit(1).alias(_KIND),
        F.col(left_id).alias(_ID),
        F.lit(0).cast("long").alias(_IS_VERSION),
    )
    order = [F.col(_TIME).asc(), F.col(_KIND).asc(), F.col(_ID).asc()]
    numbered = ranked_within(version_rows.unionByName(left_rows), [_KEY], order, amount_paise=_IS_VERSION).select(
        _KEY, _TIME, _KIND, _ID, F.col("running").cast("long").alias(_NUMBER)
    )

    version_numbers = numbered.where(F.col(_KIND) == 0).select(_KEY, _TIME, _NUMBER)
    payload = known.select(
        F.col(key).alias(_KEY),
        F.col(version_time).alias(_TIME),
        F.col(version_time).alias(f"{_KEY}_vt"),
        *[F.col(a).alias(f"{_KEY}_{a}") for a in attributes],
    )
    by_number = version_numbers.join(payload, [_KEY, _TIME]).drop(_TIME)
    picks = numbered.where((F.col(_KIND) == 1) & (F.col(_NUMBER) > 0)).select(_ID, _KEY, _NUMBER)
    best = picks.join(by_number, [_KEY, _NUMBER]).select(
        F.col(_ID).alias(left_id),
        F.col(f"{_KEY}_vt").alias(version_time),
        *[F.col(f"{_KEY}_{a}").alias(a) for a in attributes],
    )
    return best
