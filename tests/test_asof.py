"""The as-of lookup equals a brute-force pick of the latest version at or before each moment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanscope.operators.asof import as_of_lookup

T0 = dt.datetime(2025, 1, 1)


def _brute_force(left_rows, version_rows):
    out = {}
    for lid, key, moment in left_rows:
        best = None
        for vkey, vt, attr in version_rows:
            if key is not None and moment is not None and vkey == key and vt is not None and vt <= moment:
                if best is None or vt > best[0]:
                    best = (vt, attr)
        out[lid] = best if best is not None else (None, None)
    return out


@pytest.mark.parametrize("pair_limit", [8, 1000])
def test_as_of_lookup_matches_brute_force_on_a_hot_key(spark, pair_limit):
    # Made-up rows: key 1 is hot on both sides; versions and moments share some times.
    versions = [(1, T0 + dt.timedelta(hours=3 * i), f"v{i}") for i in range(60)]
    versions += [(2, T0 + dt.timedelta(days=5), "late"), (3, T0, "k3"), (None, T0, "nokey"), (4, None, "notime")]
    left = [(i, 1, T0 + dt.timedelta(hours=i)) for i in range(400)]
    left += [(1000, 2, T0), (1001, 3, T0), (1002, 3, None), (1003, None, T0), (1004, 9, T0), (1005, 4, T0)]
    vdf = spark.createDataFrame(versions, "cid long, updated_at timestamp_ntz, city string").repartition(3)
    ldf = spark.createDataFrame(left, "loan_id long, cid long, at timestamp_ntz").repartition(4)

    got = {
        r["loan_id"]: (r["updated_at"], r["city"])
        for r in as_of_lookup(ldf, "loan_id", "cid", "at", vdf, "updated_at", ["city"], pair_limit=pair_limit).collect()
    }
    assert got == _brute_force(left, versions)
    assert len(got) == len(left)


@pytest.mark.parametrize("pair_limit", [0, 64])
def test_version_at_the_exact_moment_counts(spark, pair_limit):
    # Made-up rows: one version exactly at the loan's moment, one a microsecond later.
    vdf = spark.createDataFrame(
        [(1, T0, "same"), (1, T0 + dt.timedelta(microseconds=1), "after")],
        "cid long, updated_at timestamp_ntz, city string",
    )
    ldf = spark.createDataFrame([(7, 1, T0)], "loan_id long, cid long, at timestamp_ntz")
    looked = as_of_lookup(ldf, "loan_id", "cid", "at", vdf, "updated_at", ["city"], pair_limit=pair_limit)
    row = looked.where(F.col("loan_id") == 7).first()
    assert row["city"] == "same" and row["updated_at"] == T0
