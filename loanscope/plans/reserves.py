"""How large the losses on the live loans may become, at each level of confidence.

Loans with the same chance of default and the same loss are interchangeable, so a group
of them is a binomial distribution however many they are. The groups' distributions are
merged by convolution: first within ``PARTS`` tasks, then what those leave, so that the
result is the exact distribution of the sum and not a simulation. Tails that hold less
than ``NEGLIGIBLE`` are cut, which keeps each distribution a few dozen standard
deviations wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import ACTIVE, DEFAULTED, OVERDUE
from loanscope.operators.book import disbursed
from loanscope.session import checkpoint_root

SCORE_BAND = 50
LAKH = 100_000
PARTS = 32
NEGLIGIBLE = 1e-15
CONFIDENCES = [*(Decimal(n) for n in range(1, 100)), Decimal("99.9")]

# A distribution is the smallest total loss it allows and the chance of each one from there on.
Distribution = tuple[int, np.ndarray]


def _trimmed(low: int, mass: np.ndarray) -> Distribution:
    kept = np.flatnonzero((np.cumsum(mass) > NEGLIGIBLE) & (np.cumsum(mass[::-1])[::-1] > NEGLIGIBLE))
    return low + int(kept[0]), mass[kept[0] : kept[-1] + 1]


def group_loss(chance: float, loss: int, loans: int) -> Distribution:
    """Total loss of ``loans`` equal loans that default independently."""
    if chance <= 0 or chance >= 1:
        return (loss * loans if chance >= 1 else 0), np.ones(1)
    # Each count's chance follows from its neighbour's; sums of logarithms keep large groups exact.
    counts = np.arange(loans)
    steps = np.log(loans - counts) - np.log(counts + 1) + np.log(chance) - np.log1p(-chance)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.exp(logs - logs.max())
    least, mass = _trimmed(0, mass / mass.sum())
    spread = np.zeros((len(mass) - 1) * loss + 1)
    spread[::loss] = mass
    return least * loss, spread


def add_losses(one: Distribution, two: Distribution) -> Distribution:
    """Total loss of two independent sets of loans."""
    (low, a), (low_two, b) = one, two
    if min(len(a), len(b)) < 64:
        return _trimmed(low + low_two, np.convolve(a, b))
    size = len(a) + len(b) - 1
    width = 1 << (size - 1).bit_length()
    mass = np.fft.irfft(np.fft.rfft(a, width) * np.fft.rfft(b, width), width)[:size]
    return _trimmed(low + low_two, np.maximum(mass, 0.0))


def add_all(parts: list[Distribution]) -> Distribution:
    """Total loss of all ``parts``, merged two by two so that those merged are of like width."""
    while len(parts) > 1:
        parts = sorted(parts, key=lambda part: len(part[1]))
        odd = parts[len(parts) // 2 * 2 :]
        parts = [add_losses(a, b) for a, b in zip(parts[::2], parts[1::2])] + odd
    return parts[0]


def _merge_groups(rows: pd.DataFrame) -> pd.DataFrame:
    groups = zip(rows["chance"], rows["loss"].astype(int), rows["loans"].astype(int))
    low, mass = add_all([group_loss(*group) for group in groups])
    return pd.DataFrame({"low": [low], "mass": [mass]})


def _confidence_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [(int(low), np.asarray(mass)) for rows in batches for low, mass in zip(rows["low"], rows["mass"])]
    if parts:
        low, mass = add_all(parts)
        reached = np.cumsum(mass) / mass.sum()
        # Sums of rounded chances may miss a level that they reach exactly.
        places = np.searchsorted(reached, [float(c) / 100 - 1e-12 for c in CONFIDENCES])
        yield pd.DataFrame({"confidence_pct": CONFIDENCES, "loss_lakhs": low + places})


def live_loan_groups(current: DataFrame, borrowers: DataFrame) -> DataFrame:
    """``chance, loss, loans``: live loans by the default share of their score band and their lakhs."""
    band = F.floor(F.col("cibil_score") / SCORE_BAND)
    people = borrowers.select("customer_id", band.alias("band"))
    loss = F.round(F.col("loan_amount") / LAKH, 0).cast("bigint")
    live = F.col("loan_status").isin(ACTIVE, OVERDUE) & (F.col("loan_amount") > 0)
    # Loans are counted per borrower first, so that busy borrowers don't crowd the join.
    counts = (
        disbursed(current)
        .groupBy("customer_id", F.when(live, loss).alias("loss"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("loan_status") == DEFAULTED, 1)).alias("defaults"))
        .join(people, "customer_id")
        .groupBy("band", "loss")
        .agg(F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))
        .checkpoint()
    )
    bands = counts.groupBy("band").agg((F.sum("defaults") / F.sum("loans")).alias("chance"))
    same = F.col("c.band").eqNullSafe(F.col("b.band"))
    return (
        counts.where("loss is not null").alias("c").join(bands.alias("b"), same).groupBy("chance", "loss").agg(F.sum("loans").alias("loans"))
    )


def portfolio_loss_distribution(current: DataFrame, borrowers: DataFrame) -> DataFrame:
    """``confidence_pct, loss_lakhs, expected_loss_lakhs``: losses that are not exceeded, per level.

    A live loan defaults with the default share of its score band, independently of the
    others, and then loses its amount in whole lakhs. Without live loans all are 0.
    """
    spark = current.sparkSession
    checkpoint_root(spark)
    groups = live_loan_groups(current, borrowers).checkpoint()
    expected = groups.agg(F.coalesce(F.sum(F.col("chance") * F.col("loss") * F.col("loans")), F.lit(0.0))).scalar()
    merged = (
        groups.where("loss > 0")
        .groupBy(F.pmod(F.xxhash64("chance", "loss"), F.lit(PARTS)).alias("part"))
        .applyInPandas(_merge_groups, "low bigint, mass array<double>")
    )
    # At most PARTS distributions are left for the last task.
    levels = merged.coalesce(1).mapInPandas(_confidence_levels, "confidence_pct decimal(4,1), loss_lakhs bigint")
    listed = spark.createDataFrame([(c,) for c in CONFIDENCES], "confidence_pct decimal(4,1)")
    return listed.join(levels, "confidence_pct", "left").select(
        "confidence_pct",
        F.coalesce("loss_lakhs", F.lit(0).cast("bigint")).alias("loss_lakhs"),
        expected.alias("expected_loss_lakhs"),
    )
