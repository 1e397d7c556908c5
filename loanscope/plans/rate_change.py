"""Why the default rate of the book moved: lending shifted, or partners' own loans got worse.

With w a partner's share of the book and r its own default rate, before (0) and after (1),
the change of the whole rate is the sum over partners of a mix effect, (w1 - w0)(r0 - R0),
and a rate effect, w1(r1 - r0). R0 is the whole book's rate before, which also stands in for
r0 where a partner had no loans yet.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.labels import DEFAULTED
from loanscope.operators.book import disbursed
from loanscope.operators.measures import with_grand_totals

PLACES = 6


def _percent(share: Fraction) -> Decimal:
    units = math.floor(abs(share) * 100 * 10**PLACES + Fraction(1, 2))
    return Decimal(units if share >= 0 else -units).scaleb(-PLACES)


def effects(n0: int, d0: int, n1: int, d1: int, all_n0: int, all_d0: int, all_n1: int):
    """Mix and rate effect of one partner in percent, from exact fractions, halves away from zero.

    ``n`` are loans and ``d`` defaulted ones. Both effects are None if either book is empty.
    """
    if not all_n0 or not all_n1:
        return None, None
    whole = Fraction(all_d0, all_n0)
    before = Fraction(d0, n0) if n0 else whole
    mix = (Fraction(n1, all_n1) - Fraction(n0, all_n0)) * (before - whole)
    return _percent(mix), _percent((d1 - n1 * before) / all_n1)


def default_rate_change_drivers(old_book: DataFrame, new_book: DataFrame) -> DataFrame:
    """One row per partner id in either book's disbursed loans, with its part in the change.

    Loans are counted per partner before anything is shuffled. The products of four counts
    outgrow Spark's decimals, so Python takes the fractions, on one row per partner.
    """
    sides = [
        disbursed(book).select("institution_id", F.lit(new).alias("new"), (F.col("loan_status") == DEFAULTED).alias("bad"))
        for book, new in ((old_book, False), (new_book, True))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy("institution_id").agg(
        F.count_if(~F.col("new")).alias("old_loans"),
        F.count_if(~F.col("new") & F.col("bad")).alias("old_defaults"),
        F.count_if("new").alias("new_loans"),
        F.count_if(F.col("new") & F.col("bad")).alias("new_defaults"),
    )
    totals = with_grand_totals(counts, all_old="old_loans", all_old_defaults="old_defaults", all_new="new_loans")
    parts = F.udf(effects, f"mix decimal(18,{PLACES}), rate decimal(18,{PLACES})")
    inputs = ("old_loans", "old_defaults", "new_loans", "new_defaults", "all_old", "all_old_defaults", "all_new")
    return totals.withColumn("parts", parts(*inputs)).select(
        "institution_id",
        "old_loans",
        "new_loans",
        F.col("parts.mix").alias("mix_effect_pct"),
        F.col("parts.rate").alias("rate_effect_pct"),
    )
