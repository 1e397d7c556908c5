"""Exact decimal arithmetic for report figures.

Reports print percentages, lakhs and crores rounded half-up from the exact
value. Spark's decimal division cuts a wide quotient to a fixed scale before
any later rounding, and integer division of counts runs in doubles; both can
move a result by one in the last place. ``round_quotient`` avoids both by
rounding with one integer division:

    round(a / b, k) = sign(a*b) * ((2 * 10^k * |a| + |b|) div (2 * |b|)) / 10^k

which is exact for any a, b with at most two decimal places (both are scaled by
100 to whole numbers first).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LAKH = 100_000
CRORE = 10_000_000

# Working precision for the scaled integers: 30 digits leaves room for the
# multiplications below inside Spark's 38-digit limit.
_WHOLE = "decimal(30,0)"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _whole_units(x) -> Column:
    """x * 100 as a whole-number decimal; exact for inputs with scale <= 2."""
    return (_col(x).cast("decimal(28,2)") * F.lit(100)).cast(_WHOLE)


def round_quotient(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``places`` decimals.

    Exact for integer or two-place decimal inputs. Null when either side is
    null or ``den`` is zero. Returns ``decimal(18, places)``.
    """
    n = _whole_units(num)
    d = F.nullif(_whole_units(den), F.lit(0).cast(_WHOLE))
    scale = F.lit(Decimal(2 * 10**places)).cast("decimal(10,0)")
    q = F.call_function("div", F.abs(n) * scale + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    return (signed.cast("decimal(20,0)") * unit).cast(f"decimal(18,{places})")


def pct(part, whole) -> Column:
    """100 * part / whole, rounded half-up to two places."""
    return round_quotient(_col(part) * F.lit(100), whole)


def in_lakhs(amount) -> Column:
    """An amount in rupees shown in lakhs (1e5), two places, half-up."""
    return round_quotient(amount, F.lit(LAKH))


def in_crores(amount) -> Column:
    """An amount in rupees shown in crores (1e7), two places, half-up."""
    return round_quotient(amount, F.lit(CRORE))


def mean_in_lakhs(amount, count) -> Column:
    """Mean of ``count`` amounts summing to ``amount``, in lakhs, half-up."""
    return round_quotient(amount, _col(count) * F.lit(LAKH))


def exact_ratio_above(part, whole, threshold_pct) -> Column:
    """True when 100 * part / whole > threshold_pct, compared without division."""
    return (_col(part) * F.lit(100)) > (_col(whole) * F.lit(threshold_pct))


def exact_ratio_at_least(part, whole, threshold_pct) -> Column:
    """True when 100 * part / whole >= threshold_pct, compared without division."""
    return (_col(part) * F.lit(100)) >= (_col(whole) * F.lit(threshold_pct))
