"""Numeric column expressions: half-to-even rounding, safe ratios, Wilson bounds.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal numeral with optional fraction or exponent, spaces allowed around it.
NUMERAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals as rint(x * 10^d) / 10^d, ties to even.

    ``+ 0.0`` turns a negative zero into zero.
    """
    x = _col(c).cast("double")
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, 0.0 when the denominator is zero."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """100 * part / whole rounded half to even, 0.0 when whole is zero.

    The product comes first: 100 * 23 / 160 is the exact tie 14.375, 23 / 160 * 100 is not.
    """
    return round_half_even(safe_ratio(_col(part) * F.lit(100.0), whole), digits)


def z_for_confidence(confidence: float) -> float:
    """Two-sided normal quantile for a confidence level (1.645 for 0.90, 1.96 for 0.95)."""
    if abs(confidence - 0.90) < 1e-12:
        return 1.645
    if abs(confidence - 0.95) < 1e-12:
        return 1.96
    # Bisection on the normal CDF.
    target = 0.5 + confidence / 2.0
    lo, hi = 0.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * (1.0 + math.erf(mid / math.sqrt(2.0))) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def wilson_bounds(successes: Column | str, n: Column | str, z: float = 1.645) -> tuple[Column, Column, Column]:
    """(low, raw rate, high) of the Wilson score interval; all three 0 when n = 0.

    With p = s/n and D = 1 + z^2/n: centre = (p + z^2/(2n))/D and
    half = z * sqrt((p(1-p) + z^2/(4n))/n)/D, clamped to [0, 1].
    """
    s, m = _col(successes).cast("double"), _col(n).cast("double")
    z2 = F.lit(z * z)
    p = F.try_divide(s, m)
    denom = F.lit(1.0) + F.try_divide(z2, m)
    centre = (p + F.try_divide(z2, F.lit(2.0) * m)) / denom
    half = F.lit(z) * F.sqrt((p * (F.lit(1.0) - p) + F.try_divide(z2, F.lit(4.0) * m)) / m) / denom
    empty = m == 0
    low = F.when(empty, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), centre - half))
    rate = F.when(empty, F.lit(0.0)).otherwise(p)
    high = F.when(empty, F.lit(0.0)).otherwise(F.least(F.lit(1.0), centre + half))
    return low, rate, high


def numeral_to_double(c: Column | str, default: float = 0.0) -> Column:
    """Parse a signed decimal numeral; anything else (null, NaN, 1,200, 12d) gives ``default``."""
    text = _col(c)
    matched = F.regexp_extract(text, NUMERAL_PATTERN, 1)
    value = F.when(text.rlike(NUMERAL_PATTERN), matched.try_cast("double"))
    return F.coalesce(value, F.lit(float(default)))


def is_numeral(c: Column | str) -> Column:
    """True when the text is a numeral, false otherwise (also for null)."""
    return F.coalesce(_col(c).rlike(NUMERAL_PATTERN), F.lit(False))


def flag(predicate: Column) -> Column:
    """A 0/1 integer flag that is 0, never null, when the predicate is null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")
