"""Exact means rounded half-even.

Averaging doubles makes half-way ties depend on summation order, and a
decimal division rounds its last digit half-up, which can turn a value just
below a tie into a tie. Reports therefore keep an exact total (integer or
decimal sum) and a count, and round the quotient with exact arithmetic:
``a = 10^d * |total|``, ``r = a mod count``, ``q = (a - r) / count``; add one
to ``q`` when ``2r`` exceeds the count, or equals it and ``q`` is odd.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,6)"


def mean_half_even(total: Column, count: Column, digits: int = 1) -> Column:
    """``total / count`` rounded half-even to ``digits`` decimals, as a double.

    ``total`` must be exact (an integer, or a decimal with at most six
    decimals); ``count`` a non-negative integer. A null total or a zero count
    gives null.
    """
    n = total.cast(EXACT_TYPE)
    d = count.cast(EXACT_TYPE)
    a = F.abs(n) * F.lit(10**digits)
    r = a % d
    q = ((a - r) / d).cast("long")
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    signed = F.signum(n) * rounded / F.lit(float(10**digits))
    return F.when(n.isNotNull() & (d > 0), signed)
