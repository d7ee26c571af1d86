"""Exact percentages and threshold bands.

Percentages are rounded half up to two places on exact integer arithmetic:
23 of 160 seats is 14.38, where binary floating point would give 14.37.
Bands on a ratio compare by cross-multiplication, never by division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pista.functions.text import _col

PERCENT_TYPE = "decimal(12,2)"


def percent_hundredths(n, d) -> Column:
    """round(n * 100 / d, 2) in whole hundredths, half up; null unless d > 0 and n >= 0."""
    n, d = _col(n).cast("bigint"), _col(d).cast("bigint")
    return F.when((d > 0) & (n >= 0), F.call_function("div", n * 20000 + d, d * 2))


def percent_round(n, d, zero_when_undefined: bool = False) -> Column:
    """n * 100 / d rounded half up to two places as decimal(12,2).

    A capacity that is not above 0 gives null, or 0.00 when zero_when_undefined.
    """
    h = percent_hundredths(n, d)
    if zero_when_undefined:
        h = F.coalesce(h, F.lit(0))
    return (h.cast("decimal(14,0)") / F.lit(100)).cast(PERCENT_TYPE)


def ratio_at_least(n, d, num: int, den: int) -> Column:
    """True when n / d >= num / den for d > 0, by cross-multiplication."""
    n, d = _col(n).cast("bigint"), _col(d).cast("bigint")
    return (d > 0) & (n * den >= d * num)


def band(thresholds, otherwise: str) -> Column:
    """First matching threshold wins: thresholds is [(label, condition), ...]."""
    expr = None
    for label, cond in thresholds:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
