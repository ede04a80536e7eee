"""Exact rounding, half away from zero, applied once to a final value.

Spark casts between decimals round half up (away from zero), so a value kept
in a wide decimal and cast once at the end is rounded exactly once. Means of
integers and of two-place decimals are computed as exact integer ratios, so
their rounding never depends on an intermediate scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c, precision: int = 18) -> Column:
    """Round to two places, half away from zero, as ``decimal(precision, 2)``."""
    return _col(c).cast(f"decimal({precision},2)")


def half_away_div(numerator, denominator) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero.

    Both operands hold integral values; the size of the result is
    ``floor((2|n| + |d|) / 2|d|)``, computed without any inexact step: the
    remainder is subtracted first, so the final division is exact. Null when
    the denominator is zero or null.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    x = (F.abs(n) * F.lit(2)).cast("decimal(38,0)") + F.abs(d)
    m = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    q = ((x - F.pmod(x, m)) / m).cast("decimal(38,0)")
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def mean_int_rounded(c) -> Column:
    """Aggregate: mean of an integer column, rounded half away from zero to an int."""
    x = _col(c)
    return half_away_div(F.sum(x), F.count(x)).cast("int")


def mean_decimal_rounded(c, precision: int, scale: int = 2) -> Column:
    """Aggregate: mean of a decimal column, rounded half away from zero to ``scale`` places."""
    x = _col(c)
    factor = 10 ** scale
    units = F.sum((x * F.lit(factor)).cast("decimal(38,0)"))
    q = half_away_div(units, F.count(x))
    return (q / F.lit(factor)).cast(f"decimal({precision},{scale})")


def ratio_rounded(numerator, denominator, precision: int = 18, scale: int = 2,
                  factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero, null on a zero denominator.

    Operands are integers or decimals of at most two places. The quotient is taken of whole numbers, so it is
    rounded once.
    """
    whole = lambda c, by: (_col(c).cast("decimal(30,2)") * F.lit(by)).cast("decimal(38,0)")
    units = half_away_div(whole(numerator, 100 * factor * 10 ** scale), whole(denominator, 100))
    return (units / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
