"""Exact decimal means and ratios, rounded half away from zero.

Spark's `avg` over decimals rounds to scale + 4 before any final `round`,
and over integers it averages in double precision; both can land a value on
the wrong side of a half. These helpers round once, in integer arithmetic:
with `a` and `b` scaled to whole units of the last kept digit, the result is
sign(a / b) * ((2|a| + |b|) div 2|b|).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole(c: Column, power: int) -> Column:
    """c * 10^power as an exact whole decimal."""
    return (c * F.lit(Decimal(10) ** power)).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, places: int, precision: int,
                  input_scale: int = 2) -> Column:
    """num / den rounded half away from zero to `places` decimals.

    `num` and `den` may be integers or decimals with at most `input_scale`
    decimals. NULL when either is NULL or `den` is zero. The result type is
    decimal(precision, places).
    """
    a = _whole(num, input_scale + places)
    b = _whole(den, input_scale)
    units = (F.abs(a) * 2 + F.abs(b)).cast("decimal(38,0)")
    q = _integral_divide(units, (F.abs(b) * 2).cast("decimal(38,0)"))
    negative = (a < 0) != (b < 0)
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(Decimal(10) ** places)).cast(
        f"decimal({precision},{places})")
    return F.when(b != 0, value)


def rounded_mean(total: Column, count: Column, places: int, precision: int,
                 input_scale: int = 2) -> Column:
    """Exact mean total / count, rounded half away from zero; NULL if count is 0."""
    return rounded_ratio(total, count, places, precision, input_scale)


def rounded_percent(part: Column, whole: Column, places: int = 2, precision: int = 5) -> Column:
    """100 * part / whole, rounded half away from zero; NULL if whole is 0."""
    return rounded_ratio(part * 100, whole, places, precision, input_scale=0)


def _integral_divide(a: Column, b: Column) -> Column:
    """Whole-number quotient of two non-negative whole decimals."""
    return F.when(b != 0, (a - F.pmod(a, b)) / b).cast("decimal(38,0)")
