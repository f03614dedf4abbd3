"""Exact decimal means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of non-negative ``a`` by positive ``b``.

    ``a - a mod b`` is a multiple of ``b``, so the decimal division that
    follows has no remainder to round.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded to ``places`` decimals, halves away from zero.

    ``total`` is an exact sum with at most ``places`` decimals.  The division
    runs on whole units of the last kept place, so no intermediate rounding
    can tip a value that sits just below a half.  Null when ``count`` is 0 or
    ``total`` is null.
    """
    factor = 10 ** places
    units = (total * F.lit(factor)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    q = F.when(n > 0, _floor_div((F.abs(units) * 2 + n).cast("decimal(38,0)"), (n * 2).cast("decimal(38,0)")))
    signed = F.when(units < 0, -q).otherwise(q)
    return (signed / F.lit(factor)).cast(f"decimal(38,{places})")


def mean_order_key(total: Column, count: Column) -> Column:
    """The mean in units of 10^-17, cut off: equal means compare equal, which doubles do not ensure.

    ``total`` has at most two decimals.  Null when ``count`` is 0.
    """
    units = (total.cast("decimal(22,2)") * F.lit(100)).cast("decimal(22,0)")
    scaled = (F.abs(units) * F.lit(10 ** 15).cast("decimal(16,0)")).cast("decimal(38,0)")
    q = F.when(count > 0, _floor_div(scaled, count.cast("decimal(38,0)")))
    return F.when(units < 0, -q).otherwise(q)


def mean_as_double(total: Column, count: Column) -> Column:
    """Unrounded mean; null when ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
