"""Rounding and flooring rules of reported numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round2(x: Column) -> Column:
    """Round half up to 2 decimals, on the number as written (1.005 -> 1.01).

    The value is first fixed to 10 decimal places, so floating-point noise such
    as 35965.164999999994 for an exact mean of 35965.165 cannot flip the
    result; values too large for that fall back to plain double rounding.
    """
    fixed = F.round(x.try_cast("decimal(38,10)"), 2).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(fixed, F.round(x, 2)))


def floor_at_zero(x: Column) -> Column:
    """Replace a negative value by 0; NULL stays NULL (unlike ``greatest``)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def exact_parts(x: Column) -> tuple[Column, Column]:
    """``x`` as a decimal of 10 places (0 where it is too large) and the remainder, a double."""
    fixed = F.coalesce(x.try_cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))
    return F.when(x.isNotNull(), fixed), x - fixed.cast("double")


def exact_sum(x: Column) -> Column:
    """Sum doubles independently of row order, without losing tiny values or failing on huge ones.

    The part of each value that fits 10 decimal places is summed exactly as a
    decimal; what is left (very small remainders, or values beyond the decimal's
    range) is summed as doubles.
    """
    fixed, rest = exact_parts(x)
    return F.sum(fixed).cast("double") + F.sum(rest)
