"""Exact arithmetic for money, means and counts, with no floating-point intermediates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_truncating(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def from_hundredths(hundredths: Column, precision: int) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2, or null on overflow."""
    unscaled = hundredths.try_cast(f"decimal({precision},0)")
    return (unscaled * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def to_money(price: Column) -> Column:
    """Round a float's shortest decimal form to cents, half away from zero (1.005 becomes 1.01).

    Return null for NaN, infinities and amounts that overflow decimal(12,2).
    """
    return price.try_cast("decimal(12,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as decimal(12,2), rounded once, half away from zero.

    ``round(avg(x), 2)`` would round twice, because Spark's decimal average keeps only four extra
    decimal places. This quotient keeps sixteen, enough to rule out a false tie for any count.
    """
    return cast_or_fail(total.cast("decimal(22,2)") / count, "decimal(12,2)")


def cast_or_fail(value: Column, data_type: str) -> Column:
    """Downcast a non-null number, failing the job on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.format_string(f"%s does not fit {data_type}", value.cast("string"))
    )
    return F.coalesce(value.try_cast(data_type), overflow_error)
