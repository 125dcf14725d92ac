"""Arithmetic with explicit handling of division by zero, nulls and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_and_round(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide a decimal by an integer, rounding half away from zero. Return null if ``divisor`` is 0.

    Uses exact integer division to avoid double rounding: decimal division rounds its own result first,
    which can make a value just below the midpoint round up.
    """
    scaled_dividend = F.abs(dividend) * (2 * 10**places) + divisor
    quotient = F.call_function("div", scaled_dividend, F.nullif(divisor * 2, F.lit(0)))
    return F.when(dividend < 0, -quotient).otherwise(quotient) * F.lit(
        Decimal(1).scaleb(-places)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
