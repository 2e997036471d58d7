"""Column expressions for exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that sums and products can exceed 64 bits."""
    return value.cast("decimal(38, 0)")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def rounded_ratio(numerator: Column, denominator: Column | int, scale: int) -> Column:
    """Return the ratio of two integers, rounded half to even at ``scale`` decimal places.

    Rounding uses the integer remainder, so ties are detected even when a double cannot represent them.
    """
    denominator = F.lit(denominator)
    scaled = to_wide_decimal(numerator) * 10**scale
    quotient = floor_div(scaled, denominator)
    should_round_up = (
        F.pmod(scaled, denominator) * 2 + F.pmod(quotient, F.lit(2)) > denominator
    )
    return (quotient + should_round_up.cast("bigint")) / 10**scale
