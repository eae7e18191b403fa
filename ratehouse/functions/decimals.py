"""Exact fixed-point arithmetic on rates, and rounding helpers.

A ``decimal(12,6)`` rate is an integer number of millionths ("micros") below 10^12. Sums, means and percentages
of these values fit in a 64-bit integer, which is much faster than decimal arithmetic and rounds only once.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
RATE_TYPE = "decimal(12,6)"


def to_micros(rate: Column) -> Column:
    """Convert a rate to integer micros."""
    return (rate * MICROS).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert integer micros to a decimal rate."""
    return (micros.cast("decimal(12,0)") * F.lit(Decimal("0.000001"))).cast(RATE_TYPE)


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer, half away from zero; null if the divisor is 0."""
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return F.when(
        divisor != 0,
        F.call_function("div", dividend * 2 + rounding_offset, divisor * 2),
    )


def mean_rate(total_micros: Column, count: Column) -> Column:
    """Return the mean of ``count`` rates, rounded to six decimal places."""
    return from_micros(divide_rounded(total_micros, count))


def percent(numerator_micros: Column, denominator_micros: Column) -> Column:
    """Return the ratio as a percentage rounded to four decimal places; null if the denominator is null or 0."""
    scaled_percent = divide_rounded(numerator_micros * 1_000_000, denominator_micros)
    return (scaled_percent.cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast(
        "decimal(20,4)"
    )


def round_double(value: Column, decimals: int) -> Column:
    """Round a double half away from zero. ``F.round`` converts via a string, so only very large values use it."""
    scaled = value * 10**decimals
    rounded = (scaled + F.signum(scaled) / 2).cast("long")
    return F.when(F.abs(scaled) < 1e15, rounded / 10**decimals).otherwise(
        F.round(value, decimals)
    )
