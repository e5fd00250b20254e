"""Rates, rounding and other numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_SCALE = 10_000


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide exactly by a positive divisor; ``/`` would use floating point."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def rounded_rate(count: Column, total: Column) -> Column:
    """Round ``count / total`` half up to four decimals, using integers so that ties are exact."""
    return floor_divide(2 * RATE_SCALE * count + total, 2 * total) / RATE_SCALE


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def as_count_forecast(prediction: Column) -> Column:
    """Round a prediction half to even to two decimals and clip it at zero for publishing."""
    return F.greatest(F.bround(prediction, 2), F.lit(0.0))


def has_multiple_values(value: Column) -> Column:
    """Aggregate to true if a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
