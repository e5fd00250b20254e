"""Date parts and time differences for timestamps without a time zone (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert these through the session time zone,
which shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.arithmetic import floor_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
SATURDAY = 5


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the date of a timestamp."""
    return F.col(column).cast("date")


def month_start(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(column), "month")


def week_start(column: str) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(day_of(column), "week")


def season(day: Column) -> Column:
    """Return 1 for December to February, 2 for March to May, 3 for June to August, else 4."""
    return (floor_divide(F.month(day) % 12, 3) + 1).cast("int")


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the model's calendar features. Monday is day 0 and weeks follow ISO 8601."""
    return {
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "quarter": F.quarter(day),
        "week_of_year": F.weekofyear(day),
        "is_weekend": (F.weekday(day) >= SATURDAY).cast("int"),
        "season": season(day),
    }


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return _exact_seconds(start, end).cast("double")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, for ordering and window range frames."""
    seconds = _exact_seconds(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
    return (seconds * MICROS_PER_SECOND).cast("long")
