"""Run schedule and the incident date range that each load mode fetches."""

from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_RUN_TIME = timedelta(hours=6)
BACKFILL_LOOKBACK = timedelta(days=150)
DAILY_LOOKBACK = timedelta(hours=24)


class Mode(StrEnum):
    """A backfill (``initial``) or a daily run (``incremental``)."""

    INITIAL = "initial"
    INCREMENTAL = "incremental"

    def covers(self, event_time: Column, as_of: Column) -> Column:
        """Check whether ``event_time`` is in the lookback window. A backfill has no upper bound."""
        if self is Mode.INITIAL:
            return event_time >= as_of - F.lit(BACKFILL_LOOKBACK)
        return (event_time >= as_of - F.lit(DAILY_LOOKBACK)) & (event_time < as_of)


# Maximum number of records per request to the source.
REQUEST_LIMITS = {Mode.INITIAL: 50_000, Mode.INCREMENTAL: 10_000}


def scheduled_run_time(run_date: Column) -> Column:
    """Return the scheduled start time of the run on ``run_date``."""
    return run_date.cast("timestamp_ntz") + F.lit(DAILY_RUN_TIME)
