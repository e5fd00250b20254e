"""Recency and frequency of prior incidents at the same place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import MICROS_PER_DAY, epoch_micros
from blotter.operators.ordering import with_running_aggregates
from blotter.operators.skew import build_hot_key_predicate, join_lookup
from blotter.schemas import AREA_COLUMN

PLACE_KEY = [AREA_COLUMN, "block"]
LOOKBACK_MICROS = {
    "prior_7_days": 7 * MICROS_PER_DAY,
    "prior_30_days": 30 * MICROS_PER_DAY,
}


def _compute_repeats_by_window(incidents: DataFrame) -> DataFrame:
    """Compute repeats with a window per place, subtracting running counts to run in linear time."""
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("micros")
    prior_window = place_window.rangeBetween(Window.unboundedPreceding, -1)

    def count_within(lookback: int) -> Column:
        expired_window = place_window.rangeBetween(
            Window.unboundedPreceding, -lookback - 1
        )
        return F.count("*").over(prior_window) - F.count("*").over(expired_window)

    return incidents.select(
        "id",
        F.max("date").over(prior_window).alias("previous_date"),
        *(
            count_within(lookback).alias(name)
            for name, lookback in LOOKBACK_MICROS.items()
        ),
    )


def _compute_repeats_by_sweep(incidents: DataFrame) -> DataFrame:
    """Compute repeats with a sweep line, for hot keys too large for a single task.

    Each incident increments every counter just after it occurs and decrements it just after the
    lookback ends. The running sums of these deltas can be partitioned by time range.
    """

    def build_event(offset_micros: int, date: Column, deltas: dict[str, int]) -> Column:
        delta_columns = [
            F.lit(deltas.get(name, 0)).alias(name) for name in LOOKBACK_MICROS
        ]
        return F.struct(
            (F.col("micros") + offset_micros).alias("micros"),
            date.alias("date"),
            *delta_columns,
        )

    start_event = build_event(0, F.col("date"), dict.fromkeys(LOOKBACK_MICROS, 1))
    expiry_events = [
        build_event(lookback, F.lit(None), {name: -1})
        for name, lookback in LOOKBACK_MICROS.items()
    ]
    aggregates = {"date": F.max} | dict.fromkeys(LOOKBACK_MICROS, F.sum)
    deltas_by_timestamp = (
        incidents.select(*PLACE_KEY, F.inline(F.array(start_event, *expiry_events)))
        .groupBy(*PLACE_KEY, "micros")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
    )
    repeat_stats = (
        with_running_aggregates(deltas_by_timestamp, PLACE_KEY, "micros", aggregates)
        .filter(F.col("date").isNotNull())
        .select(
            *PLACE_KEY,
            "micros",
            F.col("earlier_date").alias("previous_date"),
            *(
                F.coalesce(f"earlier_{name}", F.lit(0)).alias(name)
                for name in LOOKBACK_MICROS
            ),
        )
    )
    joined = join_lookup(
        incidents, repeat_stats, [*PLACE_KEY, "micros"], spread_by=["id"]
    )
    return joined.select("id", "previous_date", *LOOKBACK_MICROS)


def compute_repeat_history(incidents: DataFrame) -> DataFrame:
    """Return the previous incident time and prior 7- and 30-day counts at each incident's place.

    Incidents without a block are excluded. Only strictly earlier incidents are counted, and the
    lookback boundary is inclusive.
    """
    block_incidents = incidents.filter(F.col("block").isNotNull()).select(
        "id", *PLACE_KEY, "date", epoch_micros(F.col("date")).alias("micros")
    )
    is_hot_key = build_hot_key_predicate(block_incidents, PLACE_KEY)
    if is_hot_key is None:
        return _compute_repeats_by_window(block_incidents)
    return _compute_repeats_by_window(block_incidents.filter(~is_hot_key)).unionByName(
        _compute_repeats_by_sweep(block_incidents.filter(is_hot_key))
    )
