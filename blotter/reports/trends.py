"""Trend and completeness reports for each area's daily counts.

An area has at most one row per day, so its window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import week_start
from blotter.operators import features
from blotter.operators.features import SERVING_ROWS, WARM_UP_ROWS, area_window
from blotter.operators.ordering import with_rank
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN

SPIKE_Z_THRESHOLD = 3
# A count must exceed the threshold by this margin, so rounding errors cannot flag a tie as a spike.
SPIKE_TOLERANCE = 1e-6
# An ISO week belongs to the year of its Thursday.
THURSDAY_OFFSET_DAYS = 3


def fill_gaps(counts: DataFrame, step_days: int = 1) -> DataFrame:
    """Zero-fill missing periods within each area's date range and flag them as ``is_filled``."""
    fill_end = F.coalesce(
        F.date_sub(F.lead("date").over(area_window()), step_days), F.col("date")
    )
    dates = F.sequence("date", "_until", F.expr(f"INTERVAL {step_days} DAYS"))
    is_filled = F.col("_offset") > 0
    return (
        counts.withColumn("_until", fill_end)
        .select(AREA_COLUMN, COUNT_COLUMN, F.posexplode(dates).alias("_offset", "date"))
        .select(
            "date",
            AREA_COLUMN,
            F.when(is_filled, 0).otherwise(F.col(COUNT_COLUMN)).alias(COUNT_COLUMN),
            is_filled.alias("is_filled"),
        )
    )


def compute_weekly_trend(counts: DataFrame) -> DataFrame:
    """Compute each area's weekly total, week-over-week change and rank among all areas."""
    totals = (
        counts.repartition(AREA_COLUMN)
        .groupBy(AREA_COLUMN, week_start("date").alias("date"))
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    )
    previous_total = F.lag(COUNT_COLUMN).over(area_window())
    weekly_trend = fill_gaps(totals, step_days=7).select(
        AREA_COLUMN,
        F.col("date").alias("week_start"),
        F.year(F.date_add("date", THURSDAY_OFFSET_DAYS)).alias("iso_year"),
        F.weekofyear("date").alias("week_of_year"),
        F.col(COUNT_COLUMN).alias("crimes"),
        (F.col(COUNT_COLUMN) - previous_total).alias("change"),
        F.try_divide(F.col(COUNT_COLUMN) - previous_total, previous_total).alias(
            "change_ratio"
        ),
    )
    ranked = with_rank(weekly_trend, ["week_start"], "crimes", unit=[AREA_COLUMN])
    return ranked.select(*weekly_trend.columns, F.col("rank").alias("week_rank"))


def detect_spikes(
    counts: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Find days whose z-score against the area's previous 30 counts exceeds ``z_threshold``."""
    trailing_window = area_window().rowsBetween(-WARM_UP_ROWS, -1)
    rolling_stats = {
        "rolling_avg_30": F.avg(COUNT_COLUMN).over(trailing_window),
        "rolling_std_30": F.stddev_samp(COUNT_COLUMN).over(trailing_window),
    }
    deviation = F.col(COUNT_COLUMN) - F.col("rolling_avg_30")
    stddev = F.col("rolling_std_30")
    return (
        features.drop_warm_up_rows(counts.withColumns(rolling_stats))
        .filter(deviation > z_threshold * stddev + SPIKE_TOLERANCE)
        .withColumn("z_score", F.try_divide(deviation, stddev))
    )


def compute_history_coverage(counts: DataFrame) -> DataFrame:
    """Summarize each area's date range, gaps, freshness and history available to the model."""

    def days_between(start: Column, end: Column) -> Column:
        return F.datediff(end, start).cast("long")

    gap_days = days_between(F.lag("date").over(area_window()), F.col("date")) - 1
    first_date = F.min("date")
    last_date = F.max("date")
    row_count = F.count("*")
    return (
        counts.withColumns({"_gap": gap_days, "_recency": features.recency()})
        .withColumn("_latest", counts.agg(F.max("date")).scalar())
        .groupBy(AREA_COLUMN)
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            row_count.alias("history_rows"),
            (days_between(first_date, last_date) + 1 - row_count).alias("missing_days"),
            F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
            days_between(last_date, F.max("_latest")).alias("days_behind"),
            F.greatest(row_count - WARM_UP_ROWS, F.lit(0)).alias("feature_rows"),
            (row_count < WARM_UP_ROWS).alias("uses_fallback"),
            F.avg(F.when(F.col("_recency") <= SERVING_ROWS, F.col(COUNT_COLUMN))).alias(
                "history_mean"
            ),
            F.max_by(COUNT_COLUMN, "date").alias("last_count"),
        )
    )
