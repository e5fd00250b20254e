"""Feature engineering for the model's 15 inputs, for training and serving.

Lags and moving averages are row-based, not day-based: a day without incidents has no row. The
count table has one row per day and area, so every window partition is bounded by the number of
days, regardless of an area's incident volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from blotter.functions.dates import calendar_features
from blotter.functions.series import mean_of_newest, nth_newest
from blotter.operators.panel import RATE_COLUMNS, with_rates
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN

LAGS = {"lag_1": 1, "lag_7": 7, "lag_30": 30}
ROLLING_WINDOWS = {"rolling_avg_7": 7, "rolling_avg_30": 30}
HISTORY_FEATURES = [*LAGS, *ROLLING_WINDOWS]
CALENDAR_FEATURES = [
    "day_of_week",
    "month",
    "day",
    "quarter",
    "week_of_year",
    "is_weekend",
    "season",
]
# Column order of the model's feature vector.
FEATURES = [AREA_COLUMN, *CALENDAR_FEATURES, *HISTORY_FEATURES, *RATE_COLUMNS]

WARM_UP_ROWS = max(*LAGS.values(), *ROLLING_WINDOWS.values())
SERVING_ROWS = 60
DEFAULT_HORIZON = 7


def area_window() -> WindowSpec:
    """Return a window partitioned by area and ordered by ascending date."""
    return Window.partitionBy(AREA_COLUMN).orderBy("date")


def recency() -> Column:
    """Return the row number within each area by descending date, where 1 is the latest."""
    return F.row_number().over(Window.partitionBy(AREA_COLUMN).orderBy(F.desc("date")))


def drop_warm_up_rows(counts_df: DataFrame) -> DataFrame:
    """Drop each area's initial rows, which lack the history to compute every lag and average."""
    numbered_df = counts_df.withColumn("_row", F.row_number().over(area_window()))
    return numbered_df.filter(F.col("_row") > WARM_UP_ROWS).drop("_row")


def with_history_features(counts_df: DataFrame) -> DataFrame:
    """Add lags and rolling averages over preceding rows; each is null until enough rows exist."""
    window = area_window()
    lags = {
        name: F.lag(COUNT_COLUMN, offset).over(window).cast("double")
        for name, offset in LAGS.items()
    }

    def running_total(offset: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(COUNT_COLUMN).over(frame), F.lit(0))

    # Subtracting running totals costs the same for any window size, unlike a sliding frame.
    averages = {
        name: F.when(
            F.row_number().over(window) > size,
            (running_total(-1) - running_total(-size - 1)) / size,
        )
        for name, size in ROLLING_WINDOWS.items()
    }
    return counts_df.withColumns(lags | averages)


def add_features_and_label(counts_df: DataFrame) -> DataFrame:
    """Add calendar and history features and drop warm-up rows. Other columns are preserved."""
    features_df = drop_warm_up_rows(with_history_features(counts_df))
    return features_df.withColumns(calendar_features(F.col("date")))


def build_training_rows(panel_df: DataFrame) -> DataFrame:
    """Return the date, the 15 features and the label for each panel row after the warm-up."""
    return add_features_and_label(panel_df).select("date", *FEATURES, COUNT_COLUMN)


def get_latest_rows_per_area(
    counts_df: DataFrame, limit: int = SERVING_ROWS
) -> DataFrame:
    """Return the latest ``limit`` rows per area. Spark applies the limit before the shuffle."""
    return (
        counts_df.withColumn("_row", recency())
        .filter(F.col("_row") <= limit)
        .drop("_row")
    )


def collect_area_histories(counts_df: DataFrame) -> DataFrame:
    """Collect each area's latest 60 dates and counts into a ``history`` array, newest first."""
    entries = F.collect_list(F.struct("date", COUNT_COLUMN))
    return (
        get_latest_rows_per_area(counts_df)
        .groupBy(AREA_COLUMN)
        .agg(F.sort_array(entries, False).alias("history"))
    )


def area_series(histories: DataFrame) -> DataFrame:
    """Add each history's ``last_date``, ``last_count`` and ``series`` of counts, newest first."""
    history = F.col("history")
    return histories.withColumns(
        {
            "last_date": history[0]["date"],
            "last_count": history[0][COUNT_COLUMN],
            "series": history[COUNT_COLUMN].cast("array<double>"),
        }
    )


def build_series_features(series: Column) -> dict[str, Column]:
    """Build history features for the next row of a series. Short series fall back to their mean."""
    lags = {name: nth_newest(series, offset) for name, offset in LAGS.items()}
    return lags | {
        name: mean_of_newest(series, size) for name, size in ROLLING_WINDOWS.items()
    }


def build_area_states(histories: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Build each area's forecast inputs: its series, history features and latest daily rates."""
    latest_df = area_series(histories).withColumn("date", F.col("last_date"))
    return (
        with_rates(latest_df, rates_df)
        .drop("date")
        .withColumns(build_series_features(F.col("series")))
    )


def explode_forecast_steps(horizon: Column | int) -> Column:
    """Generate one row per ``step`` from 1 to ``horizon``, or none if the horizon is below 1."""
    horizon = F.lit(horizon)
    return F.explode(F.when(horizon >= 1, F.sequence(F.lit(1), horizon))).alias("step")


def with_target_day(states: DataFrame) -> DataFrame:
    """Set ``date`` to ``step`` days after the area's last date and add its calendar features."""
    dated_df = states.withColumn("date", F.date_add("last_date", F.col("step")))
    return dated_df.withColumns(calendar_features(F.col("date")))


def serving_rows(
    states: DataFrame, horizon: Column | int = DEFAULT_HORIZON
) -> DataFrame:
    """Build one row per area and forecast date. Only calendar features vary within an area."""
    return with_target_day(states.select("*", explode_forecast_steps(horizon)))
