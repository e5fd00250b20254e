"""Trend reports and baseline forecasts from the stored daily counts."""

from pyspark.sql import DataFrame, SparkSession

from blotter.ml import baselines
from blotter.operators import features
from blotter.operators.splits import split_by_position
from blotter.reports import trends
from blotter.sources import inputs


def weekly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's weekly total, week-over-week change and rank among all areas."""
    return trends.compute_weekly_trend(inputs.DAILY_COUNTS.read(spark, data_dir))


def daily_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an area's count is over three standard deviations above its rolling mean."""
    return trends.detect_spikes(inputs.DAILY_COUNTS.read(spark, data_dir))


def area_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's data completeness, freshness and need for forecast fallbacks."""
    return trends.compute_history_coverage(inputs.DAILY_COUNTS.read(spark, data_dir))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six baseline predictors using the same holdout set and metrics as the model."""
    history = features.with_history_features(inputs.DAILY_COUNTS.read(spark, data_dir))
    return baselines.evaluate_baselines(
        split_by_position(features.drop_warm_up_rows(history))
    )


def recursive_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per area with a recursive moving average."""
    return baselines.moving_average_forecast(inputs.DAILY_COUNTS.read(spark, data_dir))


def smoothed_area_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple exponential smoothing per area and use the final level as the forecast."""
    return baselines.fit_exponential_smoothing(
        inputs.DAILY_COUNTS.read(spark, data_dir)
    )
