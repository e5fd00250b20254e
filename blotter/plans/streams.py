"""Streaming jobs that process all available files of an input table and then stop.

Rerunning a job with the same ``output_dir`` resumes with the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.ml.training import model_location
from blotter.operators.panel import count_incidents
from blotter.schemas import AREA_COLUMN, BATCH_COLUMN, COUNT_COLUMN, DAY_AREA_KEY
from blotter.sources import inputs
from blotter.sources.lake import Lake
from blotter.streaming import alerts, area_totals, ingest, serving
from blotter.streaming.arrivals import Arrivals


def stream_incremental_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load bronze batches incrementally and return the daily counts, flagging recomputed rows."""
    lake = Lake.at(spark, output_dir).with_stored_tables(data_dir)
    ingest.load_batches(lake, Arrivals(inputs.BRONZE.path(data_dir)))
    appended_counts = count_incidents(lake.incidents().appended_since(0), "gained")
    counts = lake.daily_counts().read().join(appended_counts, DAY_AREA_KEY, "left")
    return counts.select(
        *DAY_AREA_KEY, COUNT_COLUMN, F.col("gained").isNotNull().alias("recounted")
    )


def stream_feed_to_bronze(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest all records from incoming pages, regardless of date, and quarantine invalid pages."""
    source = Arrivals(inputs.FEED_PAGES.path(data_dir))
    return ingest.land_pages(Lake.at(spark, output_dir), source).select(
        "page_id",
        "record_index",
        BATCH_COLUMN,
        "id",
        "date",
        "primary_type",
        AREA_COLUMN,
        "arrest",
        "domestic",
    )


def stream_corrected_area_rates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts and rates per day and area, reassigning incidents when they are revised."""
    source = Arrivals(inputs.BRONZE.path(data_dir))
    return area_totals.track_corrected_rates(Lake.at(spark, output_dir), source)


def stream_trailing_week_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain incident and arrest counts per area over a seven-day window that slides daily."""
    source = Arrivals(inputs.INCIDENTS.path(data_dir))
    return area_totals.track_trailing_weeks(Lake.at(spark, output_dir), source)


def stream_serving_state(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain lags and rolling averages per area so that forecasts avoid scanning the history."""
    source = Arrivals(inputs.DAILY_COUNTS.path(data_dir))
    return serving.track_serving_state(Lake.at(spark, output_dir), source).drop(
        "history"
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor the run log for four or more failures of a stage at most ten minutes apart."""
    source = Arrivals(inputs.STAGE_ATTEMPTS.path(data_dir))
    return alerts.track_failure_bursts(Lake.at(spark, output_dir), source)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh an area's seven-day forecast with the saved model whenever it gets new counts."""
    lake = Lake.at(spark, output_dir)
    incidents = inputs.INCIDENTS.read(spark, data_dir)
    model_path = model_path or model_location(spark, data_dir, output_dir)
    source = Arrivals(inputs.DAILY_COUNTS.path(data_dir))
    return serving.stream_forecasts(lake, source, model_path, incidents)
