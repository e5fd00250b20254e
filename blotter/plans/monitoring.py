"""Pipeline monitoring reports built from the ETL run log."""

from pyspark.sql import DataFrame, SparkSession

from blotter.reports import run_health
from blotter.sources import inputs


def run_log_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, failures, skips, row counts and durations per day and stage."""
    return run_health.compute_daily_health(inputs.STAGE_ATTEMPTS.read(spark, data_dir))


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a daily stage has no successful run and needs a rerun."""
    return run_health.find_missed_run_ranges(
        inputs.STAGE_ATTEMPTS.read(spark, data_dir)
    )


def run_log_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed attempt count and time to recovery for each stage outage."""
    return run_health.find_outages(inputs.STAGE_ATTEMPTS.read(spark, data_dir))
