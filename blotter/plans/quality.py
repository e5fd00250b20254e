"""Data quality checks for the feed, the cleaning stage and the stored counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, feed
from blotter.reports import quality
from blotter.schemas import BATCH_COLUMN
from blotter.session import materialize
from blotter.sources import inputs
from blotter.sources.lake import Lake


def validate_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for required fields and classify it as passed, failed or empty."""
    return quality.compute_batch_verdicts(inputs.FEED_PAGES.read(spark, data_dir))


def triage_feed_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify each feed page and quarantine failed or malformed pages for refetching."""
    failed_body = F.when(F.col("verdict").isin(*feed.FAILED_VERDICTS), F.col("body"))
    classified_df = feed.classify_pages(inputs.FEED_PAGES.read(spark, data_dir))
    classified_df = materialize(classified_df.withColumn("body", failed_body))
    Lake.at(spark, output_dir).publish(
        "quarantined_pages", feed.filter_failed_pages(classified_df)
    )
    return classified_df.select("page_id", "verdict", "records", "other_elements")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and types per run to detect renamed fields, new fields and type changes."""
    return quality.profile_schema_drift(inputs.FEED_PAGES.read(spark, data_dir))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by outcome: dropped as duplicate, dropped as incomplete, or retained."""
    return quality.count_cleaning_drops(inputs.BRONZE.read(spark, data_dir))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected bronze rows, partitioned by batch, and return the rejection reasons."""
    bronze_df = inputs.BRONZE.read(spark, data_dir)
    quarantine_table = Lake.at(spark, output_dir).table(
        "quarantined_rows", partition=BATCH_COLUMN
    )
    quarantine_table.replace_partitions(
        cleaning.get_rejected_rows(bronze_df), quarantine_table.partitions_of(bronze_df)
    )
    return quarantine_table.read().select(
        "seq", BATCH_COLUMN, "id", "reason", "recoverable"
    )


def type_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are silently cast to null, per batch and typed column."""
    return quality.count_cast_failures(inputs.BRONZE.read(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of new incidents to show what a 24-hour window would miss."""
    return quality.profile_lateness(
        inputs.BRONZE.read(spark, data_dir), inputs.INCIDENTS.read(spark, data_dir)
    )


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (day, area) keys whose stored count does not match the incident table."""
    return quality.find_count_mismatches(*inputs.read_stored_tables(spark, data_dir))
