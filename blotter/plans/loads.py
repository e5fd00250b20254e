"""Jobs for the backfill, the daily incremental load and their individual stages."""

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import MissingColumnsError
from blotter.etl.drill import simulate_interrupted_load
from blotter.etl.loader import Loader
from blotter.etl.run_log import SKIPPED_MISSING
from blotter.operators import panel
from blotter.schedule import DAILY_LOOKBACK, Mode
from blotter.schemas import (
    AREA_COLUMN,
    BATCH_COLUMN,
    COUNT_COLUMN,
    DAY_AREA_KEY,
    INCIDENTS,
    STAGE_ATTEMPTS,
)
from blotter.session import create_small_dataframe
from blotter.sources import inputs
from blotter.sources.lake import Lake

# Default timestamp of the run that these jobs replay.
DEFAULT_AS_OF = datetime(2026, 3, 2, 6)


def _init_lake_with_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lake:
    return Lake.at(spark, output_dir).with_stored_tables(data_dir).with_bronze(data_dir)


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the feed's last 150 days into the incident and count tables.

    Returns every stored count with the number of incident rows for its day and area.
    """
    lake = Lake.at(spark, output_dir).with_stored_tables(data_dir)
    Loader(lake, Mode.INITIAL).run(inputs.FEED_PAGES.read(spark, data_dir), as_of)
    incident_counts_df = panel.count_incidents(lake.incidents().read(), "incident_rows")
    return (
        lake.daily_counts()
        .read()
        .join(incident_counts_df, DAY_AREA_KEY, "left")
        .fillna(0, "incident_rows")
    )


def daily_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the 24 hours before ``as_of`` into the incident and count tables.

    Returns, per day and area in the cleaned batch, the row count, how many of those rows any load
    has inserted into the incident table, and the stored count.
    """
    lake = Lake.at(spark, output_dir).with_stored_tables(data_dir)
    extracted = Loader(lake).run(inputs.FEED_PAGES.read(spark, data_dir), as_of)
    batch_df = lake.silver().read([as_of.date()] if extracted else [])
    inserted_df = (
        lake.incidents().appended_since(0).select("id", F.lit(True).alias("is_added"))
    )
    counts_df = lake.daily_counts().read()
    in_load_window = F.col("date").between(
        (as_of - DAILY_LOOKBACK).date(), as_of.date()
    )
    return (
        panel.group_by_day_and_area(batch_df.join(inserted_df, "id", "left"))
        .agg(
            F.count("*").alias("batch_rows"), F.count("is_added").alias("inserted_rows")
        )
        .join(counts_df.filter(in_load_window), DAY_AREA_KEY)
    )


def extract_backfill_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: Mode = Mode.INITIAL,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the raw records in one run's window into bronze and return the stored rows."""
    lake = Lake.at(spark, output_dir)
    mode = Mode(mode)
    Loader(lake, mode).extract(inputs.FEED_PAGES.read(spark, data_dir), as_of)
    bronze_df = lake.bronze(mode).read([as_of.date()])
    return bronze_df.select("page_id", "record_index", *INCIDENTS.names)


def extract_daily_batches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest one bronze batch per daily run and return the records from all batches."""
    lake = Lake.at(spark, output_dir)
    Loader(lake).extract_each_day(inputs.FEED_PAGES.read(spark, data_dir))
    batch_id = F.replace(F.col(BATCH_COLUMN).cast("string"), F.lit("-")).alias("batch")
    bronze_df = lake.bronze().read()
    return bronze_df.select(
        batch_id, "page_id", "record_index", "id", "date", "primary_type", AREA_COLUMN
    )


def transform_bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and clean one or all bronze batches and return the stored silver rows."""
    lake = Lake.at(spark, output_dir).with_bronze(data_dir)
    batch_dates = None if batch is None else [batch]
    Loader(lake).transform(batch_dates)
    return lake.silver().read(batch_dates)


def load_incidents_if_absent(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert cleaned rows with new ids into the incident table and return the table."""
    loader = Loader(_init_lake_with_batches(spark, data_dir, output_dir))
    loader.transform()
    loader.load_incidents()
    return loader.lake.incidents().read()


def load_daily_counts_if_absent(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert each new (day, area) key's count from its earliest batch and return the table."""
    loader = Loader(_init_lake_with_batches(spark, data_dir, output_dir))
    loader.transform()
    loader.load_counts()
    return loader.lake.daily_counts().read()


def log_stage_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Transform and load every day from the first batch to the last, and return the run log.

    Days without rows are written as empty batches so that the log has no gaps.
    """
    lake = _init_lake_with_batches(spark, data_dir, output_dir)
    bronze_table = lake.bronze()
    batch_dates = [
        date.fromisoformat(partition) for partition in bronze_table.partitions()
    ]
    num_days = (batch_dates[-1] - batch_dates[0]).days + 1 if batch_dates else 0
    scheduled_dates = [
        batch_dates[0] + timedelta(days=offset) for offset in range(num_days)
    ]
    if missing_dates := set(scheduled_dates) - set(batch_dates):
        bronze_table.replace_partitions(
            create_small_dataframe(spark, [], bronze_table.schema), missing_dates
        )
    loader = Loader(lake)
    loader.transform(scheduled_dates)
    loader.load_incidents(scheduled_dates)
    loader.load_counts(scheduled_dates)
    return (
        lake.run_log()
        .read()
        .select("batch_date", *STAGE_ATTEMPTS.names)
        .drop("run_date")
    )


def _with_insert_counts(lake: Lake, runs_df: DataFrame) -> DataFrame:
    """Join each run to its batch's insert totals for the incident and count tables."""
    silver_df = lake.silver().read()
    first_batch = F.min(BATCH_COLUMN).alias(BATCH_COLUMN)
    incident_inserts_df = (
        lake.incidents()
        .appended_since(0)
        .join(silver_df.groupBy("id").agg(first_batch), "id")
        .groupBy(BATCH_COLUMN)
        .agg(F.count("*").alias("incidents_inserted"))
    )
    count_inserts_df = (
        lake.daily_counts()
        .appended_since(0)
        .join(panel.group_by_day_and_area(silver_df).agg(first_batch), DAY_AREA_KEY)
        .groupBy(BATCH_COLUMN)
        .agg(
            F.count("*").alias("count_keys_inserted"),
            F.sum(COUNT_COLUMN).alias("crime_count_inserted"),
        )
    )
    return (
        runs_df.join(incident_inserts_df, BATCH_COLUMN, "left")
        .join(count_inserts_df, BATCH_COLUMN, "left")
        .fillna(0)
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a load between its two table writes, resume it and return inserts per batch.

    The resumed load receives only the lake path. Insert counts are computed from the final tables
    to expose any lost or duplicated rows.
    """
    interrupted_lake = _init_lake_with_batches(spark, data_dir, output_dir)
    batch_dates = simulate_interrupted_load(interrupted_lake)
    lake = Lake.at(spark, interrupted_lake.root)
    Loader(lake).catch_up()
    return _with_insert_counts(
        lake,
        create_small_dataframe(
            spark, [(day,) for day in batch_dates], f"{BATCH_COLUMN} date"
        ),
    )


def catch_up_daily_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract, clean and load every daily batch. Batches with missing columns do not block others.

    Returns each day's outcome, row counts before and after cleaning, and insert counts.
    """
    lake = Lake.at(spark, output_dir).with_stored_tables(data_dir)
    loader = Loader(lake)
    extract_runs = loader.extract_each_day(inputs.FEED_PAGES.read(spark, data_dir))
    with suppress(MissingColumnsError):
        loader.catch_up()
    silver_table = lake.silver()
    skipped_batches = loader.skipped(run.batch for run in extract_runs)

    def summarize_run(day: date, rows_fetched: int) -> tuple:
        if day in skipped_batches and skipped_batches[day].message == SKIPPED_MISSING:
            return day, "failed" if rows_fetched else "empty", rows_fetched, 0
        return day, "loaded", rows_fetched, silver_table.size(day)

    run_summaries = [summarize_run(run.batch, run.rows_fetched) for run in extract_runs]
    schema = (
        f"{BATCH_COLUMN} date, outcome string, rows_fetched long, rows_cleaned long"
    )
    return _with_insert_counts(
        lake, create_small_dataframe(spark, run_summaries, schema)
    )


def refresh_touched_daily_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the batches and recompute the count for each (day, area) key with new incidents.

    Returns those keys with their previous count, number of inserted incidents and updated count.
    """
    lake = _init_lake_with_batches(spark, data_dir, output_dir)
    Loader(lake, recount=True).catch_up()
    old_counts_df = inputs.DAILY_COUNTS.read(spark, data_dir).withColumnRenamed(
        COUNT_COLUMN, "old_count"
    )
    return (
        panel.count_incidents(lake.incidents().appended_since(0), "inserted_rows")
        .join(old_counts_df, DAY_AREA_KEY, "left")
        .join(lake.daily_counts().read(), DAY_AREA_KEY)
        .select(*DAY_AREA_KEY, "old_count", "inserted_rows", COUNT_COLUMN)
    )
