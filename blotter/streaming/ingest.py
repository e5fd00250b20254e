"""Streaming ingestion in arrival order, so late incidents are never dropped."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from blotter.errors import MissingColumnsError
from blotter.etl.loader import Loader
from blotter.operators import feed
from blotter.operators.validation import (
    ABSENT_COLUMNS_FIELD,
    find_missing_columns_by_batch,
)
from blotter.retries import Retries
from blotter.schemas import BATCH_COLUMN, BRONZE_BATCHES, FEED_PAGES
from blotter.sources.lake import Lake
from blotter.streaming.arrivals import Arrivals, MicroBatch, for_each_batch

logger = logging.getLogger(__name__)

LANDED_RECORDS_TABLE = "bronze_by_arrival"
QUARANTINED_PAGES_TABLE = "quarantined_pages_by_arrival"

# Batch files order their rows by seq; landed records have these three extra columns instead.
_BRONZE_STREAM_SCHEMA = (
    StructType([*BRONZE_BATCHES])
    .add("page_id", LongType())
    .add("record_index", IntegerType())
    .add(ABSENT_COLUMNS_FIELD, ArrayType(StringType()))
)


def land_pages(lake: Lake, arrivals: Arrivals) -> DataFrame:
    """Append records from incoming pages to bronze and quarantine the failed pages.

    Both outputs are Spark file sinks, which commit each micro-batch exactly once. Returns the
    landed records.
    """
    pages = arrivals.read(lake.spark, FEED_PAGES)
    records = feed.records(pages)
    failed_pages = feed.filter_failed_pages(feed.classify_pages(pages))

    def build_parquet_writer(df: DataFrame, table_name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", lake.path(table_name))

    arrivals.run(
        lake,
        landed_records=build_parquet_writer(records, LANDED_RECORDS_TABLE).partitionBy(
            BATCH_COLUMN
        ),
        quarantined_pages=build_parquet_writer(failed_pages, QUARANTINED_PAGES_TABLE),
    )
    return lake.spark.read.schema(records.schema).parquet(
        lake.path(LANDED_RECORDS_TABLE)
    )


def _with_absent_columns(df: DataFrame) -> DataFrame:
    """Tag rows with the columns missing from their source files, which the stream schema hides."""
    missing_column_exprs = [
        F.when(F.col(BATCH_COLUMN) == batch_date, F.lit(missing_columns))
        for batch_date, missing_columns in find_missing_columns_by_batch(
            df, F.col("_file")
        ).items()
        if missing_columns
    ]
    return df.withColumn(
        ABSENT_COLUMNS_FIELD, F.coalesce(ABSENT_COLUMNS_FIELD, *missing_column_exprs)
    ).drop("_file")


def load_batches(lake: Lake, arrivals: Arrivals, retries: Retries = Retries()) -> None:
    """Validate, clean and load bronze batches as they arrive, keeping the counts up to date.

    Incoming rows are appended to their day's bronze batch, which is then cleaned as a whole, so a
    day may arrive incrementally, as it does from ``land_pages``. A batch with missing required
    columns is logged as failed and stays in bronze without stopping the stream. Ids never expire.
    """
    loader = Loader(lake, recount=True, retries=retries)

    def process_batch(batch: MicroBatch) -> None:
        bronze = lake.bronze()
        if not batch.is_in(bronze):
            bronze.append(_with_absent_columns(batch.rows), batch.mark)
        batch_dates = [
            date.fromisoformat(partition)
            for partition in bronze.partitions_of(batch.rows)
        ]
        try:
            loader.catch_up(batch_dates)
        except MissingColumnsError as error:
            logger.error("Set aside: %s", error)

    file_path = F.col("_metadata.file_path")
    stream = arrivals.read(lake.spark, _BRONZE_STREAM_SCHEMA).withColumn(
        "_file", file_path
    )
    arrivals.run(lake, load_batches=for_each_batch(stream, process_batch))
