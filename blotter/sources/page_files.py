"""Reader for source API responses saved as one JSON file per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.feed import HTTP_OK
from blotter.operators.ordering import number_rows


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as feed pages, numbered in file path order.

    The file modification time is used as the fetch time. Each file is read by a single task, so
    prefer many moderately sized files to one very large file.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("body"),
    )
    return number_rows(files_df, ["file"]).rows.select(
        F.col("pos").alias("page_id"),
        "fetched_at",
        F.lit(HTTP_OK).alias("http_status"),
        "body",
    )
