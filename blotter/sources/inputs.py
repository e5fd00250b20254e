"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

A lake root can also be used as the data directory for tables that the load jobs maintain.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.sources.table import VersionedTable


@dataclass(frozen=True)
class InputTable:
    """An input table. If no schema is given, it is inferred from the files."""

    name: str
    schema: StructType | None = None

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, preferring a versioned table over plain Parquet."""
        if (table := VersionedTable(spark, f"{data_dir}/{self.name}")).exists:
            return table.read()
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(self.path(data_dir))


INCIDENTS = InputTable("raw_crimes", schemas.INCIDENTS)
DAILY_COUNTS = InputTable("daily_crimes_by_area", schemas.DAILY_COUNTS)
FEED_PAGES = InputTable("feed_pages", schemas.FEED_PAGES)
STAGE_ATTEMPTS = InputTable("etl_logs", schemas.STAGE_ATTEMPTS)
FORECAST_REQUESTS = InputTable("forecast_requests", schemas.FORECAST_REQUESTS)
BRONZE = InputTable("bronze_incidents", schemas.BRONZE_BATCHES)


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily counts and incidents tables, which most model jobs need together."""
    return DAILY_COUNTS.read(spark, data_dir), INCIDENTS.read(spark, data_dir)
