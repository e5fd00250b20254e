"""An append-only log stored as a plain Parquet table."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.session import create_small_dataframe
from blotter.sources.files import HadoopPath


@dataclass(frozen=True)
class LogTable:
    """A log table partitioned by write date. The cost of an append is independent of table size."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, rows: Sequence[tuple]) -> None:
        """Append a few rows in a new directory, as concurrent Spark writers cannot share one."""
        output_dir = f"{self.path}/logged_on={date.today()}/entry={uuid.uuid4()}"
        create_small_dataframe(self.spark, rows, self.schema).coalesce(1).write.parquet(
            output_dir
        )

    def read(self) -> DataFrame:
        """Read all log rows, or return an empty DataFrame if the log does not exist yet."""
        if not HadoopPath(self.spark, self.path).exists():
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
