"""Helpers for reading incoming Parquet files as a stream and running streaming queries."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from blotter.session import settings
from blotter.sources.files import HadoopPath
from blotter.sources.lake import Lake
from blotter.sources.table import Progress, VersionedTable


@dataclass(frozen=True)
class Arrivals:
    """A streaming Parquet file source and its trigger settings.

    Attributes:
        path: A directory, a glob pattern or a single file.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all available.
        interval: The processing-time trigger interval, such as ``"5 minutes"``. By default a job
            processes the available files and stops, and its next run resumes from the checkpoint.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the source files, regardless of their age."""
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not HadoopPath(spark, self.path).is_file():
            return reader.parquet(self.path)
        # Spark cannot stream from a single file path, so use a glob that matches only that file.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{re.escape(file_name)}}}")

    def run(self, lake: Lake, **writers: DataStreamWriter) -> None:
        """Run queries concurrently until they terminate, checkpointing each in the lake by name."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            for name, writer in writers.items():
                checkpoint_path = lake.path(f"_streams/{name}")
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


class MicroBatch(NamedTuple):
    """A stream's new or updated ``rows``, with a unique ``mark`` made of the query and batch ids.

    Spark may replay the last micro-batch after a restart. A write that must happen exactly once
    commits ``mark`` as its progress so that the replay can be detected.
    """

    rows: DataFrame
    mark: Progress

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this micro-batch has already been committed to ``table``."""
        return self.mark.items() <= table.progress.items()


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``process_batch``, which must be idempotent."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Stateful streams disable adaptive query execution, but the downstream batch work needs it.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(MicroBatch(batch_df, {f"stream/{query_id}": batch_id}))

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
