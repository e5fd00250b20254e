"""Data lake layout for everything that the jobs store under one root directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.schedule import Mode
from blotter.session import new_scratch_path
from blotter.sources import inputs
from blotter.sources.log_table import LogTable
from blotter.sources.table import (
    SnapshotTable,
    VersionedTable,
    partition_by_day,
    partition_by_month,
)


@dataclass(frozen=True)
class Lake:
    """Access to the tables under ``root``. Each call opens the latest committed version."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the lake at ``root``, or a new one in the shared scratch directory if omitted."""
        return cls(spark, str(root).rstrip("/") if root else new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a table, model or streaming checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        *,
        schema: StructType | None = None,
        partition: str | None = None,
    ) -> VersionedTable:
        """Open a table by name."""
        return VersionedTable(
            self.spark, self.path(name), schema=schema, partition=partition
        )

    def publish(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back."""
        table = self.table(name, partition=partition)
        table.replace(df)
        return table.read()

    def bronze(self, mode: Mode = Mode.INCREMENTAL) -> VersionedTable:
        """Open the bronze table of raw records: one batch per run date, or the latest backfill."""
        return self._batches("bronze", mode)

    def silver(self, mode: Mode = Mode.INCREMENTAL) -> VersionedTable:
        """Open the silver table, which holds the cleaned version of each bronze batch."""
        return self._batches("silver", mode, schemas.SILVER_BATCHES)

    def incidents(self) -> VersionedTable:
        """Open the incidents table, with one row per id."""
        return self._stored(inputs.INCIDENTS, partition_by_month("date"))

    def daily_counts(self) -> VersionedTable:
        """Open the daily counts table, with one row per day and area that had an incident."""
        return self._stored(inputs.DAILY_COUNTS, partition_by_day("date"))

    def run_log(self) -> LogTable:
        """Open the run log, with one row per stage attempt and batch."""
        return LogTable(
            self.spark, inputs.STAGE_ATTEMPTS.path(self.root), schemas.RUN_LOG
        )

    def with_stored_tables(self, data_dir: str) -> Self:
        """Shallow-clone the incidents and counts tables from ``data_dir``, unless they exist."""
        self.incidents().adopt(inputs.INCIDENTS.path(data_dir))
        self.daily_counts().adopt(inputs.DAILY_COUNTS.path(data_dir))
        return self

    def with_bronze(self, data_dir: str) -> Self:
        """Shallow-clone the incremental bronze table from ``data_dir``, unless it exists."""
        self.bronze().adopt(inputs.BRONZE.path(data_dir), inputs.BRONZE.schema)
        return self

    def _batches(
        self, layer: str, mode: Mode, schema: StructType | None = None
    ) -> VersionedTable:
        table_cls = SnapshotTable if mode == Mode.INITIAL else VersionedTable
        path = self.path(f"{layer}_{mode}")
        return table_cls(
            self.spark, path, schema=schema, partition=schemas.BATCH_COLUMN
        )

    def _stored(self, source: inputs.InputTable, partition: str) -> VersionedTable:
        return self.table(source.name, schema=source.schema, partition=partition)
