"""Versioned Parquet tables with atomic commits.

Spark's append and overwrite modes can leave partial output, and cannot overwrite a directory that
the job also reads. Here each write goes to a new directory and then commits a manifest listing the
active directories. Superseded directories stay in place, so running readers are unaffected.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.errors import MissingTableError
from blotter.operators.keys import anti_join_on_key
from blotter.session import cached, is_local_mode, settings, create_small_dataframe
from blotter.sources.files import HadoopPath
from blotter.sources.versions import VersionLog

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"
# Beyond this many date ranges, the filter costs more than data skipping saves.
_MAX_DATE_RANGES = 32
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"

Progress = Mapping[str, str | int]


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    Attributes:
        partition: The SQL expression that the table is partitioned by, if any.
        schema: The merged schema of all writes so far, in Spark's JSON format.
        base: The path of external, read-only Parquet data that the table was cloned from.
        superseded: The overwritten partitions, whose rows in ``base`` are ignored.
        folders: The data directories of each partition, relative to the table path.
        appended: The directories that this version appended.
        sizes: Row counts of the partitions that were last written by ``replace_partitions``.
        progress: The source offsets committed by writers.
    """

    partition: str | None
    schema: dict | None = None
    base: str | None = None
    superseded: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    progress: dict[str, str | int] = field(default_factory=dict)


def partition_by_month(column: str) -> str:
    """Return the SQL expression that partitions a date or timestamp column by month."""
    return f"trunc(CAST(`{column}` AS DATE), 'month')"


def partition_by_day(column: str) -> str:
    """Return the SQL expression that partitions a date or timestamp column by day."""
    return f"CAST(`{column}` AS DATE)"


def _merge_date_ranges(start_dates: list[str], is_monthly: bool) -> list[list[date]]:
    """Return half-open ranges covering the given days or months, merging adjacent ranges."""
    ranges = []
    for start in map(date.fromisoformat, start_dates):
        end = (
            (start + timedelta(days=31)).replace(day=1)
            if is_monthly
            else start + timedelta(1)
        )
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return (
        ranges if len(ranges) <= _MAX_DATE_RANGES else [[ranges[0][0], ranges[-1][1]]]
    )


def _get_partition_names(partitions: Iterable) -> list[str]:
    return sorted({str(partition) for partition in partitions})


class VersionedTable:
    """A snapshot of a table at the time it was opened, plus this instance's own writes.

    Concurrency is optimistic: a write fails if another writer has committed since, so a lookup
    followed by an insert cannot create duplicate keys. ``progress`` passed to a write is committed
    atomically with its rows.

    Args:
        schema: Allows the table to be read as empty before its first write.
        partition: A non-null, low-cardinality SQL expression, such as a day or a month.
            An existing table keeps the partitioning that it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: StructType | None = None,
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._versions = VersionLog(spark, path)
        self.version = self._versions.latest()
        empty_manifest = _Manifest(partition, schema.jsonValue() if schema else None)
        self._contents = (
            self._contents_of(self.version) if self.exists else empty_manifest
        )
        self._blank = replace(empty_manifest, partition=self._contents.partition)
        self._partition = F.expr(self._contents.partition or f"'{DEFAULT_PARTITION}'")

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rpartition("/")[2]

    @property
    def exists(self) -> bool:
        """Whether any version, even an empty one, has been committed."""
        return self.version > 0

    @property
    def progress(self) -> Progress:
        """The source offsets committed by all writers."""
        return self._contents.progress

    @property
    def schema(self) -> StructType:
        """The table schema. Columns missing from a write are read as null."""
        if self._contents.schema is None:
            raise MissingTableError(f"Nothing has been written to {self.path}")
        return StructType.fromJson(self._contents.schema)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or prune the scan to the given partitions."""
        manifest = self._contents
        names = _get_partition_names(
            manifest.folders if partitions is None else partitions
        )
        df = self._scan(
            [folder for name in names for folder in manifest.folders.get(name, [])]
        )
        if manifest.base is None:
            return df
        base_df = self._read_base()
        if partitions is not None:
            base_df = base_df.filter(self._is_near(names) & self._is_in(names))
        return base_df.unionByName(df)

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows added by ``append`` after ``version``.

        Falls back to the whole table if any of their directories have been compacted and expired.
        """
        manifests = map(self._contents_of, range(version + 1, self.version + 1))
        folders = [folder for manifest in manifests for folder in manifest.appended]
        all_exist = all(map(HadoopPath(self.spark, self.path).has, folders))
        return self._scan(folders) if all_exist else self.read()

    def partitions(self) -> list[str]:
        """List the partitions that have rows or were explicitly written empty."""
        base_partitions = (
            self.partitions_of(self._read_base()) if self._contents.base else []
        )
        return _get_partition_names([*base_partitions, *self._contents.folders])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the table partitions that the rows of ``df`` belong to."""
        rows = df.select(self._partition).distinct().collect()
        return _get_partition_names(value for (value,) in rows)

    def size(self, partition: object) -> int:
        """Return a partition's row count, scanning it only if the manifest has no count."""
        row_count = self._contents.sizes.get(str(partition))
        return self.read([partition]).count() if row_count is None else row_count

    def pieces(self) -> int:
        """Return the maximum number of data directories in any partition."""
        return max(map(len, self._contents.folders.values()), default=0)

    def fingerprint(self, partition: object) -> str:
        """Return a string that changes whenever the partition's data changes."""
        return ",".join(
            self._contents.folders.get(str(partition), [self._contents.base or ""])
        )

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List directories unused by the latest ``keep_versions`` versions, for a retention job."""

        def get_referenced_folders(versions: range) -> set[str]:
            listings = (
                self._contents_of(version).folders.values() for version in versions
            )
            return {
                folder
                for partitions in listings
                for folders in partitions
                for folder in folders
            }

        versions = range(self.version, 0, -1)
        cutoff = max(keep_versions, 1)
        unused = get_referenced_folders(versions[cutoff:]) - get_referenced_folders(
            versions[:cutoff]
        )
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> None:
        """Create the table as a shallow clone of Parquet data, which is never moved or modified.

        If no schema is declared, the schemas of all files are merged. Does nothing if the table
        already exists.
        """
        if self.exists:
            return
        base_path = HadoopPath(self.spark, parquet_path)
        if not base_path.exists():
            raise MissingTableError(f"There is no table at {parquet_path}")
        schema_json = schema.jsonValue() if schema else self._contents.schema
        schema_json = (
            schema_json
            or self.spark.read.parquet(
                base_path.uri, mergeSchema=True
            ).schema.jsonValue()
        )
        self._publish(replace(self._contents, schema=schema_json, base=base_path.uri))

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(self._contents, self._gathered(df), progress, is_append=True)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with ``df``. ``table.replace(table.read())`` compacts small files."""
        self._commit(
            replace(self._blank, progress=self.progress), self._gathered(df), progress
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, progress: Progress | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``. Those with no rows in ``df`` become empty."""
        names = _get_partition_names(partitions)
        output_df = self._gathered(df) if len(names) > 1 else df
        self._commit(self._emptied(names), output_df, progress, counted=names)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        *,
        replacing: DataFrame | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_columns``, rewriting only the affected partitions.

        Args:
            replacing: The keys to delete, with the columns that determine their partition.
                Defaults to the keys of ``df``, which is correct if the key determines the partition.
        """
        with cached(df if replacing is None else replacing) as delete_keys_df:
            affected_partitions = self.partitions_of(delete_keys_df)
            if self.exists and affected_partitions:
                unmatched_df = anti_join_on_key(
                    self.read(affected_partitions), delete_keys_df, key_columns
                )
                df = unmatched_df.unionByName(df, allowMissingColumns=True)
            self._commit(
                self._emptied(affected_partitions), self._gathered(df), progress
            )

    def _is_in(self, names: list[str]) -> Column:
        in_list = ", ".join(map(repr, names)) or "NULL"
        return F.expr(
            f"({self._contents.partition or repr(DEFAULT_PARTITION)}) IN ({in_list})"
        )

    def _is_near(self, names: list[str]) -> Column:
        """Build a looser form of ``_is_in`` on the raw date column for Parquet predicate pushdown."""
        for column in self.schema:
            is_monthly = self._contents.partition == partition_by_month(column.name)
            if names and (
                is_monthly or self._contents.partition == partition_by_day(column.name)
            ):
                # Python cannot represent dates beyond the year 9999.
                with suppress(ValueError, OverflowError):
                    sql_type, name = column.dataType.simpleString(), f"`{column.name}`"
                    predicates = [
                        f"{name} >= CAST('{start}' AS {sql_type}) AND {name} < CAST('{end}' AS {sql_type})"
                        for start, end in _merge_date_ranges(names, is_monthly)
                    ]
                    return F.expr(" OR ".join(predicates))
        return F.lit(True)

    def _emptied(self, names: list[str]) -> _Manifest:
        manifest = self._contents
        return replace(
            manifest,
            folders=manifest.folders | {name: [] for name in names},
            superseded=(
                _get_partition_names([*manifest.superseded, *names])
                if manifest.base
                else []
            ),
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows across tasks, splitting large partitions and coalescing small ones."""
        if self._contents.partition is None:
            return df
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._partition)
        return partitioned_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)

    def _contents_of(self, version: int) -> _Manifest:
        return _Manifest(**self._versions.read(version))

    def _scan(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        # Spark launches a job to list many directories in parallel, which only helps on a cluster.
        listing_conf = (
            {_LISTING_SETTING: str(len(paths))} if is_local_mode(self.spark) else {}
        )
        with settings(self.spark, listing_conf):
            return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _read_base(self) -> DataFrame:
        base_df = self.spark.read.schema(self.schema).parquet(self._contents.base)
        superseded = self._contents.superseded
        return base_df.filter(~self._is_in(superseded)) if superseded else base_df

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return the relative path of each partition."""
        folder = uuid.uuid4().hex
        output_path = f"{self.path}/{folder}"
        if self._contents.partition is None:
            df.write.parquet(output_path)
            return {DEFAULT_PARTITION: folder}
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._partition)
        partitioned_df.write.parquet(output_path, partitionBy=PARTITION_COLUMN)
        prefix = f"{PARTITION_COLUMN}="
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}"
            for name in HadoopPath(self.spark, output_path).names()
            if name.startswith(prefix)
        }

    def _commit(
        self,
        manifest: _Manifest,
        df: DataFrame,
        progress: Progress | None,
        *,
        is_append: bool = False,
        counted: Sequence[str] = (),
    ) -> None:
        observation = Observation()
        new_folders = self._write(
            df.observe(observation, F.count("*")) if len(counted) == 1 else df
        )
        sizes = {
            n: size
            for n, size in manifest.sizes.items()
            if manifest.folders[n] and n not in new_folders
        }
        sizes |= dict.fromkeys(counted, 0)
        if new_folders and len(counted) == 1:
            [sizes[counted[0]]] = observation.get.values()
        elif new_folders and counted:
            written_df = self._scan(list(new_folders.values()), df.schema)
            sizes |= dict(
                written_df.groupBy(self._partition.cast("string")).count().collect()
            )
        existing_schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else StructType()
        )
        new_columns = [
            column for column in df.schema if column.name not in existing_schema.names
        ]
        merged_folders = {
            name: [*manifest.folders.get(name, []), folder]
            for name, folder in new_folders.items()
        }
        self._publish(
            replace(
                manifest,
                schema=StructType([*existing_schema, *new_columns])
                .toNullable()
                .jsonValue(),
                folders=manifest.folders | merged_folders,
                appended=list(new_folders.values()) if is_append else [],
                sizes=sizes,
                progress={**manifest.progress, **(progress or {})},
            )
        )

    def _publish(self, manifest: _Manifest) -> None:
        self._versions.publish(self.version + 1, asdict(manifest))
        self.version += 1
        self._contents = manifest


class SnapshotTable(VersionedTable):
    """A table that retains only the most recently written partitions."""

    def _emptied(self, names: list[str]) -> _Manifest:
        return replace(self._blank, folders={name: [] for name in names})
