"""Spark session setup, shared scratch storage, and caching and checkpointing helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.errors import ConfigurationError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_CACHED_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Materializes a DataFrame and returns the result read back from storage.
PersistFn = Callable[[DataFrame], DataFrame]


def build_session(app_name: str = "blotter") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming state is never evicted, so it must be able to grow beyond the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, and use it for checkpoints if unset.

    The directory must be configured except in local mode, which falls back to a temporary
    directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="blotter-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{ensure_checkpoint_dir(spark)}/blotter-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reread(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    with settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def through_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and clean up the upstream shuffle files.

    Parquet supports column pruning and has accurate size statistics. A checkpoint keeps Spark's
    estimate, which each self-join in a loop squares until big-integer arithmetic dominates planning.
    """
    return _write_and_reread(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def scratch_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[PersistFn]:
    """Yield a function like ``through_table`` that writes to a directory deleted on exit."""
    folder = new_scratch_path(spark)
    try:
        yield lambda rows: _write_and_reread(
            rows, f"{folder}/{uuid.uuid4().hex}", compression
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    # Otherwise the cache would keep every shuffle partition, however few rows there are.
    with settings(rows.sparkSession, {_CACHED_PARTITIONING_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid running Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
