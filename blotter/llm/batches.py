"""Vectorised processing of size-bounded Arrow batches, and shared array helpers."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import new_scratch_path
from blotter.sources.files import HadoopPath

# Vectorised code needs tens of bytes per byte of text, so this limit bounds worker memory.
BATCH_BYTES = 3 << 20

_ARCHIVE = "blotter-library.zip"


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    package = Path(__file__).resolve().parents[1]
    is_distributed = any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    )
    if is_distributed or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    scratch_dir = HadoopPath(spark, new_scratch_path(spark))
    scratch_dir.publish(_ARCHIVE, content.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.uri}/{_ARCHIVE}")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches_by_size(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield batches with at most ``BATCH_BYTES`` of ``text``, not counting each one's last row."""
    for batch in (
        rows.combine_chunks().to_batches() if isinstance(rows, pa.Table) else [rows]
    ):
        starts = find_run_starts(unpack(batch["text"])[1][:-1] // BATCH_BYTES)
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch[start:end]


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``work`` to size-bounded batches. It must return the columns of ``schema`` by name."""
    distribute_library(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batches_by_size(batch):
                yield pa.RecordBatch.from_pydict(work(chunk), output_schema)
        # Workers are reused, and Arrow would otherwise hold its peak memory until they exit.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def unpack(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and element offsets of a string or binary Arrow array."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary Arrow array from the slices of ``values`` between consecutive ``offsets``."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def bounds_of(sizes) -> np.ndarray:
    """Return the offsets of contiguous segments with the given sizes, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return utf8 & 0xC0 != 0x80


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
