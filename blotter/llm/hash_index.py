"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory entry, which points to a bucket (Fagin et al.,
"Extendible Hashing", 1979). Each bucket covers a key range, is stored as one Parquet file and is
processed by one task. Adding documents rewrites only the affected buckets.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import arrow_schema, bounds_of, map_texts
from blotter.llm.corpus import doc_id, long_array_literal, row_id
from blotter.operators.skew import join_lookup
from blotter.session import create_small_dataframe, through_table
from blotter.sources.versions import VersionLog

KEY_BITS = 63
BUCKET_BYTES = 32 << 20
# The directory has at most 2 ** 24 entries. Past that, buckets grow instead of splitting.
MAX_DEPTH = 24

_ENTRY_SCHEMA = "key long, text binary, keep_id long, group_size long, size long, text_sha256 string"
# Per-entry memory overhead in the task that merges a bucket, excluding the text.
_ENTRY_BYTES = 400


class BucketDirectory:
    """Maps the leading ``depth`` bits of a key to a bucket.

    A bucket id is a 1 bit followed by the common prefix of its keys, so bucket 1 holds all keys
    and bucket b splits into 2b and 2b + 1.
    """

    def __init__(self, entries: Iterable[int] = (1,)):
        self.entries = np.array(list(entries))

    @property
    def depth(self) -> int:
        """Global depth: the number of leading key bits used to index the directory."""
        return len(self.entries).bit_length() - 1

    @staticmethod
    def prefixes(bucket: int, depth: int) -> slice:
        """Return the range of ``depth``-bit key prefixes that belong to a bucket."""
        free_bits = depth - (bucket.bit_length() - 1)
        start = (bucket << free_bits) - (1 << depth)
        return slice(start, start + (1 << free_bits))

    def split(self, bucket: int) -> tuple[int, int]:
        """Split a bucket's key range in half, doubling the directory if it needs another bit."""
        if bucket.bit_length() > self.depth:
            self.entries = np.repeat(self.entries, 2)
        children = 2 * bucket, 2 * bucket + 1
        for child in children:
            self.entries[self.prefixes(child, self.depth)] = child
        return children


@dataclass(slots=True)
class _Entry:
    text: bytes
    keep_id: int | None
    group_size: int


def _merge_entries(
    rows: Iterable[tuple[int, bytes, int | None, int]],
) -> dict[str, list]:
    """Merge rows into one entry per text. Hash collisions are chained and compared bytewise."""
    chains: dict[int, list[_Entry]] = defaultdict(list)
    for key, text, keep_id, group_size in rows:
        entry = next((entry for entry in chains[key] if entry.text == text), None)
        if entry is None:
            chains[key].append(_Entry(text, keep_id, group_size))
            continue
        entry.group_size += group_size
        entry.keep_id = max({entry.keep_id, keep_id} - {None}, default=None)
    entries = [entry for chain in chains.values() for entry in chain]
    return {
        "key": [key for key, chain in chains.items() for _ in chain],
        "text": [entry.text for entry in entries],
        "keep_id": [entry.keep_id for entry in entries],
        "group_size": [entry.group_size for entry in entries],
    }


def _compute_text_metadata(texts: list[bytes]) -> dict[str, list]:
    return {
        "size": [len(text) + _ENTRY_BYTES for text in texts],
        "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
    }


def _hash_texts(batch: pa.RecordBatch, hash_bits: int) -> tuple[list[int], list[bytes]]:
    texts = [text.lower() for text in batch["text"].to_pylist()]
    hashes = (xxhash.xxh3_64_intdigest(text) >> (64 - hash_bits) for text in texts)
    return [value << (KEY_BITS - hash_bits) for value in hashes], texts


def _to_utf8_rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(doc_id(), text.cast("binary").alias("text"))


def _key_prefix(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth).cast("int")


class HashIndex:
    """Index of the distinct document texts added at ``path``, with their count and highest id.

    Texts are compared bytewise after ASCII lowercasing, and null is treated as empty.

    Args:
        bucket_bytes: Size above which a bucket splits. This bounds the memory used by its task.
        hash_bits: Number of hash bits for a new index. Fewer bits only lengthen collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = KEY_BITS,
    ):
        self._spark = spark
        self._path = path
        self._bucket_bytes = bucket_bytes
        self._versions = VersionLog(spark, path)
        self._version = self._versions.latest()
        self._state = {"hash_bits": hash_bits, "directory": [1], "folders": {}}
        if self._version:
            self._state = self._versions.read(self._version)

    @property
    def directory(self) -> BucketDirectory:
        """A copy of the current directory."""
        return BucketDirectory(self._state["directory"])

    def entries(self, buckets: set[int] | None = None) -> DataFrame:
        """Read the stored entries of the given buckets, or of all buckets by default."""
        schema = f"{_ENTRY_SCHEMA}, bucket long"
        dfs = [create_small_dataframe(self._spark, [], schema)]
        for folder, folder_buckets in self._state["folders"].items():
            if bucket_ids := [
                str(bucket)
                for bucket in folder_buckets
                if buckets is None or bucket in buckets
            ]:
                stored_entries = self._spark.read.schema(schema).parquet(
                    f"{self._path}/{folder}"
                )
                dfs.append(
                    stored_entries.filter(f"bucket IN ({', '.join(bucket_ids)})")
                )
        return reduce(DataFrame.unionByName, dfs)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents atomically and return their ``lookup`` results from the updated index.

        Duplicates are merged per batch before the shuffle, and a task holds each distinct text only
        once, so a text needs no extra memory even if it makes up a third of the corpus.
        """
        members = self._members(docs)
        directory = self.directory
        affected_buckets, output_buckets = self._make_room(members, directory)
        if output_buckets:
            folder = uuid.uuid4().hex
            merged = self._merged_buckets(
                docs, self.entries(affected_buckets), directory, output_buckets
            )
            merged.write.option("compression", "zstd").parquet(f"{self._path}/{folder}")
            folders = {
                name: unchanged_buckets
                for name, folder_buckets in self._state["folders"].items()
                if (unchanged_buckets := sorted(set(folder_buckets) - affected_buckets))
            }
            folders[folder] = output_buckets
            state = self._state | {
                "directory": directory.entries.tolist(),
                "folders": folders,
            }
            self._versions.publish(self._version + 1, state)
            self._version, self._state = self._version + 1, state
        return self._resolve(members)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        Among duplicate texts, the row with the highest id is kept (only one copy if it is repeated).
        Null ids sort lowest. A text missing from the index has a null ``group_size`` and is not
        kept. Texts are compared without truncation. Empty input produces empty output.
        """
        return self._resolve(self._members(docs))

    def _members(self, docs: DataFrame) -> DataFrame:
        hash_bits = self._state["hash_bits"]

        def hash_batch(batch: pa.RecordBatch) -> dict:
            keys, texts = _hash_texts(batch, hash_bits)
            return {"doc_id": batch["doc_id"], "key": keys} | _compute_text_metadata(
                texts
            )

        schema = "doc_id long, key long, size long, text_sha256 string"
        members = map_texts(_to_utf8_rows(docs), hash_batch, schema)
        return through_table(members.withColumn("row", row_id()))

    def _make_room(
        self, members: DataFrame, directory: BucketDirectory
    ) -> tuple[set[int], list[int]]:
        """Split buckets that would overflow. Return the affected buckets before and after splitting."""
        entry_sizes = (
            members.select("key", "size", F.lit(1).alias("is_new"))
            .unionByName(self.entries().select("key", "size", F.lit(0).alias("is_new")))
            .groupBy("key", "size")
            .agg(F.max("is_new").alias("is_new"))
        )
        # Hashes are uniformly distributed, so ranges an eighth of a bucket wide suffice to pick splits.
        estimated_buckets = (
            members.agg(F.sum("size")).first()[0] or 0
        ) // self._bucket_bytes
        depth = min(
            (estimated_buckets + len(directory.entries)).bit_length() + 3, MAX_DEPTH
        )
        histogram = (
            entry_sizes.groupBy(_key_prefix(depth))
            .agg(F.sum("size"), F.sum("is_new"))
            .toArrow()
        )
        totals = np.zeros((2, 1 << depth), np.int64)
        totals[:, histogram[0].to_numpy()] = (
            histogram[1].to_numpy(),
            histogram[2].to_numpy(),
        )
        cumulative_bytes, cumulative_new = map(bounds_of, totals)

        def bucket_total(cumulative: np.ndarray, bucket: int) -> int:
            prefixes = directory.prefixes(bucket, depth)
            return cumulative[prefixes.stop] - cumulative[prefixes.start]

        affected_buckets = {
            bucket
            for bucket in directory.entries.tolist()
            if bucket_total(cumulative_new, bucket)
        }
        pending = list(affected_buckets)
        output_buckets = []
        while pending:
            bucket = pending.pop()
            if (
                bucket_total(cumulative_bytes, bucket) > self._bucket_bytes
                and bucket.bit_length() <= depth
            ):
                pending += directory.split(bucket)
            elif bucket_total(cumulative_bytes, bucket):
                output_buckets.append(bucket)
        return affected_buckets, sorted(output_buckets)

    def _merged_buckets(
        self,
        docs: DataFrame,
        stored_entries: DataFrame,
        directory: BucketDirectory,
        output_buckets: list[int],
    ) -> DataFrame:
        hash_bits = self._state["hash_bits"]
        schema = arrow_schema(_ENTRY_SCHEMA)

        def merge_batch(batch: pa.RecordBatch) -> dict:
            ids = batch["doc_id"].to_pylist()
            return _merge_entries(
                zip(*_hash_texts(batch, hash_bits), ids, [1] * len(ids))
            )

        def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            merged = _merge_entries(rows)
            yield from pa.table(
                merged | _compute_text_metadata(merged["text"]), schema
            ).to_batches(1000)

        stored_entries = stored_entries.select("key", "text", "keep_id", "group_size")
        directory_index = _key_prefix(directory.depth)
        partition_id = long_array_literal(
            np.searchsorted(output_buckets, directory.entries).tolist()
        )[directory_index]
        return (
            map_texts(_to_utf8_rows(docs), merge_batch, stored_entries.schema.toDDL())
            .unionByName(stored_entries)
            .repartitionById(len(output_buckets), partition_id.cast("int"))
            .mapInArrow(merge_bucket, _ENTRY_SCHEMA)
            .withColumn(
                "bucket",
                long_array_literal(directory.entries.tolist())[directory_index],
            )
        )

    def _resolve(self, members: DataFrame) -> DataFrame:
        join_keys = ["key", "text_sha256"]
        highest_row = F.max(F.struct("doc_id", "row"))["row"].alias("highest_row")
        entries = self.entries().select(*join_keys, "keep_id", "group_size")
        groups = members.groupBy(*join_keys).agg(highest_row).join(entries, join_keys)
        joined = join_lookup(
            members, through_table(groups), join_keys, spread_by=["row"], how="left"
        )
        is_highest = F.col("row").eqNullSafe(F.col("highest_row"))
        is_kept = (is_highest & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias(
            "kept"
        )
        return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
