"""Write and read shuffled token sequences as fixed-stride binary shards.

Documents are concatenated into one token stream and split into sequences. A keyed permutation
assigns each sequence a slot (its position in training order) without a sort or a lookup table, and
each range of slots is one shard. A trainer reads the shards sequentially and can resume from any
slot with a single seek.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import ConcurrentWriteError, ConfigurationError
from blotter.llm import batches
from blotter.llm.batches import bounds_of, map_texts, pack, splitmix64_mix, unpack
from blotter.llm.corpus import (
    DOC_KEY,
    corpus_sort_key,
    doc_key_columns,
    long_array_literal,
    sanitised_text,
)
from blotter.llm.pieces import piece_model, read_model
from blotter.operators.skew import join_stored_lookup
from blotter.session import PersistFn, scratch_tables
from blotter.sources.files import HadoopPath

SEQUENCE_LENGTH = 2048
SHARD_SEQUENCES = 4096

_LAYOUT_FILE = "layout.json"
# Write in passes so the persisted ids, shuffle files and shards are not all fully on disk at once.
_WRITE_PASSES = 3
_COMPRESSION = "zstd"
_ENCODED_SCHEMA = "doc_id long, text_hash long, tokens long, ids binary"
_FRAGMENT_SCHEMA = "sequence long, offset int, doc_id long, ids binary, slot long"
_INDEX_SCHEMA = (
    "slot long, shard int, byte_offset long, sequence long, n_tokens int, crc32 long, "
    "doc_ids array<long>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for locating any slot. It is written last, so it also acts as the commit marker."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str
    model_sha256: str
    folder: str

    @property
    def sequences(self) -> int:
        """Total number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """Number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(self.sequences)[shard * self.shard_sequences :][
            : self.shard_sequences
        ]

    def file(self, shard: int) -> str:
        """Return a shard's path relative to the output directory."""
        return f"{self.folder}/shard-{shard:08d}.bin"


def permute(indexes: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indexes`` through the permutation of ``range(size)`` determined by ``key``.

    An eight-round Feistel network permutes a domain rounded up to a power of four. Cycle walking
    re-permutes out-of-range values until they are below ``size`` (Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains").
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    shift = np.uint64(half_bits)
    mask = np.uint64((1 << half_bits) - 1)
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = values[pending] >> shift
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64_mix(right ^ subkey) & mask)
        values[pending] = left << shift | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _encode_documents(docs: DataFrame, model: bytes, dtype: str) -> DataFrame:
    """Tokenize each document into packed, EOS-terminated ``ids``, with their count in ``tokens``."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokenizer = piece_model(model)
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids.astype(dtype), offsets[1:], tokenizer.library.eos_id())
        offsets = offsets + np.arange(len(offsets))
        key_columns = {name: batch[name] for name in DOC_KEY}
        return key_columns | {"tokens": np.diff(offsets), "ids": pack(ids, offsets)}

    return map_texts(
        docs.select(*doc_key_columns(), sanitised_text()), encode_batch, _ENCODED_SCHEMA
    )


def _compute_stream_offsets(
    encoded_df: DataFrame, keep: PersistFn
) -> tuple[DataFrame, int]:
    """Return each document's ``start`` offset in the token stream, and the total token count."""
    sort_key = corpus_sort_key("text_hash")
    lengths_df = keep(encoded_df.select(*DOC_KEY, "tokens").distinct())
    partitioned_df = keep(
        lengths_df.repartitionByRange(sort_key).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = dict(partitioned_df.groupBy("range").sum("tokens").collect())
    prefix_sums = [
        0,
        *accumulate(
            totals.get(index, 0) for index in range(max(totals, default=0) + 1)
        ),
    ]
    local_offset = F.sum("tokens").over(
        Window.partitionBy("range").orderBy(sort_key)
    ) - F.col("tokens")
    start = long_array_literal(prefix_sums)[F.col("range")] + local_offset
    return keep(partitioned_df.select(*DOC_KEY, start.alias("start"))), prefix_sums[-1]


def _split_into_fragments(
    docs_with_offsets: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Split each document's ``ids`` at sequence boundaries, based on its ``start`` offset."""

    def assign_slots(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            slots = permute(batch["sequence"].to_numpy(), layout.sequences, layout.key)
            yield batch.append_column("slot", pa.array(slots))

    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    sequences_sql = f"sequence(start DIV {seq_len}, (start + tokens - 1) DIV {seq_len})"
    start_sql = f"greatest(sequence * {seq_len}, start)"
    skip_bytes = f"({start_sql} - start) * {itemsize}"
    max_bytes = f"({seq_len} - {start_sql} % {seq_len}) * {itemsize}"
    fragments_df = docs_with_offsets.withColumn(
        "sequence", F.explode(F.expr(sequences_sql))
    ).selectExpr(
        "sequence",
        f"int({start_sql} % {seq_len}) AS offset",
        "doc_id",
        f"substring(ids, int({skip_bytes}) + 1, int({max_bytes})) AS ids",
    )
    return fragments_df.mapInArrow(assign_slots, _FRAGMENT_SCHEMA)


def _write_shard(fragments: pa.Table, uri: str, layout: ShardLayout) -> dict:
    """Write one shard and return its index columns. Task retries write identical bytes."""
    fragments = fragments.sort_by([("slot", "ascending"), ("offset", "ascending")])
    shard = fragments["slot"][0].as_py() // layout.shard_sequences
    slots = layout.slots(shard)
    seq_len = layout.sequence_length
    positions = (fragments["slot"].to_numpy() - slots.start) * seq_len + fragments[
        "offset"
    ].to_numpy()
    unique_idx = batches.find_run_starts(positions)
    ids, offsets = unpack(fragments["ids"], layout.dtype)
    buffer = np.full(len(slots) * seq_len, layout.end_id, layout.dtype)
    for position, start, end in zip(
        positions[unique_idx], offsets[unique_idx], offsets[unique_idx + 1]
    ):
        buffer[position : position + end - start] = ids[start:end]

    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/{layout.folder}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(f"{root}/{layout.folder}")
    with fs.open_output_stream(temp_path) as stream:
        stream.write(buffer.tobytes())
    fs.move(temp_path, f"{root}/{layout.file(shard)}")

    fragments = (
        fragments.select(["sequence", "doc_id"]).take(unique_idx).combine_chunks()
    )
    slot_starts = batches.find_run_starts(positions[unique_idx] // seq_len)
    sequences = fragments["sequence"].to_numpy()[slot_starts]
    return {
        "slot": slots,
        "shard": [shard] * len(slots),
        "byte_offset": np.arange(len(slots)) * layout.stride,
        "sequence": sequences,
        "n_tokens": np.minimum(layout.tokens - sequences * seq_len, seq_len),
        "crc32": [zlib.crc32(row) for row in buffer.reshape(-1, seq_len)],
        "doc_ids": pa.ListArray.from_arrays(
            [*slot_starts, len(unique_idx)], fragments["doc_id"].chunk(0)
        ),
    }


def write_training_order(
    docs: DataFrame,
    path: str,
    *,
    key: str = "0",
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    model_path: str | None = None,
) -> DataFrame:
    """Tokenize all documents into shards at ``path`` and return the persisted slot index.

    Documents are concatenated in id order, nulls last, and deduplicated on id and text. Each ends
    with an EOS token, so a null or empty text yields only EOS. Long texts span multiple sequences,
    and the last sequence of the stream is padded with EOS. Empty input produces no shards.

    The shards depend only on the documents and arguments, and a committed output is never
    overwritten. ``path`` must be on a filesystem that PyArrow can write to.
    """
    spark = docs.sparkSession
    model = read_model(model_path)
    if min(sequence_length, shard_sequences) < 1:
        raise ConfigurationError("Sequences and shards need a size of at least 1")
    output = HadoopPath(spark, path)
    if output.has(_LAYOUT_FILE):
        raise ConfigurationError(f"{path} already holds a training order")
    uri = output.uri
    processor = piece_model(model).library
    index_schema = batches.arrow_schema(_INDEX_SCHEMA)
    dtype = "<u2" if processor.get_piece_size() <= 1 << 16 else "<u4"

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(record_batches):
            index = _write_shard(pa.Table.from_batches(shard_batches), uri, layout)
            yield pa.RecordBatch.from_pydict(index, index_schema)

    def write_shards(shards: range) -> DataFrame:
        partition_id = F.expr(f"int(slot DIV {shard_sequences}) - {shards.start}")
        selected_df = fragments_df.filter(partition_id.between(0, len(shards) - 1))
        return selected_df.repartitionById(len(shards), partition_id).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )

    with scratch_tables(spark, _COMPRESSION) as persist:
        with scratch_tables(spark, _COMPRESSION) as persist_intermediate:
            encoded_df = persist_intermediate(_encode_documents(docs, model, dtype))
            offsets_df, total_tokens = _compute_stream_offsets(
                encoded_df, persist_intermediate
            )
            layout = ShardLayout(
                tokens=total_tokens,
                sequence_length=sequence_length,
                shard_sequences=shard_sequences,
                dtype=dtype,
                end_id=processor.eos_id(),
                key=key,
                model_sha256=hashlib.sha256(model).hexdigest(),
                folder=uuid.uuid4().hex,
            )
            docs_with_offsets = join_stored_lookup(
                encoded_df, offsets_df, DOC_KEY, spread_by=DOC_KEY
            )
            fragments_df = persist(_split_into_fragments(docs_with_offsets, layout))
        shards = range(max(layout.shards, 1))
        pass_size = -(-len(shards) // _WRITE_PASSES)
        index_dfs = [
            persist(write_shards(shards[start : start + pass_size]))
            for start in shards[::pass_size]
        ]
        reduce(DataFrame.union, index_dfs).write.parquet(
            f"{path}/{layout.folder}/index"
        )
    if not output.publish(_LAYOUT_FILE, json.dumps(asdict(layout)).encode()):
        raise ConcurrentWriteError(
            f"Another job has written a training order to {path}"
        )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/{layout.folder}/index")


def read_layout(uri: str) -> ShardLayout:
    """Read the layout of the committed output at an absolute path or URI."""
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{root}/{_LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def _read_shard(
    uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> tuple[range, np.ndarray]:
    slots_to_skip = max(first_slot - layout.slots(shard).start, 0)
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/{layout.file(shard)}") as file:
        file.seek(min(slots_to_skip * layout.stride, file.size()))
        ids = np.frombuffer(file.read(), layout.dtype).reshape(
            -1, layout.sequence_length
        )
    return layout.slots(shard)[slots_to_skip:], ids


def iterate_sequences(
    uri: str, first_slot: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(slot, ids)`` in order, starting at ``first_slot``. Intended for training loops."""
    layout = read_layout(uri)
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        yield from zip(*_read_shard(uri, layout, shard, first_slot), strict=True)


def read_sequences(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read the shards in parallel into ``slot`` and ``ids`` columns, starting at ``first_slot``."""
    uri = HadoopPath(spark, path).uri
    layout = read_layout(uri)

    def read_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard for batch in record_batches for shard in batch["id"].to_pylist()
        ):
            slots, ids = _read_shard(uri, layout, shard, first_slot)
            id_lists = pa.array(list(ids.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.record_batch(
                {"slot": pa.array(slots, pa.int64()), "ids": id_lists}
            )

    batches.distribute_library(spark)
    shards_df = spark.range(first_slot // layout.shard_sequences, layout.shards)
    return shards_df.mapInArrow(read_partition, "slot long, ids array<int>")
