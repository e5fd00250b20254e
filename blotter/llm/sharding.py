"""Size-balanced sharding based on fixed virtual slots.

A record's id permanently determines its virtual slot. A small versioned map assigns each slot to a
shard. Rebalancing updates that map, so only records in reassigned slots ever move.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError, MissingTableError
from blotter.llm.corpus import doc_id, long_array_literal
from blotter.sources.versions import VersionLog

VIRTUAL_SLOTS = 8192
# Per-record overhead in addition to the text.
HEADER_BYTES = 16
# Shards that differ by at most this fraction of the mean size count as balanced.
TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map. ``owners`` holds the shard assigned to each virtual slot."""

    version: int
    shards: int
    owners: list[int]


def read_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap:
    """Read a stored version of the slot map, defaulting to the latest."""
    version_log = VersionLog(spark, path)
    if not (version := version or version_log.latest()):
        raise MissingTableError(f"No slot map has been stored at {path}")
    return SlotMap(**version_log.read(version))


def _record_columns() -> list[Column]:
    utf8 = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    key_hash = F.xxhash64(F.coalesce(doc_id(), F.crc32(utf8)))
    return [
        doc_id(),
        (F.octet_length(utf8).cast("long") + HEADER_BYTES).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.pmod(key_hash, F.lit(VIRTUAL_SLOTS)).cast("int").alias("virtual_slot"),
    ]


def compute_record_metadata(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in bytes, ``text_crc32`` and ``virtual_slot``.

    Null text is treated as empty. Rows with a null id are assigned a slot by their text checksum.
    """
    return docs.select(*_record_columns())


def _aggregate_by_slot(records: DataFrame, agg_expr: Column) -> list[int]:
    totals = dict(records.groupBy("virtual_slot").agg(agg_expr).collect())
    return [totals.get(slot, 0) for slot in range(VIRTUAL_SLOTS)]


def rebalance_slots(
    owners: Sequence[int],
    slot_sizes: Sequence[int],
    n_shards: int,
    tolerance: float = TOLERANCE,
) -> list[int]:
    """Greedily reassign slots until shard sizes are within the tolerance, returning new ``owners``.

    Each step moves a slot from a larger shard to the smallest one, choosing the slot closest to
    half the gap between them. It also stops when no slot is smaller than that gap, in which case
    no shard exceeds the smallest shard by more than its own smallest non-empty slot.
    """
    owners = [
        owner if owner < n_shards else slot % n_shards
        for slot, owner in enumerate(owners)
    ]
    shard_slots = [set() for _ in range(n_shards)]
    shard_sizes = [0] * n_shards
    for slot, owner in enumerate(owners):
        shard_slots[owner].add(slot)
        shard_sizes[owner] += slot_sizes[slot]
    allowed_gap = tolerance * sum(slot_sizes) / n_shards
    while True:
        target, *sources = sorted(range(n_shards), key=shard_sizes.__getitem__)
        for source in reversed(sources):
            gap = shard_sizes[source] - shard_sizes[target]
            candidates = [
                (abs(gap - 2 * slot_sizes[s]), s)
                for s in shard_slots[source]
                if 0 < slot_sizes[s] < gap
            ]
            if candidates and gap > allowed_gap:
                break
        else:
            return owners
        _, slot = min(candidates)
        owners[slot] = target
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        shard_sizes[source] -= slot_sizes[slot]
        shard_sizes[target] += slot_sizes[slot]


def rebalance(
    records: DataFrame, path: str, n_shards: int, tolerance: float = TOLERANCE
) -> SlotMap:
    """Rebalance the slot map at ``path`` across ``n_shards`` shards by byte size.

    ``records`` is the output of ``compute_record_metadata``. A new map starts from a round-robin
    assignment. Any change is published as the next version, and earlier versions remain readable.
    """
    if not 0 < n_shards <= VIRTUAL_SLOTS:
        raise ConfigurationError(
            f"The number of shards must be from 1 to {VIRTUAL_SLOTS}"
        )
    version_log = VersionLog(records.sparkSession, path)
    if version_log.latest():
        current = read_slot_map(records.sparkSession, path)
    else:
        current = SlotMap(0, 0, [slot % n_shards for slot in range(VIRTUAL_SLOTS)])
    owners = rebalance_slots(
        current.owners, _aggregate_by_slot(records, F.sum("size")), n_shards, tolerance
    )
    if (n_shards, owners) == (current.shards, current.owners):
        return current
    updated = SlotMap(current.version + 1, n_shards, owners)
    version_log.publish(updated.version, asdict(updated))
    return updated


def _shard_column(slot_map: SlotMap) -> Column:
    return long_array_literal(slot_map.owners)[F.col("virtual_slot")].cast("int")


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``shard`` and its contiguous, zero-based ``position`` within that shard.

    ``records`` is the output of ``compute_record_metadata``. Each shard is ordered by virtual slot,
    then by id, size and checksum, so a window partition covers only one slot. Duplicate rows get
    adjacent positions, long texts are never split, and empty input gives empty output.
    """
    shard_row_counts = [0] * slot_map.shards
    slot_offsets = []
    for owner, n_rows in zip(
        slot_map.owners, _aggregate_by_slot(records, F.count("*")), strict=True
    ):
        slot_offsets.append(shard_row_counts[owner])
        shard_row_counts[owner] += n_rows
    slot_window = Window.partitionBy("virtual_slot").orderBy(
        "doc_id", "size", "text_crc32"
    )
    position = (
        long_array_literal(slot_offsets)[F.col("virtual_slot")]
        + F.row_number().over(slot_window)
        - 1
    )
    return records.withColumns({"shard": _shard_column(slot_map), "position": position})


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write rows as ``doc`` structs to Parquet, partitioned by shard and sorted by virtual slot."""
    (
        docs.select(*_record_columns(), F.struct("*").alias("doc"))
        .select(_shard_column(slot_map).alias("shard"), "virtual_slot", "doc")
        .orderBy("shard", "virtual_slot", "doc.doc_id")
        .write.partitionBy("shard")
        .parquet(path)
    )
