"""Test that shards are balanced by byte size and that rebalancing limits data movement."""

import zlib
from collections import Counter, defaultdict

import pytest

from blotter.errors import ConfigurationError
from blotter.llm import queries, sharding
from tests.compare import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, make_corpus


def group_by_shard(rows, column):
    values_by_shard = defaultdict(list)
    for row in rows:
        values_by_shard[row.shard].append(row[column])
    return list(values_by_shard.values())


def expected_record_metadata(doc_id, text):
    utf8 = (text or "").encode()
    return doc_id, len(utf8) + 16, zlib.crc32(utf8)


def test_sample_corpus_shards_are_balanced(spark, sample_dir, sample_documents):
    rows = queries.virtual_slot_shards(spark, sample_dir).collect()
    expected = [
        expected_record_metadata(doc["doc_id"], doc["text"]) for doc in sample_documents
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(40))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by_shard(rows, "slot")
    )
    shard_sizes = [sum(record_sizes) for record_sizes in group_by_shard(rows, "size")]
    assert max(shard_sizes) < 1.05 * min(shard_sizes)


def test_resharding_reassigns_few_slots_and_preserves_old_versions(spark, tmp_path):
    docs = make_corpus(spark, [(n, "x" * (n % 97)) for n in range(4000)])
    path = str(tmp_path / "map")
    metadata_df = sharding.compute_record_metadata(docs)
    ten_shard_map = sharding.rebalance(metadata_df, path, 10)
    assert sharding.rebalance(metadata_df.repartition(3), path, 10) == ten_shard_map
    eleven_shard_map = sharding.rebalance(metadata_df, path, 11)
    three_shard_map = sharding.rebalance(metadata_df, path, 3)
    assert [sharding.read_slot_map(spark, path, n) for n in (1, 2, None)] == [
        ten_shard_map,
        eleven_shard_map,
        three_shard_map,
    ]

    assignments = [
        sorted(sharding.assign_shards(metadata_df, slot_map).collect())
        for slot_map in (ten_shard_map, eleven_shard_map, three_shard_map)
    ]
    for rows, num_shards in zip(assignments, (10, 11, 3)):
        shard_sizes = [
            sum(record_sizes) for record_sizes in group_by_shard(rows, "size")
        ]
        assert len(shard_sizes) == num_shards and max(shard_sizes) < 1.01 * min(
            shard_sizes
        )
    moved_bytes = sum(
        old.size for old, new in zip(*assignments[:2]) if old.shard != new.shard
    )
    assert moved_bytes < 1.1 / 11 * sum(row.size for row in assignments[0])

    sharding.write_shards(docs, three_shard_map, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards").select("doc.doc_id", "shard")
    assert_same_rows(stored_df, [(row.doc_id, row.shard) for row in assignments[2]])


def test_isolates_oversized_slot_and_balances_remaining_shards():
    slot_to_shard = sharding.rebalance_slots([0] * 91, [1000] + [1] * 90, 4)
    assert sorted(Counter(slot_to_shard).values()) == [1, 30, 30, 30]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows(spark, tmp_path, rows):
    metadata_df = sharding.compute_record_metadata(make_corpus(spark, rows))
    assignments = sharding.assign_shards(
        metadata_df, sharding.rebalance(metadata_df, str(tmp_path), 3)
    ).collect()
    assert_same_rows(
        [row[:3] for row in assignments],
        [expected_record_metadata(*row) for row in rows],
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in group_by_shard(assignments, "position")
    )
    with pytest.raises(ConfigurationError):
        sharding.rebalance(metadata_df, str(tmp_path), 0)
