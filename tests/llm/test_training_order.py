"""Test that shards store each token once, use a keyed shuffle, and can be read from any slot."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from blotter.errors import ConfigurationError
from blotter.llm import queries, training_order
from blotter.llm.training_order import (
    iterate_sequences,
    permute,
    read_layout,
    read_sequences,
    write_training_order,
)
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, generate_text

SMALL_SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 10}
ROWS = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)]


def read_unshuffled_ids(index_df, path):
    """Read the token IDs from the shard files and restore their original order."""
    sequences_by_slot = dict(iterate_sequences(str(path)))
    entries = sorted(index_df.collect(), key=lambda entry: entry.sequence)
    assert (
        sorted(entry.slot for entry in entries)
        == list(sequences_by_slot)
        == list(range(len(entries)))
    )
    assert all(
        zlib.crc32(sequences_by_slot[entry.slot]) == entry.crc32 for entry in entries
    )
    return [
        int(token)
        for entry in entries
        for token in sequences_by_slot[entry.slot][: entry.n_tokens]
    ]


def read_shard_bytes(path):
    layout = read_layout(str(path))
    return [
        Path(path, layout.file(shard)).read_bytes() for shard in range(layout.shards)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_maps_each_index_to_a_unique_slot(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_shuffles_deterministically_by_key():
    indexes = np.arange(5000)
    slots = permute(indexes, 5000, "a")
    assert abs(np.corrcoef(indexes, slots)[0, 1]) < 0.05
    assert (slots == permute(indexes, 5000, "b")).mean() < 0.01
    assert list(permute(indexes[70:90], 5000, "a")) == list(slots[70:90])


def test_sample_corpus_round_trips(
    spark, sample_dir, sample_documents, library, tmp_path
):
    index_df = queries.training_order_shards(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    texts = [
        doc["text"] for doc in sorted(sample_documents, key=lambda doc: doc["doc_id"])
    ]
    encoded = library.encode(texts, add_eos=True)
    assert read_unshuffled_ids(index_df, tmp_path) == [
        token for ids in encoded for token in ids
    ]


def test_reading_resumes_at_any_slot_with_a_fixed_stride(spark, tmp_path):
    entries = write_training_order(
        make_corpus(spark, ROWS), str(tmp_path), **SMALL_SHARD_OPTIONS
    ).collect()
    shard_bytes = read_shard_bytes(tmp_path)
    sequences = list(iterate_sequences(str(tmp_path)))
    assert len(shard_bytes) > 3 and {len(content) for content in shard_bytes[:-1]} == {
        10 * 64 * 2
    }
    for entry in entries:
        assert (
            shard_bytes[entry.shard][entry.byte_offset :][:128]
            == sequences[entry.slot][1].tobytes()
        )
    assert {doc_id for entry in entries for doc_id in entry.doc_ids} == set(range(40))
    for start_slot in (0, 10, 23, len(sequences), len(sequences) + 99):
        expected = [(slot, ids.tolist()) for slot, ids in sequences[start_slot:]]
        assert [
            (slot, ids.tolist())
            for slot, ids in iterate_sequences(str(tmp_path), start_slot)
        ] == expected
        assert (
            sorted(
                map(tuple, read_sequences(spark, str(tmp_path), start_slot).collect())
            )
            == expected
        )


def test_shard_files_are_independent_of_query_plan(spark, tmp_path, request):
    write_training_order(
        make_corpus(spark, ROWS), f"{tmp_path}/a", **SMALL_SHARD_OPTIONS
    )
    request.getfixturevalue("as_if_large")
    write_training_order(
        make_corpus(spark, ROWS[::-1]).repartition(5),
        f"{tmp_path}/b",
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path / "a") == read_shard_bytes(tmp_path / "b")
    with pytest.raises(ConfigurationError, match="already holds"):
        write_training_order(make_corpus(spark, ROWS), f"{tmp_path}/a")


def test_each_text_is_encoded_once(spark, tmp_path, monkeypatch):
    original_map_texts = training_order.map_texts
    encoded_count = spark.sparkContext.accumulator(0)

    def map_and_count_texts(df, batch_fn, schema):
        return original_map_texts(
            df,
            lambda batch: encoded_count.add(batch.num_rows) or batch_fn(batch),
            schema,
        )

    monkeypatch.setattr(training_order, "map_texts", map_and_count_texts)
    write_training_order(make_corpus(spark, ROWS), str(tmp_path), **SMALL_SHARD_OPTIONS)
    assert encoded_count.value == len(ROWS)


def test_handles_edge_case_rows(spark, library, tmp_path):
    index_df = write_training_order(make_corpus(spark, EDGE_CASE_ROWS), str(tmp_path))
    token_ids = np.array(read_unshuffled_ids(index_df, tmp_path))
    documents = np.split(
        token_ids, np.flatnonzero(token_ids == library.eos_id())[:-1] + 1
    )
    texts = [library.decode(ids.tolist()) for ids in documents]
    assert texts[:5] == [dict(EDGE_CASE_ROWS)[-7], "", "", " \n\t", generate_text(4)]
    assert (
        set(texts[5:7]) == {generate_text(5), generate_text(55)}
        and texts[7] == LONG_TEXT
    )
    assert sorted(texts[8:]) == sorted([generate_text(5), generate_text(6)])


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert write_training_order(make_corpus(spark, []), str(tmp_path)).isEmpty()
    assert read_shard_bytes(tmp_path) == []
