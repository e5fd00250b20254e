"""Tests for the extendible hash index against a reference that groups directly by text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.errors import ConcurrentWriteError
from blotter.llm import queries, queries_sql
from blotter.llm.hash_index import KEY_BITS, BucketDirectory, HashIndex
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, make_corpus

ROWS = [(n, "Hot text" if n % 3 == 0 else f"Text {n % 70}") for n in range(200)]
ROWS += [(200, "hot TEXT"), (201, "é"), (202, "É"), (203, "hot text ")]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text.encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def get_files_by_bucket(index):
    return dict(
        index.entries().select("bucket", F.input_file_name()).distinct().collect()
    )


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = BucketDirectory()
    directory.split(1)
    directory.split(3)
    assert directory.entries.tolist() == [2, 2, 6, 7]
    directory.split(2)
    assert directory.entries.tolist() == [4, 5, 6, 7]


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = queries.hash_index_dedup(spark, sample_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATE_GROUPS_SQL, sample_dir)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, as_if_large):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4000, hash_bits=2)
    assert_same_rows(
        index.add(make_corpus(spark, ROWS)), expected_duplicate_groups(ROWS)
    )
    assert index.entries().select("key").distinct().count() == 4


def test_index_grows_by_splitting_and_rewrites_only_affected_buckets(spark, tmp_path):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=4000)

    open_index().add(make_corpus(spark, ROWS[:20]))
    initial_depth = open_index().directory.depth
    open_index().add(make_corpus(spark, ROWS[20:]))
    index = open_index()
    directory = open_index().directory
    assert directory.depth > initial_depth
    assert_same_rows(
        index.lookup(make_corpus(spark, ROWS)), expected_duplicate_groups(ROWS)
    )
    for entry in index.entries().collect():
        assert (
            entry.bucket == directory.entries[entry.key >> KEY_BITS - directory.depth]
        )
    assert (
        max(size for _, size in index.entries().groupBy("bucket").sum("size").collect())
        <= 4000
    )

    assert open_index().add(make_corpus(spark, [(300, "É")])).first()[:4] == (
        300,
        300,
        2,
        True,
    )
    assert (
        len(
            get_files_by_bucket(open_index()).items()
            - get_files_by_bucket(index).items()
        )
        == 1
    )
    assert index.lookup(make_corpus(spark, [(None, "new")])).first()[:4] == (
        None,
        None,
        None,
        False,
    )
    with pytest.raises(ConcurrentWriteError):
        index.add(make_corpus(spark, [(301, "late")]))


def test_handles_edge_case_rows(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path))
    assert index.add(make_corpus(spark, [])).isEmpty()
    extra_rows = [(9, LONG_TEXT), (10, LONG_TEXT + "!")]
    duplicate_pairs = [(2, 1), (4, 4), (5, None), (9, 8)]
    assert_same_rows(
        index.add(make_corpus(spark, EDGE_CASE_ROWS + extra_rows)).drop("text_sha256"),
        [(doc_id, doc_id, 1, True) for doc_id in (3, 5, None, -7, 10)]
        + [(canonical_id, canonical_id, 2, True) for canonical_id, _ in duplicate_pairs]
        + [
            (duplicate_id, canonical_id, 2, False)
            for canonical_id, duplicate_id in duplicate_pairs
        ],
    )
