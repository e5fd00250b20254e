"""Test chunk-based passage deduplication against a bytewise reference and injected duplicates."""

from bisect import bisect_left
from itertools import pairwise

import numpy as np

from blotter.llm import queries, substrings
from blotter.llm.substrings import MIN_CHUNK_BYTES, deduplicate_passages
from tests.compare import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    words,
)

GEAR_TABLE = [
    int(substrings.gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
]


def reference_cut_points(utf8):
    hashes, rolling_hash = [], 0
    for byte in utf8:
        hashes.append(65535 if 0x80 <= byte < 0xC0 else rolling_hash)
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 65536
    candidates = {offset for offset in range(16, len(utf8)) if hashes[offset] < 4096}
    for start in range(16, len(utf8) - 63):
        if (min_hash := min(hashes[start : start + 64])) >= 4096:
            candidates |= {
                offset
                for offset in range(start, start + 64)
                if hashes[offset] == min_hash
            }
    cuts = [
        cut
        for previous, cut in pairwise([0, *sorted(candidates)])
        if cut - previous >= 4
    ]
    return [0, *cuts, len(utf8)]


def reference_chunks(utf8):
    cuts = reference_cut_points(utf8)
    starts = [cut for cut in cuts if cut + MIN_CHUNK_BYTES <= len(utf8)]
    return {
        start: utf8[start : cuts[bisect_left(cuts, start + MIN_CHUNK_BYTES)]]
        for start in starts
    }


def compute_cut_points(utf8):
    return substrings.find_cut_points(
        np.frombuffer(utf8, np.uint8), np.array([0, len(utf8)])
    ).tolist()


def test_insertion_changes_only_nearby_cut_points():
    text = generate_text(0, 400).encode()
    assert compute_cut_points(text) == reference_cut_points(text)
    shifted_cuts = compute_cut_points(b"new " + text)
    assert [cut - 4 for cut in shifted_cuts if cut > 84] == [
        cut for cut in compute_cut_points(text) if cut > 80
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sample_documents}
    rows = sorted(queries.chunked_substring_dedup(spark, sample_dir).collect())
    seen_chunks = set()
    assert (
        len(rows) == len(texts)
        and 50 < sum(row.removed_bytes > 0 for row in rows) < 400
    )
    for row in rows:
        remaining, chunks = bytearray(texts[row.doc_id]), reference_chunks(
            texts[row.doc_id]
        )
        first_end_offsets = {
            chunk: offset + len(chunk) for offset, chunk in reversed(chunks.items())
        }
        num_duplicates = sum(
            chunk in seen_chunks or offset >= first_end_offsets[chunk]
            for offset, chunk in chunks.items()
        )
        assert (row.n_chunks, row.n_duplicate_chunks) == (len(chunks), num_duplicates)
        assert bool(row.removed_spans) == bool(num_duplicates)
        for start, end, first_doc_id in reversed(row.removed_spans):
            source_text = (
                remaining[:start] if first_doc_id == row.doc_id else texts[first_doc_id]
            )
            assert (
                first_doc_id <= row.doc_id
                and remaining[start : start + 90] in source_text
            )
            del remaining[start:end]
        assert (
            row.text.encode() == remaining
            and row.removed_bytes == row.n_bytes - len(remaining)
        )
        seen_chunks.update(chunks.values())


def test_removes_51_word_duplicates_at_any_offset_and_preserves_other_text(spark):
    def make_parts(n):
        return (
            generate_text(1000 + n, 5 + n % 40),
            generate_text(n % 150, 51),
            generate_text(2000 + n, 30),
            generate_text(7777, 12),
        )

    docs = make_corpus(spark, [(n, " ".join(make_parts(n))) for n in range(450)])
    for row in deduplicate_passages(docs).collect():
        head, _, tail, short_duplicate = make_parts(row.doc_id)
        assert row.text.startswith(head) and row.text.endswith(
            f"{tail} {short_duplicate}"
        )
        assert set(row.text.split()) <= set(" ".join(make_parts(row.doc_id)).split())
        source_ids = [span.first_doc_id % 150 for span in row.removed_spans]
        assert source_ids == ([row.doc_id % 150] if row.doc_id >= 150 else [])


def test_text_without_whitespace_is_split_on_character_boundaries(spark):
    passage = "".join(chr(0x4E00 + n * n % 5003) for n in range(300))
    deduplicated_df = deduplicate_passages(
        make_corpus(spark, [(1, passage), (2, f"é{passage}😀")])
    )
    remaining = deduplicated_df.filter("doc_id = 2").first().text
    assert remaining[0] + remaining[-1] == "é😀" and len(remaining) < 150


def test_repeated_word_runs_are_chunked_and_deduplicated(spark):
    runs = [f" {word}" * 90 for word in words(0, 20)]
    rows = [
        (n, generate_text(n, 9) + runs[n % 20] + generate_text(-n - 99, 9))
        for n in range(40)
    ]
    deduplicated_rows = sorted(deduplicate_passages(make_corpus(spark, rows)).collect())
    source_ids = [
        {span.first_doc_id for span in row.removed_spans} for row in deduplicated_rows
    ]
    assert source_ids == [{n % 20} for n in range(40)]
    run_prefixes = [run.encode()[:MIN_CHUNK_BYTES] for run in runs]
    has_run = [
        run_prefixes[row.doc_id % 20] in row.text.encode() for row in deduplicated_rows
    ]
    assert has_run == [True] * 20 + [False] * 20


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    def make_parts(n):
        return [
            generate_text(n, 80),
            generate_text(n + 1, 30),
            generate_text(n, 80),
            generate_text(n + 2, 30),
            generate_text(n, 80),
        ]

    seeds = {1: 10, None: 20}
    rows = [(doc_id, " ".join(make_parts(seed))) for doc_id, seed in seeds.items()]
    deduplicated_rows = deduplicate_passages(make_corpus(spark, rows * 2)).collect()
    assert len(deduplicated_rows) == 4
    for row in deduplicated_rows:
        passage, first_filler, _, second_filler, _ = make_parts(seeds[row.doc_id])
        assert (
            row.text.startswith(f"{passage} {first_filler}")
            and second_filler in row.text
        )
        assert row.text.count(passage[100:-100]) == 1
        assert [span.first_doc_id for span in row.removed_spans] == [row.doc_id] * 2


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, LONG_TEXT)]
    emptied_rows = [(None, generate_text(5)), (9, LONG_TEXT), (1, None)]
    expected = [(row[0], "" if row in emptied_rows else row[1]) for row in rows]
    deduplicated_df = deduplicate_passages(make_corpus(spark, rows))
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert deduplicate_passages(make_corpus(spark, [])).isEmpty()
