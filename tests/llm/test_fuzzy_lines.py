"""Tests for fuzzy line deduplication against an all-pairs edit-similarity reference."""

import re
from array import array
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import duckdb
import numpy as np
from pyspark.sql import functions as F

from blotter import session
from blotter.llm import buckets, fuzzy_lines, line_tables, queries
from blotter.llm.fuzzy_lines import LineMatchConfig, deduplicate_lines
from blotter.llm.passes import MultiPassRunner
from blotter.session import create_small_dataframe, through_table
from tests.compare import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    reference_connected_components,
    generate_text,
)


def edit_distance(left, right):
    char_map = {char: chr(33 + n) for n, char in enumerate(set(left + right))}
    remapped = [line.translate(str.maketrans(char_map)) for line in (left, right)]
    return duckdb.execute("SELECT levenshtein(?, ?)", remapped).fetchone()[0]


def find_similar_pairs(lines, min_similarity):
    """Yield all similar pairs. An edit changes at most four 4-grams, so most pairs are pruned."""
    lines, inverted_index = sorted(lines, key=len), defaultdict(lambda: array("q"))
    lengths = np.array([len(line) for line in lines])
    for line_id, line in enumerate(lines):
        max_edits = int(len(line) * (1 - min_similarity) + 1e-9)
        ngrams = Counter(line[start : start + 4] for start in range(len(line) - 3))
        posting_lists = [
            inverted_index[ngram, occurrence]
            for ngram, count in ngrams.items()
            for occurrence in range(count)
        ]
        shared_counts = np.bincount(
            np.frombuffer(b"".join(posting_lists), np.int64), minlength=line_id
        )
        is_candidate = (shared_counts >= len(line) - 3 - 4 * max_edits) & (
            lengths[:line_id] >= len(line) - max_edits
        )
        candidates = (
            lines[candidate_id] for candidate_id in np.flatnonzero(is_candidate)
        )
        yield from (
            (line, candidate)
            for candidate in candidates
            if edit_distance(line, candidate) <= max_edits
        )
        for postings in posting_lists:
            postings.append(line_id)


def brute_force_dedup(rows, matching):
    positions_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_no, line in enumerate(text.split("\n")):
            if normalised := " ".join(re.findall(r"[^\W_]+", line.lower())):
                positions_by_line[normalised].append((doc_id, line_no))
    pairs = find_similar_pairs(positions_by_line, matching.min_similarity)
    fuzzy_edges = [
        (positions_by_line[left][0], positions_by_line[right][0])
        for left, right in pairs
    ]
    assert len(fuzzy_edges) > 20
    exact_edges = [
        (positions[0], position)
        for positions in positions_by_line.values()
        for position in positions
    ]
    canonical = reference_connected_components(
        [position for _, position in exact_edges], exact_edges + fuzzy_edges
    )
    for doc_id, text in rows:
        lines = dict(enumerate(text.split("\n")))
        removed = [
            n for n in lines if canonical.get((doc_id, n), (doc_id, n)) != (doc_id, n)
        ]
        yield doc_id, removed, "\n".join(
            line for n, line in lines.items() if n not in removed
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    result = queries.fuzzy_line_dedup(spark, sample_dir).drop("n_removed_lines")
    assert_same_rows(result, brute_force_dedup(rows, LineMatchConfig()))


def test_fingerprint_collisions_cause_no_false_or_missed_matches(spark, as_if_large):
    base_line = generate_text(0, 60).rstrip(".")
    # Permutations of the same words share a fingerprint but are not similar.
    orderings = [
        base_line,
        " ".join(base_line.split()[::-1]),
        " ".join(sorted(base_line.split())),
    ]
    lines = [
        replace_random_words(line, seed, seed % 3)
        for seed in range(30)
        for line in orderings
    ]
    rows = [
        (n, f"{line}\nAll rights reserved.\n{generate_text(n + 1, 9)}")
        for n, line in enumerate(lines)
    ]
    tiled_config = LineMatchConfig(part_lines=4)
    assert_same_rows(
        deduplicate_lines(make_corpus(spark, rows), tiled_config),
        brute_force_dedup(rows, tiled_config),
    )


def test_matches_word_and_character_edits_at_any_line_length(spark):
    # Synthetic lines, deliberately corrupted for the test.
    sizes = [8, 15, 30, 60, 120] * 12
    pairs = [
        (
            generate_text(n, size),
            replace_random_words(generate_text(n, size), n, size // 8),
        )
        for n, size in enumerate(sizes)
    ]
    pairs += [
        (line, f"{line[:3]}x{line[4:]}")
        for line in (generate_text(n, 2) for n in range(100, 120))
    ]
    cjk_line = "".join(chr(0x4E00 + n * n % 5003) for n in range(300))
    pairs.append((cjk_line, re.sub("(.{29}).", r"\1x", cjk_line)))
    rows = list(enumerate(line for pair in pairs for line in pair))
    assert_same_rows(
        deduplicate_lines(make_corpus(spark, rows)),
        brute_force_dedup(rows, LineMatchConfig()),
    )


def test_multi_pass_search_finds_all_matches(spark, as_if_large):
    # Synthetic lines, deliberately corrupted for the test.
    lines = [
        replace_random_words(generate_text(n % 12, 10 + 4 * (n % 12)), n, n // 24)
        for n in range(72)
    ]
    rows = list(enumerate(lines))
    multi_pass_config = LineMatchConfig(pass_bytes=24_000)
    result = deduplicate_lines(make_corpus(spark, rows), multi_pass_config)
    assert_same_rows(result, brute_force_dedup(rows, multi_pass_config))


def test_spurious_candidates_are_pruned_before_text_lookup(spark, monkeypatch):
    # Synthetic lines that have one long word in common, and so share many keys.
    rows = [(n, f"announcement {generate_text(n, 5)}") for n in range(1000)]
    original_verified = fuzzy_lines._verified
    pair_counts = []

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(fuzzy_lines, "_verified", spy_verified)
    assert fuzzy_lines.repeated_lines(make_corpus(spark, rows)).isEmpty()
    assert sum(pair_counts) < len(rows) / 10


def test_lines_colliding_in_multiple_hash_tables_are_prefiltered_once(
    spark, monkeypatch
):
    # Synthetic lines, plus copies that are deliberately corrupted for the test.
    lines = [generate_text(n, 40) for n in range(30)]
    rows = list(
        enumerate(
            lines + [replace_random_words(line, n) for n, line in enumerate(lines)]
        )
    )
    original_candidates = fuzzy_lines._candidates
    member_counts = []

    def spy_candidates(members, *args):
        member_counts.append(members.count())
        return original_candidates(members, *args)

    monkeypatch.setattr(fuzzy_lines, "_candidates", spy_candidates)
    duplicates = fuzzy_lines.repeated_lines(
        make_corpus(spark, rows), LineMatchConfig(pass_bytes=30_000)
    )
    assert_same_rows(duplicates.drop("text_hash"), [(n, [0]) for n in range(30, 60)])
    assert member_counts == [len(rows)]


def test_word_samples_ignore_word_order_and_repetition(spark):
    word_lists = [generate_text(size, size).split() for size in range(1, 10)]
    rows = list(
        enumerate(
            " ".join(variant)
            for words in word_lists
            for variant in (words, words[::-1] * 2)
        )
    )
    lines = create_small_dataframe(spark, rows, "node long, line string")
    samples = sorted(line_tables.word_samples(lines, {"words": "1"}).collect())
    assert [row.words for row in samples[::2]] == [
        len(set(words)) for words in word_lists
    ]
    assert [row[1:] for row in samples[::2]] == [row[1:] for row in samples[1::2]]


def test_spurious_candidates_are_pruned_before_tiling(spark, monkeypatch):
    # Synthetic lines that share one long word, and so many keys. Ten have a near duplicate.
    lines = [f"announcement {generate_text(n, 5)}" for n in range(600)]
    rows = list(enumerate(lines + [f"{line} a" for line in lines[::60]]))
    original_assign_tiles = buckets.dealt_into_tiles
    member_counts = []

    def spy_assign_tiles(members, node):
        member_counts.append(members.count())
        return original_assign_tiles(members, node)

    monkeypatch.setattr(buckets, "dealt_into_tiles", spy_assign_tiles)
    duplicates = fuzzy_lines.repeated_lines(make_corpus(spark, rows))
    assert_same_rows(duplicates.drop("text_hash"), [(n, [0]) for n in range(600, 610)])
    assert sum(member_counts) < len(rows)


def test_lines_with_common_prefix_are_compared_without_materializing_pairs(
    spark, monkeypatch
):
    # Synthetic lines with a common prefix but low similarity, plus edited copies of some.
    lines = [f"{generate_text(0, 14)} {generate_text(n, 9)}" for n in range(1, 301)]
    rows = list(
        enumerate(
            lines
            + [replace_random_words(line, n) for n, line in enumerate(lines[::10])]
        )
    )
    original_write = session._write_and_reread
    row_counts = []
    matching = LineMatchConfig()

    def spy_write(*args):
        table = original_write(*args)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(session, "_write_and_reread", spy_write)
    duplicates = fuzzy_lines.repeated_lines(make_corpus(spark, rows), matching)
    assert_same_rows(duplicates.drop("text_hash"), [(n, [0]) for n in range(300, 330)])
    assert max(row_counts) <= len(rows) * (matching.tables + matching.blocks)


def test_tiling_pairs_lines_once_and_prunes_by_length(spark):
    rows = [(7, n, n % 4 > 0, 40 + n * 37 % 300) for n in range(400)]
    members = create_small_dataframe(
        spark, rows, "bucket long, node long, is_stray boolean, length int"
    )
    assignments = fuzzy_lines._assign_tiles_by_length(
        members, LineMatchConfig(part_lines=40)
    ).collect()
    tiles = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.node):
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (left.node, right.node)
        for tile in tiles.values()
        for left, right in combinations(tile, 2)
        if left.partner != right.partner or left.partner == left.stray_parts
    )
    for (_, left, left_is_stray, left_len), (
        _,
        right,
        right_is_stray,
        right_len,
    ) in combinations(rows, 2):
        if (left_is_stray or right_is_stray) and 100 * min(
            left_len, right_len
        ) >= 85 * max(left_len, right_len):
            assert pair_counts[left, right] == 1
    assert len(assignments) < len(rows) * assignments[0].stray_parts / 2


def test_each_pass_joins_only_the_texts_it_compares(spark, monkeypatch):
    texts = [(n, generate_text(n // 2, 30)[:100], 100) for n in range(200)]
    lines = create_small_dataframe(spark, texts, "node long, line string, length int")
    node_pairs = [(n, n + 1) for n in range(0, 200, 2)]
    pairs = create_small_dataframe(
        spark, node_pairs, "one long, other long"
    ).withColumn("length", F.lit(200))
    original_join = fuzzy_lines.join_lookup
    lookup_counts = []

    def spy_join(df, lookup, *args, **kwargs):
        lookup_counts.append(lookup.count())
        return original_join(df, lookup, *args, **kwargs)

    monkeypatch.setattr(fuzzy_lines, "join_lookup", spy_join)
    edges = fuzzy_lines._verified(
        pairs, lines, LineMatchConfig(), MultiPassRunner(10_000), through_table
    )
    assert_same_rows(edges, node_pairs)
    assert len(lookup_counts) > 2 and sum(lookup_counts) == 2 * len(texts)


def test_unicode_punctuation_separates_words(spark):
    texts = [
        "so, é 1",
        "“So” — é…1",
        "• so。é、1！",
        "so§é×1©",
        "so\x01é\x7f1",
        "— … •",
    ]
    lines = fuzzy_lines.extract_normalised_lines(make_corpus(spark, enumerate(texts)))
    assert_same_rows(lines.select("doc_id", "line"), [(n, "so é 1") for n in range(5)])


def test_similarity_threshold_is_exact_for_short_and_long_lines(spark):
    line = generate_text(1, 900)[:4000]
    pairs = [
        ("a" * 20, "a" * 17 + "bbb", True),
        ("a" * 20, "a" * 16 + "bbbb", False),
        (line, line[600:], True),
        (line, line[601:], False),
        (line, line[:2000] + "é" + line[2000:], True),
    ]
    df = create_small_dataframe(
        spark, pairs, "one string, other string, expected boolean"
    )
    result = df.select(
        fuzzy_lines.are_similar(F.col("one"), F.col("other")), "expected"
    )
    assert all(actual == expected for actual, expected in result.collect())


def test_unrelated_long_lines_are_rejected_without_computing_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        fuzzy_lines, "_distance", lambda left, *_: F.raise_error(left).cast("int")
    )
    pairs = [
        (generate_text(1, 9000)[:size], generate_text(2, 9000)[:size])
        for size in (500, 2000, 5000)
    ]
    cjk_line = "".join(chr(0x4E00 + n * n % 5003) for n in range(2000))
    df = create_small_dataframe(
        spark, [*pairs, (cjk_line, cjk_line[::-1])], "one string, other string"
    )
    result = df.select(fuzzy_lines.are_similar(F.col("one"), F.col("other")))
    assert_same_rows(result, [(False,)] * 4)


def test_lines_with_common_prefix_are_rejected_by_suffix_distance(spark, monkeypatch):
    original_distance = fuzzy_lines._distance

    def suffix_only_distance(left, right, max_edits):
        return original_distance(
            F.when(F.length(left) < 250, left).otherwise(F.raise_error(left)),
            right,
            max_edits,
        )

    monkeypatch.setattr(fuzzy_lines, "_distance", suffix_only_distance)
    lines = [
        generate_text(0, 200)[:750] + generate_text(n, 200)[:250] for n in range(1, 5)
    ]
    df = create_small_dataframe(
        spark, list(combinations(lines, 2)), "one string, other string"
    )
    is_similar = fuzzy_lines.are_similar(
        F.col("one"), F.col("other"), anchors_above=1000
    )
    assert_same_rows(df.select(is_similar), [(False,)] * 6)


def test_similarity_threshold_is_exact_for_suffix_edits(spark):
    # A synthetic line of 200 distinct characters, deliberately corrupted with 30 and 31 edits.
    line = "".join(chr(0x4E00 + n) for n in range(200))
    pairs = []
    for edits, suffix_len in product((30, 31), (0, 10, 25)):
        prefix, suffix = line[: 200 - suffix_len - edits], line[200 - suffix_len :]
        variants = [
            prefix + "𠀀" * substitutions + suffix for substitutions in (0, 15, edits)
        ]
        pairs += [
            (*pair, edits == 30)
            for variant in variants
            for pair in permutations([line, variant])
        ]
    df = create_small_dataframe(
        spark, pairs, "one string, other string, expected boolean"
    )
    result = df.select(
        fuzzy_lines.are_similar(F.col("one"), F.col("other")), "expected"
    )
    assert all(actual == expected for actual, expected in result.collect())


def test_lines_with_replaced_words_match_without_computing_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        fuzzy_lines, "_distance", lambda left, *_: F.raise_error(left).cast("int")
    )
    # Synthetic lines, deliberately corrupted for the test.
    pairs = [
        (generate_text(n, n), replace_random_words(generate_text(n, n), n, n // 15))
        for n in (15, 60, 900)
    ]
    df = create_small_dataframe(spark, pairs, "one string, other string")
    result = df.select(fuzzy_lines.are_similar(F.col("one"), F.col("other")))
    assert_same_rows(result, [(True,)] * 3)


def test_similarity_threshold_is_exact_for_replaced_words(spark):
    suffix_cases = [
        ("b", "ééé", 3),
        ("b", "éééé", 4),
        ("b c", "dd e", 3),
        ("b c", "d eee", 4),
    ]
    pairs = [
        (*pair, edits == 3)
        for *suffixes, edits in suffix_cases
        for pair in permutations(f"{'a' * 16} {suffix}" for suffix in suffixes)
    ]
    df = create_small_dataframe(
        spark, pairs, "one string, other string, expected boolean"
    )
    result = df.select(
        fuzzy_lines.are_similar(F.col("one"), F.col("other")), "expected"
    )
    assert all(actual == expected for actual, expected in result.collect())


def test_similarity_threshold_is_exact_for_long_lines_with_changed_or_shifted_ngrams(
    spark,
):
    # A synthetic line of 1,000 distinct characters, deliberately corrupted with 150 and 151 edits.
    line = "".join(chr(0x4E00 + n) for n in range(1000))
    pairs = []
    for edits, char in product((150, 151), "x𠀀"):
        variants = [
            re.sub("(...).", rf"\1{char}", line, count=edits),
            re.sub("(...).", r"\1", line, count=edits),
            char * (edits // 2) + line[: edits // 2 - edits],
            line[edits:],
        ]
        pairs += [
            (*pair, edits == 150)
            for variant in variants
            for pair in permutations([line, variant])
        ]
    df = create_small_dataframe(
        spark, pairs, "one string, other string, expected boolean"
    )
    result = df.select(
        fuzzy_lines.are_similar(F.col("one"), F.col("other")), "expected"
    )
    assert all(actual == expected for actual, expected in result.collect())


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (9, f"top\n{replace_random_words(LONG_TEXT, 1)}"),
        (10, "Hi, you!\n\n--\nhi you\r\n\n--\n数据 😀  ÜNÏ"),
    ]
    unchanged = [
        (row[0], [], row[1])
        for row in EDGE_CASE_ROWS
        if row != (None, generate_text(5))
    ]
    changed = [(None, [0], ""), (9, [1], "top"), (10, [3, 6], "Hi, you!\n\n--\n\n--")]
    assert_same_rows(
        deduplicate_lines(make_corpus(spark, EDGE_CASE_ROWS + extra_rows)),
        unchanged + changed,
    )


def test_drops_duplicates_from_document_with_many_lines(spark):
    separator_lines = "\n--" * 300_000
    docs = make_corpus(spark, [(1, f"Title\ntitle{separator_lines}"), (2, "TITLE\n ")])
    deduplicated = fuzzy_lines.drop_duplicate_lines(docs)
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, f"Title{separator_lines}")]
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_corpus(spark, [])).isEmpty()
