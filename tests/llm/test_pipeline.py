"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from blotter.session import create_small_dataframe, through_table
from tests.compare import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    generate_text,
)


def test_each_stage_produces_expected_output(spark, library, tmp_path):
    clean_rows = [
        (n, f"{generate_text(n)}\nShare this page.", "en", f"s{n % 10}")
        for n in range(100, 140)
    ]
    hot_source_rows = [(n, generate_text(n), "en", "hot") for n in range(200, 240)]
    uppercase_row = (300, generate_text(300).upper())
    duplicate_row = (301, clean_rows[0][1])
    rewrapped_row = (302, generate_text(101).replace(" ", "\n", 30), "en", "s1")
    docs = make_corpus(
        spark,
        [
            *clean_rows,
            *hot_source_rows,
            uppercase_row,
            duplicate_row,
            rewrapped_row,
            *EDGE_CASE_ROWS,
        ],
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = through_table(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in rows) for rows in results]
    assert id_counts[0] - id_counts[1] == Counter([300, 1, 2, 3, -7])
    assert id_counts[1] - id_counts[2] == Counter([301, None])
    assert [row.doc_id for row in results[2] if "Share this page" in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert id_counts[2] - id_counts[3] == Counter([302, 4])
    counts_before, counts_after = (
        Counter(row.source for row in rows) for rows in results[3:5]
    )
    assert set(counts_before - counts_after) == {"hot"} and counts_after["hot"] == 13
    expected = [(row.doc_id, library.encode(row.text)) for row in results[4]]
    assert_same_rows([(row.doc_id, row.ids) for row in results[5]], expected)


def test_near_duplicate_is_fully_removed_before_last_stage(spark, tmp_path):
    lines = [
        generate_text(n, size)
        for n, size in enumerate([15, 20, 25, 30, 35, 40, 30, 30])
    ]
    # Synthetic near-duplicate with one word changed in each of its first six lines.
    near_duplicate_lines = [
        replace_random_words(line, n) for n, line in enumerate(lines[:6])
    ] + lines[6:]
    docs = make_corpus(
        spark, [(1, "\n".join(lines)), (2, "\n".join(near_duplicate_lines))]
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = through_table(stage(spark, docs, str(tmp_path)))
        row_counts.append(docs.count())
    assert row_counts == [2, 1, 1, 1]
    assert_same_rows(docs.select("doc_id", "text"), [(1, "\n".join(lines))])


def test_quota_rounding_drops_no_documents_from_sources_below_cap(spark, tmp_path):
    source_sizes = {"hot": 60_001, "rare": 7} | {f"s{n}": 5_003 + n for n in range(8)}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    docs = create_small_dataframe(
        spark, list(enumerate(sources)), "doc_id long, source string"
    )
    mixed_rows = corpus_pipeline.mix_sources(
        spark, through_table(docs), str(tmp_path)
    ).collect()
    assert Counter(row.source for row in mixed_rows) == source_sizes | {"hot": 15_009}
    assert len({row.doc_id for row in mixed_rows}) == len(mixed_rows)


def test_downstream_stages_handle_null_and_empty_text(spark, tmp_path):
    docs = make_corpus(spark, [(1, None), (2, ""), (None, None)])
    row_counts = [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 3, 1, 3, 3]


def test_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
