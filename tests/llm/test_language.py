"""Test rank-order language profiles against a reference implementation and on held-out data."""

import zlib
from collections import Counter
from itertools import groupby

from blotter.llm import queries
from blotter.llm.language import identify_languages, learn_profiles
from tests.compare import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, make_corpus, generate_text


def get_top_ngrams(texts, profile_size):
    counts = Counter()
    for text in texts:
        words = [
            "".join(chars)
            for is_word, chars in groupby(text.lower(), str.isalpha)
            if is_word
        ]
        padded = "".join(f" {word}" for word in words) + "  "
        counts.update(
            padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def find_nearest_language(text, profiles, profile_size):
    doc_profile = get_top_ngrams([text], profile_size)

    def compute_distance(profile):
        rank_diffs = [
            abs(profile.index(ngram) - doc_profile.index(ngram))
            for ngram in doc_profile
            if ngram in profile
        ]
        return sum(rank_diffs) + profile_size * (len(doc_profile) - len(rank_diffs))

    min_distance, language = min(
        (compute_distance(profile), name) for name, profile in profiles.items()
    )
    return language, 1 - min_distance / (profile_size * len(doc_profile))


def test_scores_match_reference_out_of_place_distance(spark, sample_documents):
    rows = [(doc["doc_id"], doc["text"], doc["lang"]) for doc in sample_documents[:60]]
    rows += [(-n, "Zz yy.", "short") for n in range(1, 30)]
    profiles = {
        language: get_top_ngrams(
            [text for _, text, label in rows if label == language], 120
        )
        for language in {row[2] for row in rows}
    }
    docs = make_corpus(spark, rows)
    expected = [
        (doc_id, *find_nearest_language(text, profiles, 120))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(identify_languages(docs, learn_profiles(docs, 120)), expected)


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = queries.rank_order_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = {
        n: "seen" if zlib.crc32(str(n).encode()) % 5 else "hidden" for n in range(30)
    }
    rows = [(n, f"{label} words", label) for n, label in labels.items()]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.rank_order_languages(spark, str(tmp_path)).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "seen"),
        (False, "seen"),
    }


def test_handles_edge_case_rows_and_ties(spark):
    labelled_rows = [
        (20, generate_text(0), "b"),
        (21, generate_text(0), "a"),
        (22, "12 ?", "digits"),
        (23, None, "none"),
    ]
    docs = make_corpus(spark, EDGE_CASE_ROWS + labelled_rows)
    profiles = learn_profiles(docs)
    assert profiles.languages == ["a", "b"]
    expected = [
        (row[0], "und" if row[0] in (1, 2, 3, 22, 23) else "a")
        for row in EDGE_CASE_ROWS + labelled_rows
    ]
    assert_same_rows(identify_languages(docs, profiles).drop("score"), expected)
    assert identify_languages(make_corpus(spark, []), profiles).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    empty_profiles = learn_profiles(make_corpus(spark, []))
    assert_same_rows(
        identify_languages(make_corpus(spark, [(1, "word")]), empty_profiles),
        [(1, "und", 0.0)],
    )
