"""Test quality metrics against reference SQL, and policies and ablations against those metrics."""

import pytest

from blotter.errors import ConfigurationError
from blotter.llm import quality, queries, queries_sql
from blotter.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, make_corpus, generate_text, words

# Synthetic texts, each designed to fail exactly one quality rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": f"{generate_text(0, 30)} {generate_text(0, 30)}",
    "many_symbols": generate_text(0).replace(" ", "# ", 9),
    "repeated_lines": generate_text(0) + "".join(f"\n{w}." for w in "aaabacbbcca"),
    "mostly_capitals": generate_text(0).upper(),
    "few_letters": generate_text(0).replace(" ", "12345 "),
    "odd_word_length": generate_text(0).replace(" ", "abcdefghi "),
    "one_word_dominates": " spam ".join(words(0, 40)) + ".",
    "unfinished_lines": generate_text(0).rstrip("."),
    "very_long": generate_text(0, 100_001),
}


@pytest.fixture(scope="module")
def sample_ledger(spark, sample_dir):
    return queries.quality_ledger(spark, sample_dir)


def test_sample_corpus_matches_sql(sample_ledger, sample_dir):
    assert_matches_sql(sample_ledger, queries_sql.QUALITY_VERDICTS_SQL, sample_dir)


def test_edge_case_texts_match_sql(spark, tmp_path):
    texts = [
        None,
        "",
        "a a a a",
        "a b c\na b c d",
        "x\n x\nx\n \n \nx\r",
        "a b\x1cc\vd",
        "😀 <#>",
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.quality_ledger(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.QUALITY_VERDICTS_SQL, str(tmp_path))


def test_standard_policy_agrees_with_labels(spark, sample_ledger, sample_dir):
    labelled_df = sample_ledger.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    is_correct = [
        row.kept == bool(row.quality)
        for row in labelled_df.filter("NOT base_failed").collect()
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_each_rule_sets_a_distinct_bit(spark, tmp_path):
    docs = make_corpus(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(0, 50)])
    )
    evaluated_df = quality.apply_policy(
        quality.write_quality_metrics(docs, f"{tmp_path}/ledger"), STRICT_POLICY
    )
    expected = [(index, 1 << index, name, False) for index, name in enumerate(RULES)]
    actual_df = evaluated_df.select("doc_id", "failed_rules", "reasons", "kept")
    assert_same_rows(actual_df, [*expected, (len(RULES), 0, "", True)])


def test_ablation_matches_policy_with_rule_toggled(spark, sample_ledger, sample_dir):
    rows = sample_ledger.collect()

    def get_accepted(policy):
        return {
            (row.doc_id, row.n_words)
            for row in rows
            if not row.failed_rules & policy.mask
        }

    ablations = queries.quality_rule_ablations(spark, sample_dir).collect()
    assert sorted(row.rule for row in ablations) == sorted(RULES)
    for row in ablations:
        affected_docs = get_accepted(STANDARD_POLICY) ^ get_accepted(
            QualityPolicy(9, tuple({*STANDARD_POLICY.rules} ^ {row.rule}))
        )
        assert row.decided_documents == len(affected_docs)
        assert row.decided_words == sum(n_words for _, n_words in affected_docs)
        assert row.failing_documents == len(rows) - len(
            get_accepted(QualityPolicy(9, (row.rule,)))
        )
    comparison_df = quality.compare_policies(
        sample_ledger, BASE_POLICY, STANDARD_POLICY
    )
    transitions = {row[:2]: row.documents for row in comparison_df.collect()}
    assert (
        transitions[True, False]
        == len(get_accepted(BASE_POLICY) - get_accepted(STANDARD_POLICY))
        and (False, True) not in transitions
    )
    with pytest.raises(ConfigurationError):
        QualityPolicy(9, ("no_such_rule",))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows(spark, tmp_path, rows):
    docs = make_corpus(spark, rows + rows[:1])
    metrics_df = quality.write_quality_metrics(docs, f"{tmp_path}/ledger")
    assert metrics_df.count() == docs.count()
    accepted_rows = [row for row in rows if row[0] not in (1, 2, 3, -7)]
    assert_same_rows(
        quality.filter_accepted_documents(docs, metrics_df),
        make_corpus(spark, accepted_rows).collect(),
    )
