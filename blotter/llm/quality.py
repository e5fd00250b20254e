"""Document quality rules, with failures stored as a bitmask.

Texts are scanned once to persist their metrics and failed rules. Policy evaluation, policy
comparison and single-rule ablation are then bitwise operations on that small table.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.llm.batches import all_characters, code_points, map_texts
from blotter.llm.corpus import DOC_KEY, doc_key_columns, sanitised_text, join_decisions

# The characters that are common in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"')”»。！？")

# Failure condition per rule. Order determines its bit in stored tables, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "very_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ConfigurationError(f"Unknown quality rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failed_rules`` bitmask restricted to this policy's rules."""
        return F.col("failed_rules").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "mostly_capitals",
        "few_letters",
        "odd_word_length",
        "one_word_dominates",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "unfinished_lines", "very_long")
)


class QualityMetrics(NamedTuple):
    """Inputs to the quality rules. Words are split on ASCII whitespace; blank lines are ignored.

    Attributes:
        word_chars: Code points in words.
        n_dup_lines: Lines that duplicate an earlier line.
        n_repeat_words: Words covered by any trigram that occurs more than once.
        n_finished_lines: Lines that end with terminal punctuation.
        n_top_word: Occurrences of the most frequent word.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_finished_lines: int
    n_letters: int
    n_capitals: int
    n_top_word: int


_OTHER, _BLANK, _SYMBOL, _CAPITAL, _OTHER_LETTER = _KINDS = range(5)


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    letter_classes = np.where(np.char.isupper(characters), _CAPITAL, _OTHER_LETTER)
    char_classes = np.where(np.char.isalpha(characters), letter_classes, _OTHER).astype(
        np.uint8
    )
    char_classes[code_points(" \t\n\v\f\r")] = _BLANK
    char_classes[code_points(SYMBOLS)] = _SYMBOL
    return char_classes


def _count_repeated_phrase_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(min(3, current - previous) for previous, current in pairwise(starts))


def _compute_metrics(text: str) -> QualityMetrics:
    utf8 = text.encode()
    words = utf8.split()
    lines = [line for line in utf8.split(b"\n") if line.strip()]
    class_counts = np.bincount(
        _build_char_class_table()[code_points(text)], minlength=len(_KINDS)
    ).tolist()
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(text) - class_counts[_BLANK],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_phrase_words(words),
        n_lines=len(lines),
        n_finished_lines=sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines),
        n_letters=class_counts[_CAPITAL] + class_counts[_OTHER_LETTER],
        n_capitals=class_counts[_CAPITAL],
        n_top_word=max(Counter(words).values(), default=0),
    )


def _compute_batch_metrics(batch: pa.RecordBatch) -> dict:
    columns = zip(*map(_compute_metrics, batch["text"].to_pylist()))
    return {name: batch[name] for name in DOC_KEY} | dict(
        zip(QualityMetrics._fields, columns)
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write and return each row's ``QualityMetrics`` and its ``failed_rules`` bitmask.

    Each row is evaluated independently and in full, so null ids and duplicate rows are preserved,
    and empty input gives empty output. A null or empty text has all-zero metrics and fails
    ``too_short``.
    """
    schema = ", ".join(f"{name} long" for name in [*DOC_KEY, *QualityMetrics._fields])
    failure_mask = sum(
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    metrics = map_texts(
        docs.select(*doc_key_columns(), sanitised_text()),
        _compute_batch_metrics,
        schema,
    )
    metrics.withColumn("failed_rules", failure_mask.cast("long")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _rule_names(mask: Column) -> Column:
    return F.concat_ws(
        ",", *(F.when(mask.bitwiseAND(RULE_BITS[name]) != 0, name) for name in RULES)
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy_version``, a ``kept`` flag and any rejection ``reasons`` to each row."""
    return metrics.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.violations() == 0,
            "reasons": _rule_names(policy.violations()),
        }
    )


def filter_accepted_documents(
    docs: DataFrame, metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that the policy does not reject, preserving all columns."""
    rejected = (
        metrics.filter(policy.violations() != 0)
        .select(*DOC_KEY, "failed_rules")
        .distinct()
    )
    return (
        join_decisions(docs, rejected)
        .filter(F.col("failed_rules").isNull())
        .select("doc.*")
    )


def _aggregate_by_failed_rules(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of adding each individual rule to the policy or removing it.

    ``failing_documents`` counts all documents that fail the rule. ``decided_documents`` and
    ``decided_words`` cover those that fail no other rule in the policy, so this rule alone
    determines whether they are kept. ``always_with`` lists the rules that fail whenever this one
    does, any of which makes it redundant. Empty input gives empty output.
    """
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(RULE_BITS[name]).alias("bit"))
        for name in RULES
    ]
    other_rules_mask = F.bitwise_not("bit")
    fails_rule = F.col("failed_rules").bitwiseAND(F.col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.violations().bitwiseAND(other_rules_mask) == 0
    )
    co_failure_mask = F.bit_and(
        F.when(fails_rule, F.col("failed_rules").bitwiseAND(other_rules_mask))
    )
    return (
        _aggregate_by_failed_rules(metrics)
        .select("*", F.inline(F.array(*rules)))
        .groupBy("rule", (F.col("bit").bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                "failing_documents"
            ),
            F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                "decided_documents"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            _rule_names(co_failure_mask).alias("always_with"),
        )
    )


def compare_policies(
    metrics: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each combination of the two policies' outcomes."""
    policies_by_column = {"kept_before": before, "kept_after": after}
    return (
        _aggregate_by_failed_rules(metrics)
        .groupBy(
            *(
                (policy.violations() == 0).alias(name)
                for name, policy in policies_by_column.items()
            )
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )
