"""Test the source mixing schedule against a slot-by-slot simulation."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from blotter.errors import ConfigurationError
from blotter.llm import mixing, queries
from tests.llm.documents import EDGE_CASE_ROWS, make_corpus


def make_corpus_by_source(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_corpus(
        spark, [(doc_id, "", None, source) for doc_id, source in enumerate(sources)]
    )


def collect_by_position(schedule_df):
    return schedule_df.orderBy("position").collect()


def earliest_deadline_first(shares, num_slots):
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            name
            for name in shares
            if math.floor(block_counts[name] / shares[name]) <= slot
        ]
        next_source = min(
            released,
            key=lambda name: (math.ceil((block_counts[name] + 1) / shares[name]), name),
        )
        block_counts[next_source] += 1
        yield next_source


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 2},
        {"a": 1, "b": 1, "c": 1},
        # Sorting by deadline alone would let the large source run several blocks ahead here.
        {"large": 37} | {f"small{n}": 2 + n % 2 for n in range(12)},
    ],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, weights):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    docs = make_corpus_by_source(spark, dict.fromkeys(weights, 25))
    schedule = collect_by_position(
        mixing.build_schedule(docs, weights, 600, block_docs=3)
    )
    assert [row.position for row in schedule] == list(range(600))
    expected = list(earliest_deadline_first(shares, 200))
    assert [row.source for row in schedule] == [
        source for source in expected for _ in range(3)
    ]
    block_counts = Counter()
    for num_slots, row in enumerate(schedule[::3], start=1):
        assert (
            row.block == block_counts[row.source]
            and row.release <= row.slot < row.deadline
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[name] - num_slots * share) < 1
            for name, share in shares.items()
        )


def test_upsamples_small_source_evenly_and_downsamples_large_source(spark, as_if_large):
    docs = make_corpus_by_source(spark, {"hot": 90, "rare": 4, "unweighted": 6})
    schedule_df = mixing.build_schedule(
        docs, {"hot": 0.5, "rare": 0.5, "absent": 9}, block_docs=2
    )
    doc_counts = Counter((row.source, row.doc_id) for row in schedule_df.collect())
    assert sorted(n for (source, _), n in doc_counts.items() if source == "rare") == [
        12,
        12,
        13,
        13,
    ]
    assert [n for (source, _), n in doc_counts.items() if source == "hot"] == [1] * 50
    unscheduled_counts = Counter(
        row.source
        for row in mixing.get_unscheduled_documents(docs, schedule_df).collect()
    )
    assert unscheduled_counts == {"hot": 40, "unweighted": 6}
    first_epoch_ids = [
        row.doc_id for row in collect_by_position(schedule_df) if row.epoch == 0
    ]
    assert [
        row.doc_id for row in mixing.get_first_epoch(docs, schedule_df).collect()
    ] == first_epoch_ids


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus_by_source(spark, {"a": 30, "b": 30})
    weights = {"a": 2, "b": 1}
    schedule = collect_by_position(mixing.build_schedule(docs, weights))
    assert (
        collect_by_position(mixing.build_schedule(docs.repartition(7), weights))
        == schedule
    )
    assert collect_by_position(mixing.build_schedule(docs, weights, seed=1)) != schedule


def test_quotas_are_exact_when_period_length_allows():
    weights = {"a": 0.5, "b": 1 / 3, "c": 1 / 6, "d": 0}
    assert mixing.compute_source_quotas(weights) == {"a": 3, "b": 2, "c": 1}
    assert mixing.compute_source_quotas({"a": 1, "b": 1e-9}) == {
        "a": mixing.MAX_PERIOD_LENGTH,
        "b": 1,
    }
    assert mixing.cap_source_sizes({"a": 900, "b": 60, "c": 40}, 0.4) == {
        "a": 400,
        "b": 60,
        "c": 40,
    }
    with pytest.raises(ConfigurationError):
        mixing.compute_source_quotas({"a": -1})


def test_every_sample_document_is_scheduled_or_reported_as_unscheduled(
    spark, sample_dir, sample_documents
):
    rows = queries.pfair_source_mix(spark, sample_dir).collect()
    assert {row.doc_id for row in rows} == {doc["doc_id"] for doc in sample_documents}
    positions = sorted(row.position for row in rows if row.position is not None)
    assert positions == list(range(len(sample_documents)))


def test_handles_edge_case_rows(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    schedule_df = mixing.build_schedule(
        docs, mixing.compute_temperature_weights(mixing.count_by_source(docs))
    )
    assert Counter(
        (row.doc_id, row.source) for row in schedule_df.collect()
    ) == Counter((doc_id, "") for doc_id in dict(EDGE_CASE_ROWS))
    assert Counter(mixing.get_first_epoch(docs, schedule_df).collect()) == Counter(
        docs.collect()
    )
    assert mixing.build_schedule(docs, {}).isEmpty()
    assert mixing.build_schedule(make_corpus(spark, []), {"a": 1}, 10).isEmpty()
