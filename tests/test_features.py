"""Test features and data splits on small time series that can be verified by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.etl.feature_table import append_new_features, get_feature_table
from blotter.ml.baselines import evaluate_baselines
from blotter.operators import features
from blotter.operators.features import HISTORY_FEATURES
from blotter.operators.splits import split_by_position
from blotter.plans import features_sql
from blotter.plans.features import recent_area_history
from blotter.schemas import AREA_COLUMN, DAILY_COUNTS, INCIDENTS
from blotter.session import create_small_dataframe
from blotter.sources import inputs
from tests.compare import assert_matches_sql, assert_same_rows

NEW_YEAR = date(2026, 1, 1)


@pytest.fixture
def counts(spark):
    daily_rows = [(NEW_YEAR + timedelta(n), 1, n + 1) for n in range(32)]
    sparse_rows = [
        (date(2026, 1, day), 2, 2 * n)
        for n, day in enumerate((1, 3, 4, 10, 20), start=1)
    ]
    alternate_day_rows = [(NEW_YEAR + timedelta(2 * n), 3, 101 + n) for n in range(31)]
    return create_small_dataframe(
        spark, daily_rows + sparse_rows + alternate_day_rows, DAILY_COUNTS
    )


def test_lags_and_rolling_averages_are_row_based_and_exclude_current_day(counts):
    assert_same_rows(
        features.add_features_and_label(counts).select(
            AREA_COLUMN, "date", *HISTORY_FEATURES
        ),
        [
            (1, date(2026, 1, 31), 30.0, 24.0, 1.0, 27.0, 15.5),
            (1, date(2026, 2, 1), 31.0, 25.0, 2.0, 28.0, 16.5),
            (3, date(2026, 3, 2), 130.0, 124.0, 101.0, 127.0, 115.5),
        ],
    )


@pytest.mark.parametrize(
    "folds",
    [[], [None], [0, None], [0, 0, 1, 2, None, None], [0, 0, 1, 1, 2, None, None]],
    ids=len,
)
def test_holdout_size_rounds_up_and_first_folds_get_remainder(spark, folds):
    counts_df = create_small_dataframe(
        spark, [(NEW_YEAR, 5 * n, 1) for n in range(len(folds))], DAILY_COUNTS
    )
    split = split_by_position(counts_df)
    assert [row.fold for row in split.rows.sort(AREA_COLUMN).collect()] == folds
    assert split.test_rows == folds.count(None)


def test_baselines_are_not_evaluated_on_single_feature_row(counts):
    split = split_by_position(
        features.add_features_and_label(counts.filter(F.col(AREA_COLUMN) == 3))
    )
    assert evaluate_baselines(split).isEmpty()


def test_recent_history_can_be_filtered_by_area(spark, awkward_dir):
    expected_sql = f"FROM ({features_sql.RECENT_HISTORY}) WHERE community_area = 43"
    assert_matches_sql(
        recent_area_history(spark, awkward_dir, area=43), expected_sql, awkward_dir
    )


def test_incremental_feature_table_matches_full_rebuild(spark, lake, awkward_dir):
    counts_df, incidents_df = inputs.read_stored_tables(spark, awkward_dir)
    files = set()
    for cutoff_date in (
        "2025-01-01",
        "2026-01-20",
        "2026-02-20",
        "2026-03-01",
        "2026-03-01",
    ):
        append_new_features(
            get_feature_table(lake),
            counts_df.filter(F.col("date") <= cutoff_date),
            incidents_df,
        )
        files, previous_files = set(get_feature_table(lake).read().inputFiles()), files
        assert previous_files <= files
    assert files == previous_files
    assert_matches_sql(
        get_feature_table(lake).read(), features_sql.TRAINING_ROWS, awkward_dir
    )
