"""Test count model tuning, training and evaluation using held-out data."""

from dataclasses import asdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.ml import evaluation, model
from blotter.ml.model import fit
from blotter.ml.settings import SEARCH_SPACE, Hyperparameters, sample_hyperparameters
from blotter.operators.features import FEATURES
from blotter.plans import models_sql
from blotter.plans.features import area_day_panel
from blotter.schemas import COUNT_COLUMN
from tests.compare import assert_same_rows, run_sql

SMALL_MODEL_SETTING = Hyperparameters(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def baseline_mae(sample_dir):
    [(_, _, mae)] = run_sql(models_sql.SIZES_AND_BASELINE, sample_dir)[1]
    return mae


def test_samples_thirty_distinct_hyperparameter_sets_deterministically():
    param_sets = sample_hyperparameters()
    assert len(set(param_sets)) == 30 and param_sets == sample_hyperparameters()
    assert all(
        value in SEARCH_SPACE[name]
        for params in param_sets
        for name, value in asdict(params).items()
    )


def test_backtest_does_not_leak_data_after_forecast_origin(spark, sample_dir):
    panel_df = area_day_panel(spark, sample_dir)
    step_two_date = panel_df.agg(F.max("date")).first()[0] - timedelta(days=5)
    is_perturbed = (F.col("date") >= step_two_date - timedelta(days=1)) & (
        F.col("date") != step_two_date
    )
    perturbed_columns = {
        c: F.when(is_perturbed, 99).otherwise(F.col(c))
        for c in (COUNT_COLUMN, "arrest_rate")
    }
    original_result, perturbed_result = (
        evaluation.backtest(df, [7], setting=SMALL_MODEL_SETTING)
        .filter("step = 2")
        .collect()
        for df in (panel_df, panel_df.withColumns(perturbed_columns))
    )
    assert len(original_result) == 1
    assert_same_rows(original_result, perturbed_result)
