"""Jobs that build the daily panel per area and the model features derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.etl.feature_table import append_new_features, get_feature_table
from blotter.ml.evaluation import describe_features, compute_feature_drift
from blotter.ml.forecast import current_states
from blotter.ml.training import split_features
from blotter.operators import features, panel
from blotter.operators.features import DEFAULT_HORIZON, FEATURES, HISTORY_FEATURES
from blotter.operators.splits import split_by_position
from blotter.reports.trends import fill_gaps
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN, DAY_AREA_KEY
from blotter.sources import inputs
from blotter.sources.lake import Lake

DEFAULT_FIRST_NEW_DAY = date(2026, 2, 1)


def area_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily counts with arrest and domestic rates per day and area."""
    return panel.build_panel(*inputs.read_stored_tables(spark, data_dir))


def rebuild_panel_from_incidents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish counts and rates recomputed from incidents, ignoring counts fixed at first load."""
    panel_df = panel.compute_daily_rates(inputs.INCIDENTS.read(spark, data_dir))
    return Lake.at(spark, output_dir).publish("rebuilt_panel", panel_df)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 features and label for each count with at least 30 prior rows in its area."""
    return features.build_training_rows(area_day_panel(spark, data_dir))


def recent_area_history(
    spark: SparkSession, data_dir: str, *, area: int | None = None
) -> DataFrame:
    """Return the latest 60 panel rows for each area, or only ``area``, numbered oldest first."""
    counts_df, incidents_df = (
        panel.filter_by_area(df, area)
        for df in inputs.read_stored_tables(spark, data_dir)
    )
    history_index = F.row_number().over(features.area_window())
    recent_df = features.get_latest_rows_per_area(counts_df).withColumn(
        "history_index", history_index
    )
    return panel.build_panel(recent_df, incidents_df).select(
        AREA_COLUMN, "date", "history_index", COUNT_COLUMN, *panel.RATE_COLUMNS
    )


def serving_features(
    spark: SparkSession, data_dir: str, *, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build the 15 features for the ``horizon`` days after each area's latest count."""
    states_df = current_states(*inputs.read_stored_tables(spark, data_dir))
    return features.serving_rows(states_df, horizon).select("date", *FEATURES)


def ordered_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's position by area and date, train/test split and fold."""
    keys_df = features.drop_warm_up_rows(
        inputs.DAILY_COUNTS.read(spark, data_dir)
    ).select(AREA_COLUMN, "date")
    return split_by_position(keys_df).rows


def calendar_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and moving averages over calendar days, filling missing counts with 0."""
    return features.with_history_features(
        fill_gaps(inputs.DAILY_COUNTS.read(spark, data_dir))
    )


def append_new_feature_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new_day: date = DEFAULT_FIRST_NEW_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Append to the feature table and return its rows on or after ``first_new_day``.

    If the table does not exist, it is first initialized from the earlier days.
    """
    counts_df, incidents_df = inputs.read_stored_tables(spark, data_dir)
    is_new = F.col("date") >= first_new_day
    table = get_feature_table(Lake.at(spark, output_dir))
    if not table.exists:
        append_new_features(table, counts_df.filter(~is_new), incidents_df)
    append_new_features(table, counts_df, incidents_df)
    return (
        table.read()
        .filter(is_new)
        .select(*DAY_AREA_KEY, COUNT_COLUMN, *HISTORY_FEATURES, *panel.RATE_COLUMNS)
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history feature statistics and label correlations across train and test sets."""
    return describe_features(
        split_features(*inputs.read_stored_tables(spark, data_dir))
    )


def forecast_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per serving feature, including values outside the training range."""
    split = split_features(*inputs.read_stored_tables(spark, data_dir))
    return compute_feature_drift(split.train, serving_features(spark, data_dir))
