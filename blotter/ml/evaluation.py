"""Diagnostics and backtests for the count model that go beyond the standard holdout evaluation."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import TooFewRowsError
from blotter.functions.arithmetic import has_multiple_values
from blotter.functions.metrics import METRIC_PLACES, mae, rmse
from blotter.ml.model import fit, predict, run_concurrently
from blotter.ml.settings import Hyperparameters
from blotter.operators import features
from blotter.operators.features import DEFAULT_HORIZON, FEATURES, HISTORY_FEATURES
from blotter.operators.panel import RATE_COLUMNS
from blotter.operators.splits import TrainTestSplit, split_by_position
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN
from blotter.session import materialize

BACKTEST_DAYS_BACK = (7, 14, 21)


def _errors_against_baseline(count_alias: str) -> list[Column]:
    """Build aggregates comparing ``prediction`` with a baseline: the mean of the last seven counts."""
    label = F.col(COUNT_COLUMN)
    prediction = F.col("prediction")
    return [
        F.count("*").alias(count_alias),
        F.sum(label).alias("actual_total"),
        mae(F.col("rolling_avg_7"), label).alias("baseline_mae"),
        mae(prediction, label).alias("mae"),
        rmse(prediction, label).alias("rmse"),
    ]


def describe_features(split: TrainTestSplit) -> DataFrame:
    """Compute the mean, stddev and label correlation of each history and rate feature per split."""
    value, label = F.col("value"), F.col(COUNT_COLUMN)
    correlation = F.covar_pop(value, label) / (
        F.stddev_pop(value) * F.stddev_pop(label)
    )
    return (
        split.rows.unpivot(
            ["split", COUNT_COLUMN],
            [*HISTORY_FEATURES, *RATE_COLUMNS],
            "feature",
            "value",
        )
        .groupBy("split", "feature")
        .agg(
            F.count("*").alias("feature_rows"),
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("stddev"),
            F.when(
                has_multiple_values(value) & has_multiple_values(label), correlation
            ).alias("correlation"),
        )
    )


def compute_feature_drift(training_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Measure the drift of each feature between the training and serving data.

    ``shift`` is the difference in means, in training standard deviations. ``outside_range`` counts
    serving values outside the training range, which trees treat like the nearest training value.
    """

    def unpivot_features(df: DataFrame) -> DataFrame:
        numeric_df = df.select(*(F.col(name).cast("double") for name in FEATURES))
        return numeric_df.unpivot([], FEATURES, "feature", "value")

    value = F.col("value")
    statistics = F.struct(
        F.avg(value).alias("mean"),
        F.when(has_multiple_values(value), F.stddev_pop(value)).alias("spread"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    stats_df = (
        unpivot_features(training_df)
        .groupBy("feature")
        .agg(statistics.alias("statistics"))
    )
    # Use a 15-entry lookup map; joining on the feature would shuffle all rows into just 15 tasks.
    lookup = stats_df.agg(F.map_from_entries(F.collect_list(F.struct("*")))).scalar()
    train_stats = F.col("seen")
    return (
        unpivot_features(serving_df)
        .withColumn("lookup", lookup)
        .withColumn("seen", F.try_element_at("lookup", "feature"))
        .groupBy("feature")
        .agg(
            F.max(train_stats.mean).alias("training_mean"),
            F.avg(value).alias("serving_mean"),
            (
                (F.avg(value) - F.max(train_stats.mean)) / F.max(train_stats.spread)
            ).alias("shift"),
            F.count("*").alias("serving_rows"),
            F.count_if(~value.between(train_stats.low, train_stats.high)).alias(
                "outside_range"
            ),
        )
    )


def evaluate_by_area(
    split: TrainTestSplit, setting: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Fit on the training set and report test errors and bias per area."""
    bias = F.avg(F.col("prediction") - F.col(COUNT_COLUMN)).alias("bias")
    predictions_df = predict(fit(split.train, setting), split.test)
    return predictions_df.groupBy(AREA_COLUMN).agg(
        *_errors_against_baseline("test_rows"), bias
    )


def compare_rate_variants(
    panel_df: DataFrame, setting: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Compare test errors using same-day rates, the previous row's rates, and no rates.

    Same-day rates are unavailable at forecast time, and their denominators leak the label. The gap
    between the variants shows how much accuracy is due to this target leakage.
    """
    lagged_rates = {
        f"previous_{rate}": F.lag(rate).over(features.area_window())
        for rate in RATE_COLUMNS
    }
    split = split_by_position(
        features.add_features_and_label(panel_df.withColumns(lagged_rates))
    )
    variants = {
        "same_day": ({}, FEATURES),
        "previous_row": (
            {rate: F.col(f"previous_{rate}") for rate in RATE_COLUMNS},
            FEATURES,
        ),
        "no_rates": (
            {rate: F.lit(None).cast("double") for rate in RATE_COLUMNS},
            [name for name in FEATURES if name not in RATE_COLUMNS],
        ),
    }

    def evaluate_variant(variant: str) -> DataFrame:
        rate_overrides, feature_columns = variants[variant]
        model = fit(split.train.withColumns(rate_overrides), setting, feature_columns)
        label = F.col(COUNT_COLUMN)
        prediction = F.col("prediction")
        return predict(model, split.test.withColumns(rate_overrides)).agg(
            F.lit(variant).alias("variant"),
            F.lit(split.train_rows).cast("long").alias("train_rows"),
            F.count("*").alias("test_rows"),
            F.avg("arrest_rate").alias("mean_arrest_rate"),
            F.round(mae(prediction, label), METRIC_PLACES).alias("mae"),
            F.round(rmse(prediction, label), METRIC_PLACES).alias("rmse"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(panel_df.sparkSession, evaluate_variant, variants),
    )


def backtest(
    panel_df: DataFrame,
    days_back: Sequence[int] = BACKTEST_DAYS_BACK,
    horizon: int = DEFAULT_HORIZON,
    setting: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Run a rolling-origin backtest, scoring each forecast step against the actual counts.

    The forecast origins are ``days_back`` days before the panel's latest date. Each origin's model
    and features use only data up to and including that origin.
    """
    panel_df = materialize(panel_df)
    [latest_date] = panel_df.agg(F.max("date")).first()
    if latest_date is None:
        raise TooFewRowsError("There are no counts to replay")

    def evaluate_origin(origin: date) -> DataFrame:
        history_df = panel_df.filter(F.col("date") <= origin)
        model = fit(materialize(features.build_training_rows(history_df)), setting)
        states_df = features.build_area_states(
            features.collect_area_histories(history_df), history_df
        )
        actuals_df = panel_df.select(
            AREA_COLUMN, COUNT_COLUMN, F.datediff("date", F.lit(origin)).alias("step")
        )
        test_df = (
            actuals_df.filter(F.col("step").between(1, horizon))
            .join(states_df.withColumn("last_date", F.lit(origin)), AREA_COLUMN)
            .transform(features.with_target_day)
        )
        return (
            predict(model, test_df)
            .withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
            .groupBy(F.lit(origin).alias("origin"), "step")
            .agg(*_errors_against_baseline("scored_rows"))
        )

    origins = [latest_date - timedelta(days=days) for days in days_back]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(panel_df.sparkSession, evaluate_origin, origins),
    )
