"""Baseline forecasts that the trained model should outperform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.metrics import rounded_metrics
from blotter.functions.series import mean_of, smooth
from blotter.operators import features
from blotter.operators.features import DEFAULT_HORIZON, HISTORY_FEATURES
from blotter.operators.splits import TrainTestSplit
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))
# Sums of squared errors within this tolerance are treated as ties.
SSE_TOLERANCE = 1e-6


def evaluate_baselines(split: TrainTestSplit) -> DataFrame:
    """Compute test errors for the lag, moving-average and training-mean baselines."""
    predictions_df = (
        split.test.withColumn(
            "train_mean", split.train.agg(F.avg(COUNT_COLUMN)).scalar()
        )
        .filter(F.lit(split.train_rows > 0))
        .unpivot(COUNT_COLUMN, [*HISTORY_FEATURES, "train_mean"], "predictor", "guess")
    )
    return predictions_df.groupBy("predictor").agg(
        F.count("*").alias("test_rows"),
        *rounded_metrics(F.col("guess"), F.col(COUNT_COLUMN))
    )


def moving_average_forecast(
    counts_df: DataFrame, horizon: int = DEFAULT_HORIZON, window_size: int = 7
) -> DataFrame:
    """Forecast each area recursively, appending the mean of its last ``window_size`` values per step."""
    extended_series = F.aggregate(
        F.array_repeat(F.lit(0), horizon),
        F.col("series"),
        lambda series, _: F.array_prepend(
            series, mean_of(F.slice(series, 1, window_size))
        ),
    )
    return (
        features.area_series(features.collect_area_histories(counts_df))
        .withColumn("series", extended_series)
        .select("*", features.explode_forecast_steps(horizon))
        .select(
            AREA_COLUMN,
            "step",
            F.date_add("last_date", F.col("step")).alias("date"),
            F.col("series")[horizon - F.col("step")].alias("predicted_crimes"),
        )
    )


def fit_exponential_smoothing(
    counts_df: DataFrame, factors: tuple[float, ...] = SMOOTHING_FACTORS
) -> DataFrame:
    """Fit exponential smoothing per area, selecting the factor with the lowest in-sample SSE.

    Ties go to the smallest factor. An area has at most one count per day, so its entire series
    fits in a single row.
    """
    series = F.sort_array(F.collect_list(F.struct("date", COUNT_COLUMN)), False)[
        COUNT_COLUMN
    ]
    alphas = F.lit(sorted(factors))
    fits = F.transform(
        alphas, lambda alpha: smooth(F.col("series"), alpha).withField("alpha", alpha)
    )
    sse_threshold = F.array_min("fits.sse") + SSE_TOLERANCE
    return (
        counts_df.groupBy(AREA_COLUMN)
        .agg(
            F.count("*").alias("history_rows"),
            series.cast("array<double>").alias("series"),
        )
        .withColumn("fits", fits)
        .withColumn(
            "best", F.filter("fits", lambda fit: fit["sse"] <= sse_threshold)[0]
        )
        .select(AREA_COLUMN, "history_rows", "best.alpha", "best.sse", "best.level")
    )
