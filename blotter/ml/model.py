"""Train, save and load the MLlib count model."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from blotter.errors import MissingModelError, TooFewRowsError
from blotter.functions.metrics import METRIC_PLACES
from blotter.ml.settings import MAX_BINS, SEED, Hyperparameters
from blotter.operators.features import FEATURES, WARM_UP_ROWS
from blotter.schemas import COUNT_COLUMN, DAY_AREA_KEY
from blotter.session import materialize, create_small_dataframe
from blotter.sources.versions import VersionLog

CONCURRENT_FITS = 12
# Each level of each tree scans the data, so the overhead of tiny tasks outweighs their parallelism.
# Rows per task scale with the square root of the row count, between these two bounds.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_num_partitions(num_rows: int) -> int:
    """Return the training partition count. It affects sampling, so it is independent of the cluster."""
    return math.ceil(
        max(math.sqrt(num_rows / MIN_ROWS_PER_TASK), num_rows / MAX_ROWS_PER_TASK)
    )


class TrainingSet(NamedTuple):
    """Labelled feature vectors that can be reused across fits."""

    assembler: VectorAssembler
    vectors: DataFrame

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] = tuple(FEATURES)) -> Self:
        """Build a training set from feature rows. The input is read twice.

        Rows are repartitioned by key and checkpointed, so the model does not depend on the input
        partitioning or order, and a retried task draws the same sample.
        """
        if not (num_rows := df.count()):
            raise TooFewRowsError(
                f"Nothing to fit: an area needs over {WARM_UP_ROWS} counted days"
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        partitioned_df = df.repartition(get_num_partitions(num_rows), *DAY_AREA_KEY)
        vectors_df = assembler.transform(
            partitioned_df.sortWithinPartitions(*DAY_AREA_KEY)
        )
        return cls(assembler, materialize(vectors_df.select(COUNT_COLUMN, "features")))

    def fit(self, params: Hyperparameters) -> PipelineModel:
        """Fit gradient-boosted trees with squared-error loss."""
        regressor = GBTRegressor(
            labelCol=COUNT_COLUMN,
            lossType="squared",
            maxIter=params.trees,
            # MLlib fits each tree to twice the residuals.
            stepSize=params.learning_rate / 2,
            maxDepth=params.max_depth,
            subsamplingRate=params.row_share,
            featureSubsetStrategy=str(float(params.feature_share)),
            minInstancesPerNode=params.min_leaf_rows,
            maxBins=MAX_BINS,
            seed=SEED,
        )
        return PipelineModel([self.assembler, regressor.fit(self.vectors)])


def fit(
    df: DataFrame,
    params: Hyperparameters = Hyperparameters(),
    features: Sequence[str] = tuple(FEATURES),
) -> PipelineModel:
    """Fit a single model on feature rows."""
    return TrainingSet.of(df, features).fit(params)


def get_hyperparameters(model: PipelineModel) -> Hyperparameters:
    """Return the hyperparameters a model was trained with."""
    gbt_model = model.stages[-1]
    return Hyperparameters(
        trees=gbt_model.getNumTrees,
        learning_rate=gbt_model.getStepSize() * 2,
        max_depth=gbt_model.getMaxDepth(),
        row_share=gbt_model.getSubsamplingRate(),
        feature_share=float(gbt_model.getFeatureSubsetStrategy()),
        min_leaf_rows=gbt_model.getMinInstancesPerNode(),
    )


def predict(
    model: PipelineModel, df: DataFrame, output_column: str = "prediction"
) -> DataFrame:
    """Add a column of raw predictions, without rounding or clamping."""
    gbt_model = model.stages[-1]
    return model.transform(df, {gbt_model.predictionCol: output_column}).drop(
        gbt_model.getFeaturesCol()
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_FITS,
) -> list[Result]:
    """Run fits in a thread pool, since a single fit leaves executors idle between passes."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by normalized split gain. Ties keep the model's feature order."""
    assembler, gbt_model = model.stages
    importances = [
        round(float(value), METRIC_PLACES)
        for value in gbt_model.featureImportances.toArray()
    ]
    ranked = sorted(
        zip(assembler.getInputCols(), importances, strict=True),
        key=lambda pair: -pair[1],
    )
    return create_small_dataframe(
        spark,
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been saved at ``path``."""
    return VersionLog(spark, path).latest() > 0


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish a new model version at ``path``. The previous one is served until the save completes."""
    folder = uuid.uuid4().hex
    model.save(f"{path}/{folder}")
    version_log = VersionLog(spark, path)
    version_log.publish(version_log.latest() + 1, {"folder": folder})


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``, including its feature order."""
    version_log = VersionLog(spark, path)
    if not (latest_version := version_log.latest()):
        raise MissingModelError(f"No model has been saved at {path}")
    return PipelineModel.load(f"{path}/{version_log.read(latest_version)['folder']}")
