"""Train/test splits of feature rows, without random shuffling."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordering import number_rows
from blotter.schemas import AREA_COLUMN
from blotter.session import materialize

HOLDOUT_DIVISOR = 5
NUM_FOLDS = 3


class TrainTestSplit(NamedTuple):
    """A checkpointed DataFrame with a ``split`` column, and its train and test row counts."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(F.col("split") == "test")


def _get_train_size(total: int) -> int:
    """Return the training set size for ``total`` items, rounding the holdout size up."""
    return total * (HOLDOUT_DIVISOR - 1) // HOLDOUT_DIVISOR


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def split_by_position(
    df: DataFrame,
    order_by: tuple[str, ...] = (AREA_COLUMN, "date"),
    num_folds: int = NUM_FOLDS,
) -> TrainTestSplit:
    """Hold out the last 20% of rows by ``order_by`` and split the rest into contiguous folds.

    Adds ``pos``, ``split`` and ``fold``. Remainder rows go to the earlier folds. With the default
    order, the test set contains the highest-numbered areas, not the latest dates.
    """
    numbered_df, total = number_rows(df, order_by)
    train_size = _get_train_size(total)
    fold_size, remainder = divmod(train_size, num_folds)
    pos = F.col("pos")
    fold = F.coalesce(
        *(
            F.when(pos < (n + 1) * fold_size + min(n + 1, remainder), n)
            for n in range(num_folds)
        )
    )
    split_df = numbered_df.withColumns(
        {"split": _split_label(pos < train_size), "fold": fold}
    )
    return TrainTestSplit(split_df, train_size, total - train_size)


def split_by_date(df: DataFrame) -> TrainTestSplit:
    """Hold out the latest 20% of distinct dates across all areas. Adds ``split``."""
    df = materialize(df)
    daily_counts = sorted(df.groupBy("date").count().collect())
    train_days = daily_counts[: _get_train_size(len(daily_counts))]
    test_days = daily_counts[_get_train_size(len(daily_counts)) :]
    is_train = F.col("date") <= train_days[-1].date if train_days else F.lit(False)
    return TrainTestSplit(
        df.withColumn("split", _split_label(is_train)),
        sum(row_count for _, row_count in train_days),
        sum(row_count for _, row_count in test_days),
    )
