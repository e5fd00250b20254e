"""Training feature table, updated incrementally as new days are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import features
from blotter.operators.panel import (
    compute_daily_rates,
    with_rates,
    filter_to_date_range,
)
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN
from blotter.session import cached
from blotter.sources.lake import Lake
from blotter.sources.table import VersionedTable, partition_by_month


def get_feature_table(lake: Lake) -> VersionedTable:
    """Return the lake's training feature table."""
    return lake.table("training_features", partition=partition_by_month("date"))


def _get_new_counts_with_lookback(counts: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the counts after each area's high-water mark, plus lookback rows for lag features."""
    high_water_marks = existing.groupBy(AREA_COLUMN).agg(
        F.max("date").alias("_covered")
    )
    joined = counts.join(high_water_marks, AREA_COLUMN, "left")
    is_processed = F.coalesce(F.col("date") <= F.col("_covered"), F.lit(False))
    lookback = features.get_latest_rows_per_area(
        joined.filter(is_processed), features.WARM_UP_ROWS
    )
    return joined.filter(~is_processed).unionByName(lookback).drop("_covered")


def append_new_features(
    table: VersionedTable, counts: DataFrame, incidents: DataFrame
) -> None:
    """Append feature rows for dates after each area's latest stored date.

    Existing rows are not recomputed, and incidents before the first new day are not read.
    Counts added or changed on or before an area's latest stored date require a rebuild instead.
    """
    if table.exists:
        counts = _get_new_counts_with_lookback(counts, table.read())
    with cached(features.add_features_and_label(counts)) as new_rows:
        feature_df = with_rates(
            new_rows, compute_daily_rates(filter_to_date_range(incidents, new_rows))
        )
        table.append(feature_df.select("date", *features.FEATURES, COUNT_COLUMN))
