"""Row numbers, ranks and running aggregates that avoid sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.arithmetic import floor_divide
from blotter.functions.dates import MICROS_PER_MINUTE, day_of, timestamp_ntz_literal
from blotter.operators.skew import join_lookup
from blotter.session import materialize


class NumberedRows(NamedTuple):
    """A DataFrame with a ``pos`` column, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Add ``pos``, a consecutive zero-based row index. ``order_by`` must define a total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Checkpointing pins
    the sampled range bounds, so global offsets can be computed from the partition sizes.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "pos": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("pos"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    total = 0
    for partition_id, min_pos, row_count in partition_stats:
        offsets[partition_id] = total - min_pos
        total += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return NumberedRows(
        partitioned_df.withColumn("pos", F.col("pos") + offset).drop("_range"), total
    )


def get_latest_rows(
    df: DataFrame, time_col: str, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows with a 1-based ``recency``; ``tiebreakers`` sort ascending.

    Hourly row counts determine a cutoff timestamp, so only the hours needed are sorted.
    """
    hourly_counts_df = df.groupBy(day_of(time_col), F.hour(time_col)).agg(
        F.min(time_col).alias("start"), F.count("*").alias("size")
    )
    cumulative_count = 0
    for hour in hourly_counts_df.orderBy(F.desc("start")).take(limit):
        cumulative_count += hour.size
        if cumulative_count >= limit:
            df = df.filter(F.col(time_col) >= timestamp_ntz_literal(hour.start))
            break
    numbered_df = number_rows(df, [F.desc(time_col), *tiebreakers]).rows.filter(
        F.col("pos") < limit
    )
    return numbered_df.withColumn("recency", (F.col("pos") + 1).cast("int")).drop("pos")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], count_col: str, *, unit: Sequence[str]
) -> DataFrame:
    """Add each ``unit``'s ``rank`` in its group by descending ``count_col``, and ``group_total``.

    Ties share a rank. The window runs over a group's distinct counts instead of its rows, which
    limits the partition size to roughly the square root of the group total.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*group_cols).orderBy(F.desc(count_col))
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = (
        df.groupBy(*group_cols, count_col)
        .agg(F.count("*").alias("_units"))
        .withColumn(
            "rank", F.coalesce(F.sum("_units").over(preceding_frame), F.lit(0)) + 1
        )
        .withColumn(
            "group_total", F.sum(F.col("_units") * F.col(count_col)).over(full_frame)
        )
        .drop("_units")
    )
    return join_lookup(df, ranks_df, [*group_cols, count_col], spread_by=unit)


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    micros_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add ``earlier_<column>``: a running sum, min or max over each key's strictly earlier rows.

    ``df`` must have one row per key and timestamp. Rows are bucketed by minute. The first window
    accumulates each key's per-minute subtotals, and its result is prepended to each bucket as a
    seed row, so the second window can be partitioned by key and minute.
    """
    df = df.withColumn("_minute", floor_divide(F.col(micros_col), MICROS_PER_MINUTE))
    bucket_cols = [*key_cols, "_minute"]
    preceding_minutes = (
        Window.partitionBy(*key_cols)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        df.groupBy(*bucket_cols)
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_minutes)
                for name, agg_func in aggregates.items()
            }
        )
    )
    preceding_rows = (
        Window.partitionBy(*bucket_cols)
        .orderBy(F.asc_nulls_first(micros_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_exprs = {
        f"earlier_{name}": agg_func(name).over(preceding_rows)
        for name, agg_func in aggregates.items()
    }
    return (
        df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(running_exprs)
        .filter(F.col(micros_col).isNotNull())
        .drop("_minute")
    )
