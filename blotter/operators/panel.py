"""Incident counts and flag rates per day and area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from blotter.functions.arithmetic import rounded_rate
from blotter.functions.dates import day_of
from blotter.operators.keys import anti_join_on_key
from blotter.schemas import AREA_COLUMN, BATCH_COLUMN, COUNT_COLUMN, DAY_AREA_KEY

FLAG_TOTAL_COLUMNS = ["incidents", "arrests", "domestics"]
RATE_COLUMNS = ["arrest_rate", "domestic_rate"]


def group_by_day_and_area(incidents_df: DataFrame, *extra_cols: str) -> GroupedData:
    """Group incidents by calendar day, area and any ``extra_cols``."""
    return incidents_df.groupBy(day_of("date").alias("date"), AREA_COLUMN, *extra_cols)


def filter_by_area(df: DataFrame, area: int | None) -> DataFrame:
    """Filter to one area, or return all rows if ``area`` is None."""
    return df if area is None else df.filter(F.col(AREA_COLUMN) == area)


def filter_to_date_range(incidents_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter incidents to the inclusive range of days spanned by ``reference_df``.

    The bounds are collected first so that the scan can skip files outside the range.
    """
    epoch_day = F.unix_date(day_of("date"))
    bounds = reference_df.agg(F.min(epoch_day), F.max(epoch_day) + 1).first()
    start, end = (
        F.date_from_unix_date(F.lit(bound)).cast("timestamp_ntz") for bound in bounds
    )
    return incidents_df.filter((F.col("date") >= start) & (F.col("date") < end))


def flag_total_exprs() -> list[Column]:
    """Return aggregates for ``incidents``, ``arrests`` and ``domestics``. Null flags are false."""
    return [
        F.count("*").alias("incidents"),
        F.count_if("arrest").alias("arrests"),
        F.count_if("domestic").alias("domestics"),
    ]


def flag_rate_exprs() -> dict[str, Column]:
    """Return arrest and domestic rate expressions over the ``flag_total_exprs`` columns."""
    return {
        "arrest_rate": rounded_rate(F.col("arrests"), F.col("incidents")),
        "domestic_rate": rounded_rate(F.col("domestics"), F.col("incidents")),
    }


def count_incidents(
    incidents_df: DataFrame, output_col: str = COUNT_COLUMN
) -> DataFrame:
    """Count incidents per day and area. Combinations without incidents have no row."""
    return group_by_day_and_area(incidents_df).agg(F.count("*").alias(output_col))


def recount(incidents_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    """Recompute incident counts for each day and area present in ``inserted_df``."""
    affected_keys_df = inserted_df.select(
        day_of("date").alias("date"), AREA_COLUMN
    ).distinct()
    counts_df = count_incidents(filter_to_date_range(incidents_df, inserted_df))
    return counts_df.join(affected_keys_df, DAY_AREA_KEY, "left_semi")


def compute_daily_rates(incidents_df: DataFrame) -> DataFrame:
    """Compute flag totals and rates for each day and area that has incidents."""
    return (
        group_by_day_and_area(incidents_df)
        .agg(*flag_total_exprs())
        .withColumns(flag_rate_exprs())
    )


def with_rates(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Left join the rates on day and area, defaulting to 0 where there were no incidents.

    ``rates_df`` is already aggregated, so high-volume areas do not skew the join.
    """
    return df.join(
        rates_df.select(*DAY_AREA_KEY, *RATE_COLUMNS), DAY_AREA_KEY, "left"
    ).fillna(0.0, RATE_COLUMNS)


def build_panel(counts_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Enrich the stored counts with arrest and domestic rates per day and area."""
    return with_rates(counts_df, compute_daily_rates(incidents_df))


def compute_batch_counts(silver_df: DataFrame) -> DataFrame:
    """Count rows per day, area and batch."""
    return group_by_day_and_area(silver_df, BATCH_COLUMN).agg(
        F.count("*").alias(COUNT_COLUMN)
    )


def get_new_counts(batch_counts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the earliest batch's count for each new key, as sequential insert-only loads would."""
    earliest_df = batch_counts_df.groupBy(*DAY_AREA_KEY).agg(
        F.min_by(COUNT_COLUMN, BATCH_COLUMN).alias(COUNT_COLUMN)
    )
    return anti_join_on_key(earliest_df, existing_df, DAY_AREA_KEY)
