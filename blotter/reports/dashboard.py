"""The dashboard dataset: a single table whose ``tile`` column identifies each chart's rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.arithmetic import is_finite
from blotter.functions.dates import day_of, month_start
from blotter.operators.panel import (
    FLAG_TOTAL_COLUMNS,
    flag_rate_exprs,
    flag_total_exprs,
)
from blotter.schemas import AREA_COLUMN, COUNT_COLUMN

# Grouping columns for each chart.
TILE_GROUPING_SETS = {
    "headline": (),
    "daily_trend": ("date",),
    "monthly_trend": ("month",),
    "area_map": (AREA_COLUMN,),
    "area_by_month": (AREA_COLUMN, "month"),
    "offence_types": ("primary_type",),
    "offence_types_by_month": ("primary_type", "month"),
    "kinds_of_place": ("location_description",),
    "districts": ("district",),
    "hours_of_week": ("day_of_week", "hour"),
}


def _get_dimensions(tiles: Mapping[str, tuple[str, ...]]) -> list[str]:
    return list(
        dict.fromkeys(name for grouping_set in tiles.values() for name in grouping_set)
    )


DIMENSIONS = _get_dimensions(TILE_GROUPING_SETS)


def _aggregate_tiles(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``df`` in a single pass for every tile whose dimension columns it contains."""
    tiles = {
        tile: columns
        for tile, columns in TILE_GROUPING_SETS.items()
        if set(columns) <= set(df.columns)
    }
    dimensions = _get_dimensions(tiles)

    def get_grouping_id(columns: tuple[str, ...]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in columns
        )

    tile_name = F.coalesce(
        *(
            F.when(F.grouping_id() == get_grouping_id(columns), name)
            for name, columns in tiles.items()
        )
    )
    grouped = df.groupingSets(
        [list(columns) for columns in tiles.values()], *dimensions
    )
    return grouped.agg(tile_name.alias("tile"), *measures)


def build_dashboard_tiles(incidents: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute totals, rates and mean coordinates per tile, leaving unused dimensions null.

    Tiles by time and area also include ``counted_incidents``, the sum of the stored daily counts,
    so a chart can show where those counts are stale relative to the incidents.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_coordinates = (
        is_finite(latitude)
        & is_finite(longitude)
        & ((latitude != 0) | (longitude != 0))
    )
    with_date_parts = incidents.withColumns(
        {
            "month": month_start("date"),
            "day_of_week": F.weekday(day_of("date")),
            "hour": F.hour("date"),
            "date": day_of("date"),
        }
    )
    incident_tiles = _aggregate_tiles(
        with_date_parts,
        *flag_total_exprs(),
        F.avg(F.when(has_coordinates, latitude)).alias("latitude"),
        F.avg(F.when(has_coordinates, longitude)).alias("longitude"),
    )
    count_tiles = _aggregate_tiles(
        counts.withColumn("month", month_start("date")),
        F.sum(COUNT_COLUMN).alias("counted_incidents"),
    )
    return (
        incident_tiles.unionByName(count_tiles, allowMissingColumns=True)
        .groupBy("tile", *DIMENSIONS)
        .agg(
            *(F.max(name).alias(name) for name in FLAG_TOTAL_COLUMNS),
            *(
                F.max(name).alias(name)
                for name in ("counted_incidents", "latitude", "longitude")
            ),
        )
        .withColumns(flag_rate_exprs())
        .fillna(0, FLAG_TOTAL_COLUMNS)
    )
