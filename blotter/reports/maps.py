"""Spatial aggregation of incidents on a square grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.arithmetic import is_finite
from blotter.functions.dates import day_of
from blotter.operators.components import CELL_KEY, cluster_cells
from blotter.operators.skew import join_lookup

CELL_SIZE_FEET = 1_000
MIN_HOTSPOT_CELL_INCIDENTS = 10


def assign_grid_cells(
    incidents: DataFrame, cell_size_feet: int = CELL_SIZE_FEET
) -> DataFrame:
    """Assign grid cells, dropping incidents with invalid coordinates or the (0, 0) placeholder."""
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    return incidents.filter(
        is_finite(x) & is_finite(y) & ((x != 0) | (y != 0))
    ).withColumns(
        {"cell_x": F.floor(x / cell_size_feet), "cell_y": F.floor(y / cell_size_feet)}
    )


def compute_grid_density(
    incidents: DataFrame, cell_size_feet: int = CELL_SIZE_FEET
) -> DataFrame:
    """Compute each cell's totals, active days, most frequent offence type and incident centroid.

    The first aggregation computes cell subtotals by type and by day, and the second combines them.
    """
    gridded = assign_grid_cells(incidents, cell_size_feet).withColumn(
        "day", day_of("date")
    )
    subtotals = gridded.groupingSets(
        [[*CELL_KEY, "primary_type"], [*CELL_KEY, "day"]],
        *CELL_KEY,
        "primary_type",
        "day",
    ).agg(
        F.count("*").alias("rows"),
        F.count_if("arrest").alias("arrests"),
        F.sum("x_coordinate").alias("x"),
        F.sum("y_coordinate").alias("y"),
    )
    is_type_subtotal = F.col("day").isNull()
    row_count, arrests, sum_x, sum_y = (
        F.sum(F.when(is_type_subtotal, F.col(name)))
        for name in ("rows", "arrests", "x", "y")
    )
    top_type = F.min(F.when(is_type_subtotal, F.struct(-F.col("rows"), "primary_type")))
    return subtotals.groupBy(*CELL_KEY).agg(
        row_count.alias("incidents"),
        arrests.alias("arrests"),
        F.count("day").alias("active_days"),
        top_type["primary_type"].alias("top_type"),
        (sum_x / row_count).alias("mean_x"),
        (sum_y / row_count).alias("mean_y"),
    )


def find_hotspots(
    incidents: DataFrame,
    cell_size_feet: int = CELL_SIZE_FEET,
    min_incidents: int = MIN_HOTSPOT_CELL_INCIDENTS,
) -> DataFrame:
    """Cluster adjacent dense cells and return each cell with its cluster's label and totals."""
    cells = (
        assign_grid_cells(incidents, cell_size_feet)
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("incidents"))
    )
    clustered = cluster_cells(cells.filter(F.col("incidents") >= min_incidents))
    totals = clustered.groupBy("cluster").agg(
        F.count("*").alias("hotspot_cells"),
        F.sum("incidents").alias("hotspot_incidents"),
    )
    return join_lookup(clustered, totals, ["cluster"], spread_by=CELL_KEY).select(
        *CELL_KEY,
        "incidents",
        F.col("cluster.x").alias("hotspot_x"),
        F.col("cluster.y").alias("hotspot_y"),
        "hotspot_cells",
        "hotspot_incidents",
    )
