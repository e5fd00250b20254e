"""Reports on stored incidents by type, time and location."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import timestamp_ntz_literal
from blotter.operators.ordering import get_latest_rows
from blotter.reports import breakdowns, dashboard, estimates, maps, repeats
from blotter.schedule import REQUEST_LIMITS
from blotter.schemas import AREA_COLUMN
from blotter.sources import inputs
from blotter.sources.lake import Lake

DEFAULT_AS_OF = datetime(2026, 3, 1, 6)


def newest_incidents(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the latest incidents per load mode, up to its request limit (50,000 or 10,000)."""
    incidents_df = inputs.INCIDENTS.read(spark, data_dir).select(
        "id", "date", AREA_COLUMN
    )
    ranked_dfs = [
        get_latest_rows(
            incidents_df.filter(
                mode.covers(F.col("date"), timestamp_ntz_literal(as_of))
            ),
            "date",
            ["id"],
            limit,
        ).select(F.lit(str(mode)).alias("mode"), "id", "recency", "date", AREA_COLUMN)
        for mode, limit in REQUEST_LIMITS.items()
    ]
    return reduce(DataFrame.unionByName, ranked_dfs)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the data for all dashboard tiles atomically to keep them consistent."""
    counts_df, incidents_df = inputs.read_stored_tables(spark, data_dir)
    tiles_df = dashboard.build_dashboard_tiles(incidents_df, counts_df)
    return Lake.at(spark, output_dir).publish("dashboard", tiles_df, partition="tile")


def incident_summary_cube(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a cube of totals and rates by month, offence type and location type."""
    cube_df = breakdowns.build_summary_cube(inputs.INCIDENTS.read(spark, data_dir))
    return Lake.at(spark, output_dir).publish("incident_summary", cube_df)


def district_beat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incidents and arrests by beat, district and overall, with shares and ranks."""
    return breakdowns.build_patrol_rollup(inputs.INCIDENTS.read(spark, data_dir))


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by day of week and hour for each offence type and season."""
    return breakdowns.build_weekly_heatmap(inputs.INCIDENTS.read(spark, data_dir))


def top_types_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's five most frequent offence types and their lift over the overall share."""
    return breakdowns.get_top_crime_types(inputs.INCIDENTS.read(spark, data_dir))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and most frequent offence type per 1,000-foot grid cell."""
    return maps.compute_grid_density(inputs.INCIDENTS.read(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with at least ten incidents each into hotspots."""
    return maps.find_hotspots(inputs.INCIDENTS.read(spark, data_dir))


def repeat_incidents_on_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, return its block's previous incident time and recent incident counts."""
    return repeats.compute_repeat_history(inputs.INCIDENTS.read(spark, data_dir))


def approx_distinct_cases_and_blocks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish sketches per day and offence type, then use them to estimate monthly cardinality."""
    sketches_df = estimates.daily_sketches(inputs.INCIDENTS.read(spark, data_dir))
    published_df = Lake.at(spark, output_dir).publish("daily_sketches", sketches_df)
    return estimates.estimate_distinct_by_month(published_df)


def approx_update_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate update delay quantiles to help size the lookback window for reloads."""
    return estimates.estimate_update_delay_quantiles(
        inputs.INCIDENTS.read(spark, data_dir)
    )


def approx_frequent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street blocks that account for at least 1 in 500 incidents with a non-null block."""
    return estimates.find_frequent_places(inputs.INCIDENTS.read(spark, data_dir))
