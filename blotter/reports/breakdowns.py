"""Incident totals by time, offence type, location type and patrol unit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import day_of, month_start, season
from blotter.operators.ordering import with_rank
from blotter.operators.panel import (
    FLAG_TOTAL_COLUMNS,
    RATE_COLUMNS,
    flag_rate_exprs,
    flag_total_exprs,
)
from blotter.operators.skew import join_lookup
from blotter.schemas import AREA_COLUMN
from blotter.session import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
CUBE_DIMENSIONS = ["month", "primary_type", "location_description"]


def build_summary_cube(incidents: DataFrame) -> DataFrame:
    """Build a cube of totals, distinct cases and rates by month, offence type and location type.

    ``level`` is the grouping ID, with one bit per rolled-up dimension: 4 for month, 2 for offence
    type and 1 for location type. It distinguishes subtotals from groups with a null location type.

    Nearly all cases belong to a single cell at the finest grain, so their counts are additive.
    Only multi-cell cases are expanded across the eight grouping sets for a distinct count.
    """
    total_exprs = [F.sum(name).alias(name) for name in FLAG_TOTAL_COLUMNS]
    case_number = F.col("case_number")
    is_multi_cell = F.col("cells") > 1
    return (
        incidents.withColumn("month", month_start("date"))
        .groupBy(case_number, *CUBE_DIMENSIONS)
        .agg(*flag_total_exprs())
        .withColumn("cells", F.count("*").over(Window.partitionBy(case_number)))
        .groupBy(
            *CUBE_DIMENSIONS, F.when(is_multi_cell, case_number).alias("spread_case")
        )
        .agg(
            *total_exprs,
            F.count(F.when(~is_multi_cell, case_number)).alias("own_cases"),
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            (F.sum("own_cases") + F.count_distinct("spread_case")).alias("cases"),
            *total_exprs,
        )
        .withColumns(flag_rate_exprs())
        .select("level", *CUBE_DIMENSIONS, "incidents", "cases", *RATE_COLUMNS)
    )


def build_patrol_rollup(incidents: DataFrame) -> DataFrame:
    """Roll up beat, district and overall totals, with each unit's share and rank in its parent."""
    level = F.lit(["beat", "district", "all"])[
        F.grouping("district") + F.grouping("beat")
    ]
    unit_totals = (
        incidents.rollup("district", "beat")
        .agg(level.alias("level"), *flag_total_exprs())
        .withColumn("parent", F.when(F.col("level") == "beat", F.col("district")))
        .drop("domestics")
    )
    return with_rank(
        unit_totals, ["level", "parent"], "incidents", unit=["district", "beat"]
    ).select(
        "level",
        "district",
        "beat",
        "incidents",
        "arrests",
        (F.col("incidents") / F.col("group_total")).alias("share_of_parent"),
        F.col("rank").alias("rank_in_parent"),
    )


def build_weekly_heatmap(incidents: DataFrame) -> DataFrame:
    """Return incident counts and shares for all 168 hours of the week, per type and season."""
    day, hour_of_week = day_of("date"), F.col("slot")
    hourly_counts = incidents.groupBy(
        "primary_type",
        season(day).alias("season"),
        (F.weekday(day) * HOURS_PER_DAY + F.hour("date")).alias("slot"),
    ).count()
    weekly_profiles = hourly_counts.groupBy("primary_type", "season").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("by_slot"),
        F.sum("count").alias("total"),
    )
    incident_count = F.coalesce(F.try_element_at("by_slot", hour_of_week), F.lit(0))
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    return weekly_profiles.withColumn("slot", all_hours).select(
        "primary_type",
        "season",
        F.floor(hour_of_week / HOURS_PER_DAY).cast("int").alias("day_of_week"),
        (hour_of_week % HOURS_PER_DAY).alias("hour"),
        incident_count.alias("incidents"),
        (incident_count / F.col("total")).alias("share"),
    )


def get_top_crime_types(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each area's top offence types with their share and lift over the overall share."""
    count_expr = F.count("*").alias("incidents")
    area_type_counts = materialize(
        incidents.groupBy(AREA_COLUMN, "primary_type").agg(count_expr)
    )
    rank_window = Window.partitionBy(AREA_COLUMN).orderBy(
        F.desc("incidents"), "primary_type"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_types = area_type_counts.select(
        "*",
        F.row_number().over(rank_window).alias("type_rank"),
        (F.col("incidents") / F.sum("incidents").over(total_window)).alias(
            "area_share"
        ),
    ).filter(F.col("type_rank") <= top_n)
    type_totals = area_type_counts.groupBy("primary_type").agg(
        F.sum("incidents").alias("type_total")
    )
    overall_share = (
        F.col("type_total") / area_type_counts.agg(F.sum("incidents")).scalar()
    )
    return join_lookup(
        top_types, type_totals, ["primary_type"], spread_by=[AREA_COLUMN]
    ).select(
        AREA_COLUMN,
        "primary_type",
        "type_rank",
        "incidents",
        "area_share",
        (F.col("area_share") / overall_share).alias("lift"),
    )
