"""Test approximate reports, reports without reference SQL, and persisted audit output."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import incidents, incidents_sql, quality, quality_sql
from blotter.reports import estimates
from blotter.reports.dashboard import DIMENSIONS, TILE_GROUPING_SETS
from blotter.schemas import BRONZE_BATCHES
from tests.compare import assert_same_rows, run_sql
from tests.rows import RUN_DAY, make_bronze_row, write_parquet


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(incidents_sql.EXACT_DISTINCT_COUNTS, data_dir)[1]
    }
    rows = incidents.approx_distinct_cases_and_blocks(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        incident_count, *distinct_counts = exact_counts[row.month, row.primary_type]
        assert row.incidents == incident_count
        assert [row.cases, row.blocks] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    delays_by_type = dict(run_sql(incidents_sql.ALL_UPDATE_DELAYS, data_dir)[1])
    rows = incidents.approx_update_delay_quantiles(spark, data_dir).collect()
    assert len(rows) == len(delays_by_type)
    for row in rows:
        delays = delays_by_type[row.primary_type]
        assert row.incidents == len(delays)
        for name, quantile in estimates.DELAY_QUANTILES.items():
            assert row[name] in delays
            assert sum(delay < row[name] for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay <= row[name] for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)


def test_finds_frequent_place_near_threshold_among_many_rare_places(spark):
    block = F.when(F.col("id") % 500 == 0, "busy").otherwise(F.col("id").cast("string"))
    df = spark.range(100_000).select(
        F.lit(1).alias("community_area"), block.alias("block")
    )
    assert_same_rows(estimates.find_frequent_places(df), [(1, "busy", 200, 100_000)])


def test_each_dashboard_tile_matches_standalone_query(spark, data_dir):
    rows = incidents.dashboard_refresh(spark, data_dir).collect()
    date_parts_sql = """(
        SELECT * REPLACE (date::DATE AS date), date_trunc('month', date)::DATE AS month,
            isodow(date) - 1 AS day_of_week, hour(date::TIMESTAMP) AS hour FROM {})"""
    for tile, group_columns in TILE_GROUPING_SETS.items():
        tile_rows = [row for row in rows if row.tile == tile]
        assert all(
            row[name] is None
            for row in tile_rows
            for name in set(DIMENSIONS) - set(group_columns)
        )
        checks = {
            "incidents": ("count(*)", "raw_crimes"),
            "arrests": ("count(*) FILTER (arrest)", "raw_crimes"),
        }
        if set(group_columns) <= {"date", "month", "community_area"}:
            checks["counted_incidents"] = ("sum(crime_count)", "daily_crimes_by_area")
        for measure, (agg_expr, table) in checks.items():
            sql = f"SELECT {', '.join([*group_columns, agg_expr])} FROM {date_parts_sql.format(table)} GROUP BY ALL"
            assert_same_rows(
                [
                    [row[name] for name in (*group_columns, measure)]
                    for row in tile_rows
                    if row[measure]
                ],
                [row for row in run_sql(sql, data_dir)[1] if row[-1]],
            )


def test_bad_pages_are_quarantined_unchanged(spark, awkward_dir, lake):
    quality.triage_feed_pages(spark, awkward_dir, output_dir=lake.root)
    expected = run_sql(quality_sql.FAILED_PAGES, awkward_dir)[1]
    assert_same_rows(lake.table("quarantined_pages").read(), expected)


def test_only_corrected_batch_is_removed_from_quarantine(spark, lake, tmp_path):
    # The invalid values are synthetic test data.
    other_batch_row = make_bronze_row(
        2, "b", run_date=RUN_DAY.replace(day=9), community_area="n/a"
    )
    run_inputs = [
        [make_bronze_row(1, "a", date="pending"), other_batch_row],
        [make_bronze_row(1, "a")],
    ]
    for run_index, rows in enumerate(run_inputs):
        write_parquet(
            tmp_path / str(run_index) / "bronze_incidents.parquet", rows, BRONZE_BATCHES
        )
        quality.quarantine_rejected_rows(
            spark, str(tmp_path / str(run_index)), output_dir=lake.root
        )
    quarantined_df = lake.table("quarantined_rows").read()
    assert quarantined_df.columns == [*BRONZE_BATCHES.names, "reason", "recoverable"]
    assert_same_rows(
        quarantined_df.select("id", "community_area", "reason"),
        [("b", "n/a", "bad_area")],
    )
