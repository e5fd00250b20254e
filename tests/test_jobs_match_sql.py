"""Test that every job expressible in SQL exactly matches its reference query."""

import pytest

from blotter.plans import (
    features,
    features_sql,
    incidents,
    incidents_sql,
    loads,
    loads_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    revisions,
    revisions_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)
from tests.compare import assert_matches_sql

TABLE_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]

SQL_BY_JOB = {
    features.area_day_panel: features_sql.PANEL_ROWS,
    features.rebuild_panel_from_incidents: features_sql.REBUILT_PANEL,
    features.training_features: features_sql.TRAINING_ROWS,
    features.recent_area_history: features_sql.RECENT_HISTORY,
    features.serving_features: features_sql.SERVING_ROWS,
    features.ordered_split_and_folds: features_sql.SPLIT_AND_FOLDS,
    features.calendar_filled_features: features_sql.CALENDAR_FILLED_ROWS,
    features.append_new_feature_rows: features_sql.APPENDED_ROWS,
    features.feature_label_correlations: features_sql.FEATURE_STATISTICS,
    features.forecast_input_drift: features_sql.INPUT_DRIFT,
    loads.backfill_load: loads_sql.BACKFILLED_COUNTS,
    loads.daily_incremental_load: loads_sql.DAILY_RUN_TOTALS,
    loads.extract_backfill_snapshot: loads_sql.SNAPSHOT_RECORDS,
    loads.extract_daily_batches: loads_sql.DAILY_BATCH_RECORDS,
    loads.transform_bronze_to_silver: loads_sql.SILVER_ROWS,
    loads.load_incidents_if_absent: loads_sql.LOADED_INCIDENTS,
    loads.load_daily_counts_if_absent: loads_sql.LOADED_COUNTS,
    loads.resume_interrupted_load: loads_sql.INSERT_COUNTS_PER_BATCH,
    loads.catch_up_daily_runs: loads_sql.DAILY_RUN_OUTCOMES,
    loads.refresh_touched_daily_counts: loads_sql.REFRESHED_COUNTS,
    quality.validate_feed_batches: quality_sql.BATCH_VERDICTS,
    quality.triage_feed_pages: quality_sql.PAGE_VERDICTS,
    quality.feed_schema_drift: quality_sql.FIELD_TYPES,
    quality.cleaning_row_counts: quality_sql.CLEANING_DROP_COUNTS,
    quality.quarantine_rejected_rows: quality_sql.REJECTED_ROWS,
    quality.type_coercion_audit: quality_sql.CAST_FAILURE_COUNTS,
    quality.late_arrival_profile: quality_sql.LATENESS_PROFILE,
    quality.reconcile_daily_counts: quality_sql.COUNT_MISMATCHES,
    revisions.ignored_corrections: revisions_sql.CORRECTED_FIELDS,
    revisions.upsert_latest_versions: revisions_sql.LATEST_VERSIONS,
    revisions.incident_change_history: revisions_sql.STATE_HISTORY,
    monitoring.run_log_daily_health: monitoring_sql.DAILY_HEALTH,
    monitoring.missed_daily_runs: monitoring_sql.MISSED_RUN_RANGES,
    monitoring.run_log_recovery_times: monitoring_sql.OUTAGES,
    incidents.newest_incidents: incidents_sql.LATEST_PER_MODE,
    incidents.incident_summary_cube: incidents_sql.SUMMARY_CUBE,
    incidents.district_beat_rollup: incidents_sql.PATROL_ROLLUP,
    incidents.hour_weekday_heatmap: incidents_sql.WEEKLY_HEATMAP,
    incidents.top_types_per_area: incidents_sql.TOP_CRIME_TYPES,
    incidents.map_grid_density: incidents_sql.GRID_DENSITY,
    incidents.hotspot_clusters: incidents_sql.HOTSPOTS,
    incidents.repeat_incidents_on_block: incidents_sql.REPEAT_HISTORY,
    incidents.approx_frequent_blocks: incidents_sql.FREQUENT_PLACES,
    trends.weekly_area_trend: trends_sql.WEEKLY_TREND,
    trends.daily_count_spikes: trends_sql.SPIKES,
    trends.area_history_coverage: trends_sql.HISTORY_COVERAGE,
    trends.baseline_forecast_metrics: trends_sql.SIMPLE_PREDICTOR_ERRORS,
    trends.recursive_mean_forecast: trends_sql.MOVING_AVERAGE_FORECAST,
    trends.smoothed_area_levels: trends_sql.SMOOTHED_LEVELS,
    streams.stream_incremental_load: streams_sql.CURRENT_COUNTS,
    streams.stream_feed_to_bronze: streams_sql.LANDED_RECORDS,
    streams.stream_corrected_area_rates: streams_sql.CORRECTED_RATES,
    streams.stream_trailing_week_counts: streams_sql.TRAILING_WEEKS,
    streams.stream_serving_state: streams_sql.SERVING_STATE,
    streams.stream_failure_bursts: streams_sql.FAILURE_BURSTS,
}

SKEW_HANDLING_JOBS = [
    quality.quarantine_rejected_rows,
    incidents.district_beat_rollup,
    incidents.top_types_per_area,
    incidents.hotspot_clusters,
    incidents.repeat_incidents_on_block,
    trends.weekly_area_trend,
]


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("tables", TABLE_DIR_FIXTURES)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("job", SKEW_HANDLING_JOBS, ids=name_of)
def test_splitting_hot_keys_preserves_results(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize("tables", TABLE_DIR_FIXTURES)
def test_stage_log_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = loads.log_stage_runs(spark, data_dir)
    assert_matches_sql(
        log_df.drop("duration_sec"), loads_sql.STAGE_LOG_WITHOUT_DURATIONS, data_dir
    )
    assert log_df.filter("duration_sec IS NULL OR duration_sec < 0").isEmpty()
