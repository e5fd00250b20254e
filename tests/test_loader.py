"""Test ETL stage guarantees: validation, overwrites, replay, retries, recovery and run logging."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from blotter.etl.merge import latest_incidents, upsert_incidents
from blotter.etl.run_log import StageResult, Stage, run_with_retries
from blotter.operators.cleaning import clean
from blotter.retries import Retries
from blotter.schemas import BRONZE_BATCHES, FEED_PAGES, INCIDENTS
from blotter.sources.lake import Lake
from tests.compare import assert_same_rows
from tests.rows import RUN_DAY, make_bronze_row, make_dataframe, make_page

NO_DELAY_RETRIES = Retries(delay_sec=0)
NO_RETRIES = Retries(times=0)
INCIDENT_DAY = date(2026, 3, 1)
NEXT_DAY = RUN_DAY + timedelta(days=1)


@pytest.fixture
def feed_of(spark):
    return lambda *records: make_dataframe(
        spark, [make_page(1, list(records))], FEED_PAGES
    )


def land(lake, *rows, missing_columns=()):
    schema = StructType(
        [field for field in BRONZE_BATCHES if field.name not in missing_columns]
    )
    lake.bronze().replace_partitions(
        make_dataframe(lake.spark, rows, schema), [r["run_date"] for r in rows]
    )


def ids(table):
    return sorted(row.id for row in table.read().collect())


def read_run_log(lake, *columns):
    return [
        tuple(row)
        for row in lake.run_log().read().sort("run_date").select(*columns).collect()
    ]


def test_stage_is_retried_until_it_succeeds(lake):
    errors = [OSError("made-up fault"), OSError("another made-up fault")]

    def run_flaky_stage():
        if errors:
            raise errors.pop(0)
        return [StageResult(RUN_DAY)]

    run_with_retries(
        lake.run_log(), Stage.TRANSFORM, [RUN_DAY], run_flaky_stage, NO_DELAY_RETRIES
    )
    assert read_run_log(lake, "status", "error_message") == [
        ("failed", "made-up fault"),
        ("failed", "another made-up fault"),
        ("success", None),
    ]


def test_run_log_write_failure_does_not_fail_stage(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    Path(lake.run_log().path).write_text("a file where the log's folder belongs")
    results = [StageResult(RUN_DAY, 1, 1)]
    assert (
        run_with_retries(
            lake.run_log(), Stage.TRANSFORM, [RUN_DAY], lambda: results, NO_RETRIES
        )
        == results
    )


def test_upsert_moves_revised_incident_to_new_month_and_is_idempotent(lake, spark):
    original = make_bronze_row(1, "a", updated_on="2026-03-01")
    revised = make_bronze_row(
        2, "a", run_date=NEXT_DAY, date="2026-01-05", updated_on="2026-03-02"
    )
    for row in (original, revised, original, revised):
        upsert_incidents(
            latest_incidents(lake), clean(make_dataframe(spark, [row], BRONZE_BATCHES))
        )
    merged_df = (
        latest_incidents(lake).read().select("id", "date", "source_batch", "outcome")
    )
    assert_same_rows(merged_df, [("a", datetime(2026, 1, 5), NEXT_DAY, "inserted")])


def test_correction_rewrites_only_affected_date_partitions(lake, spark):
    rows = [
        make_bronze_row(day, str(day), date=f"2026-01-{day}") for day in range(10, 30)
    ]
    rows.append(make_bronze_row(1, "neighbour", date="2026-01-12"))
    revised = make_bronze_row(
        1, "12", run_date=NEXT_DAY, date="2026-01-20", updated_on="2026-03-02"
    )
    upsert_incidents(
        latest_incidents(lake), clean(make_dataframe(spark, rows, BRONZE_BATCHES))
    )
    original_files = latest_incidents(lake).read().inputFiles()
    upsert_incidents(
        latest_incidents(lake), clean(make_dataframe(spark, [revised], BRONZE_BATCHES))
    )
    new_files = set(latest_incidents(lake).read().inputFiles()) - set(original_files)
    assert_same_rows(
        spark.read.parquet(*new_files).select("id"), [("12",), ("neighbour",)]
    )
    assert len(ids(latest_incidents(lake))) == len(rows)
