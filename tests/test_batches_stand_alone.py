"""Test that one batch's missing columns or numeric formats do not affect other batches."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType
from blotter.plans import loads, quality, revisions
from blotter.schemas import BRONZE_BATCHES, DAILY_COUNTS, FEED_PAGES, INCIDENTS
from blotter.streaming import ingest
from blotter.streaming.arrivals import Arrivals
from tests.compare import assert_same_rows
from tests.rows import RUN_DAY, make_bronze_row, make_incident, write_parquet

NEXT_DAY = RUN_DAY + timedelta(days=1)


@pytest.fixture(params=["01", "10"])
def two_files(request, tmp_path):
    """Return a writer for a complete batch and one with missing columns, in either file order."""

    def write_batches(*missing_columns, extra_columns=()):
        bronze_dir, (full_name, partial_name) = (
            tmp_path / "in box/bronze_incidents.parquet",
            request.param,
        )
        partial_schema = StructType(
            [column for column in BRONZE_BATCHES if column.name not in missing_columns]
        )
        for name in extra_columns:
            partial_schema.add(name, "string")
        overrides = {"ward": "5", "updated_on": "2026-03-02", "arrest": True}
        full_rows = [
            make_bronze_row(1, "new", **overrides),
            make_bronze_row(2, "old", **overrides),
        ]
        partial_row = make_bronze_row(
            3, "other", run_date=NEXT_DAY, **dict.fromkeys(extra_columns, "1")
        )
        existing_incident = make_incident("old", domestic=False)
        write_parquet(bronze_dir / f"{full_name}+.parquet", full_rows, BRONZE_BATCHES)
        write_parquet(
            bronze_dir / f"{partial_name}+.parquet", [partial_row], partial_schema
        )
        write_parquet(
            bronze_dir.parent / "raw_crimes.parquet", [existing_incident], INCIDENTS
        )
        write_parquet(
            bronze_dir.parent / "daily_crimes_by_area.parquet", [], DAILY_COUNTS
        )
        return str(bronze_dir.parent)

    return write_batches


def failures(lake):
    failed_df = lake.run_log().read().filter("status = 'failed'")
    return [(row.process, row.batch_date) for row in failed_df.collect()]


def test_missing_optional_column_is_null_only_in_affected_batch(spark, two_files):
    data_dir = two_files("ward", "updated_on")
    updated_on = datetime(2026, 3, 2)
    new_rows = [("new", 5, updated_on), ("other", None, None)]
    silver_df = loads.transform_bronze_to_silver(spark, data_dir).select(
        "id", "ward", "updated_on"
    )
    assert_same_rows(silver_df, [*new_rows, ("old", 5, updated_on)])
    loaded_df = loads.load_incidents_if_absent(spark, data_dir).select(
        silver_df.columns
    )
    assert_same_rows(loaded_df, [*new_rows, ("old", None, None)])
    audit_df = quality.type_coercion_audit(spark, data_dir).filter(
        "column_name = 'ward'"
    )
    assert_same_rows(audit_df.select("missing", "readable"), [(0, 2), (1, 0)])
    upserted_df = revisions.upsert_latest_versions(spark, data_dir).filter("id = 'old'")
    assert_same_rows(
        upserted_df.select("outcome", "updated_on"), [("updated", updated_on)]
    )
    ignored_df = revisions.ignored_corrections(spark, data_dir)
    assert_same_rows(ignored_df.select("id", "field"), [("old", "arrest")])


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_stream_isolates_invalid_batch_regardless_of_micro_batch_size(
    lake, two_files, files_per_batch
):
    input_dir = f"{two_files('beat', 'arrest')}/bronze_incidents.parquet"
    ingest.load_batches(lake, Arrivals(input_dir, files_per_batch))
    assert_same_rows(lake.incidents().read().select("id"), [("new",), ("old",)])
    assert_same_rows(lake.daily_counts().read().drop("date"), [(7, 2)])
    assert_same_rows(lake.bronze().read([NEXT_DAY]).select("id"), [("other",)])
    assert failures(lake) == [("transform", NEXT_DAY)]


def test_sample_feed_loads_all_but_malformed_batch(spark, sample_dir, lake):
    runs = loads.catch_up_daily_runs(spark, sample_dir, output_dir=lake.root).collect()
    assert sum(run.outcome == "loaded" for run in runs) == 6
    assert failures(lake) == [("transform", date(2026, 3, 4))]
    assert_same_rows(
        loads.catch_up_daily_runs(spark, sample_dir, output_dir=lake.root), runs
    )
