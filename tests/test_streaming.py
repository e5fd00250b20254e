"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.errors import RunAbortedError
from blotter.plans import quality_sql, streams, streams_sql
from blotter.retries import Retries
from blotter.schemas import BRONZE_BATCHES, DAILY_COUNTS, FEED_PAGES, INCIDENTS
from blotter.sources import inputs
from blotter.sources.versions import VersionLog
from blotter.streaming import area_totals, ingest, serving
from blotter.streaming.arrivals import Arrivals
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import (
    make_bronze_row,
    make_incident,
    make_page,
    make_record,
    write_parquet,
)


class TwoBatchSource:
    """A copy of a data directory in which one input table is delivered in two batches."""

    def __init__(
        self, data_dir: str, table: inputs.InputTable, folder: Path, in_batches: bool
    ):
        self.data_dir = str(folder)
        self._inbox = Path(table.path(folder))
        shutil.copytree(
            data_dir, folder, ignore=shutil.ignore_patterns(self._inbox.name)
        )
        self._inbox.mkdir()
        rows = pq.read_table(table.path(data_dir))
        if in_batches:
            run_dates = rows["run_date"].to_pylist()
            first_batch_mask = [
                day < sorted(run_dates)[len(run_dates) // 2] for day in run_dates
            ]
        else:
            first_batch_mask = random.Random(3).choices([True, False], k=len(rows))
        self._halves = [
            rows.filter(first_batch_mask),
            rows.filter([not selected for selected in first_batch_mask]),
        ]

    def deliver(self) -> None:
        """Write the next batch to the input directory."""
        pq.write_table(
            self._halves.pop(0), self._inbox / f"{len(self._halves)}.parquet"
        )


def run_with_restart(spark, job, source, tmp_path, stop_before, **options):
    """Run a job on the first batch, inject a failure during the second, then restart it."""
    options["output_dir"] = str(tmp_path / "lake")
    original_publish = VersionLog.publish

    def publish_or_abort(version_log, version, content):
        if version_log.path.endswith(stop_before):
            raise RunAbortedError("made-up stop")
        original_publish(version_log, version, content)

    source.deliver()
    job(spark, source.data_dir, **options)
    source.deliver()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "publish", publish_or_abort)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            job(spark, source.data_dir, **options)
    return job(spark, source.data_dir, **options)


@pytest.mark.parametrize(
    ("job", "table", "sql", "stop_before"),
    [
        (
            streams.stream_incremental_load,
            inputs.BRONZE,
            "CURRENT_COUNTS",
            "daily_crimes_by_area",
        ),
        (
            streams.stream_corrected_area_rates,
            inputs.BRONZE,
            "CORRECTED_RATES",
            "_versions",
        ),
        (
            streams.stream_trailing_week_counts,
            inputs.INCIDENTS,
            "TRAILING_WEEKS",
            "trailing_weeks",
        ),
        (
            streams.stream_serving_state,
            inputs.DAILY_COUNTS,
            "SERVING_STATE",
            "serving_state",
        ),
        (
            streams.stream_failure_bursts,
            inputs.STAGE_ATTEMPTS,
            "FAILURE_BURSTS",
            "failure_bursts",
        ),
    ],
)
def test_restarted_stream_matches_reference_sql(
    spark, awkward_dir, tmp_path, job, table, sql, stop_before
):
    in_batches = job is streams.stream_incremental_load
    source = TwoBatchSource(awkward_dir, table, tmp_path / "data", in_batches)
    result_df = run_with_restart(spark, job, source, tmp_path, stop_before)
    assert_matches_sql(result_df, getattr(streams_sql, sql), awkward_dir)


def test_ingests_pages_exactly_once_across_restarts_and_quarantines_bad_pages(
    spark, awkward_dir, lake, tmp_path
):
    source = TwoBatchSource(
        awkward_dir, inputs.FEED_PAGES, tmp_path / "data", in_batches=False
    )
    for deliver in (source.deliver, source.deliver, lambda: None):
        deliver()
        landed_df = streams.stream_feed_to_bronze(
            spark, source.data_dir, output_dir=lake.root
        )
    assert_matches_sql(landed_df, streams_sql.LANDED_RECORDS, awkward_dir)
    quarantined_df = spark.read.parquet(lake.path(ingest.QUARANTINED_PAGES_TABLE))
    assert_same_rows(quarantined_df, run_sql(quality_sql.FAILED_PAGES, awkward_dir)[1])


def test_landed_records_stream_into_downstream_tables(lake, tmp_path):
    def ingest_page(page_id, *records):
        write_parquet(
            tmp_path / "in" / f"{page_id}.parquet",
            [make_page(page_id, [*records])],
            FEED_PAGES,
        )
        ingest.land_pages(lake, Arrivals(str(tmp_path / "in")))
        ingest.load_batches(
            lake, Arrivals(lake.path(ingest.LANDED_RECORDS_TABLE)), Retries(times=0)
        )

    ingest_page(1, make_record("a", arrest=True), make_record("a"))
    ingest_page(2, make_record("a"), make_record("b"))
    for table in (lake.silver(), lake.incidents()):
        assert_same_rows(
            table.read().select("id", "arrest"), [("a", True), ("b", False)]
        )
    assert_same_rows(lake.daily_counts().read().drop("date"), [(7, 2)])


def test_area_day_is_removed_when_its_only_incident_is_reassigned(lake, tmp_path):
    for seq, area in ((1, "7"), (3, "8"), (2, "9")):
        bronze_row = make_bronze_row(seq, "a", community_area=area, arrest=seq == 3)
        write_parquet(
            tmp_path / "inbox" / f"{seq}.parquet", [bronze_row], BRONZE_BATCHES
        )
    source = Arrivals(str(tmp_path / "inbox"), files_per_batch=1)
    rates_df = area_totals.track_corrected_rates(lake, source)
    assert_same_rows(rates_df.drop("date"), [(8, 1, 1.0, 0.0)])


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, lake, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def deliver_and_wait(day):
        count_row = {
            "date": date(2026, 3, day),
            "community_area": 7,
            "crime_count": 2 * day,
        }
        staging_path = write_parquet(
            tmp_path / "draft.parquet", [count_row], DAILY_COUNTS
        )
        Path(staging_path).rename(input_dir / f"{day}.parquet")
        deadline = time.monotonic() + 60
        while lake.table("serving_state").version < day and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        source = Arrivals(str(input_dir), interval="1 second")
        future = pool.submit(serving.track_serving_state, lake, source)
        try:
            deliver_and_wait(1)
            deliver_and_wait(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result().select("history_rows", "lag_1", "lag_7"), [(2, 4.0, 3.0)]
    )


def a_message(n, day, area):
    return make_bronze_row(
        n, f"{day}/{area}", date=str(day), community_area=str(area), arrest=n > 6999
    )


def an_incident(n, day, area):
    return make_incident(
        str(n), date=datetime(day.year, day.month, day.day), community_area=area
    )


def a_count(n, day, area):
    return {"date": day, "community_area": area, "crime_count": n}


@pytest.mark.parametrize(
    ("track", "row_of", "schema", "most_rows"),
    [
        (area_totals.track_corrected_rates, a_message, BRONZE_BATCHES, 200 + 1),
        (area_totals.track_trailing_weeks, an_incident, INCIDENTS, 7 * 200),
        (serving.track_serving_state, a_count, DAILY_COUNTS, 8),
    ],
)
def test_single_row_batch_has_bounded_write_amplification(
    spark, lake, tmp_path, track, row_of, schema, most_rows
):
    keys = [(date(2026, 1, day), area) for day in range(1, 32) for area in range(200)]
    files_by_run = []
    for rows in (
        [row_of(n, *key) for n, key in enumerate(keys)],
        [row_of(7000, *keys[2001])],
    ):
        write_parquet(tmp_path / "inbox" / f"{len(rows)}.parquet", rows, schema)
        track(lake, Arrivals(str(tmp_path / "inbox")))
        files_by_run.append(set(map(str, Path(lake.root).rglob("part-*.parquet"))))
    assert spark.read.parquet(*(files_by_run[1] - files_by_run[0])).count() <= most_rows


def test_compaction_keeps_one_version_per_incident(lake, tmp_path):
    for seq in range(3):
        write_parquet(
            tmp_path / "inbox" / f"{seq}.parquet",
            [make_bronze_row(seq, "a")],
            BRONZE_BATCHES,
        )
        area_totals.track_corrected_rates(
            lake, Arrivals(str(tmp_path / "inbox")), compact_every=2
        )
    assert_same_rows(
        lake.table("incident_versions").read().select("version.seq"), [(2,)]
    )
