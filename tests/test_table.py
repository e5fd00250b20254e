"""Test that tables commit atomically, reject stale writes and never modify adopted source data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.errors import ConcurrentWriteError, MissingTableError
from blotter.schemas import DAILY_COUNTS, DAY_AREA_KEY
from blotter.session import create_small_dataframe
from blotter.sources.files import HadoopPath
from blotter.sources.versions import VersionLog
from tests.compare import assert_same_rows

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def counts(spark):
    return lambda *rows: create_small_dataframe(spark, rows, DAILY_COUNTS)


def test_unwritten_table_reads_empty_with_schema_and_raises_without(lake):
    assert lake.daily_counts().read().collect() == []
    with pytest.raises(MissingTableError):
        lake.table("unknown").read()


def test_failed_write_does_not_expose_partial_data(lake, counts):
    lake.daily_counts().append(counts((JANUARY, 1, 1)))
    df = counts(*((FEBRUARY, area, 1) for area in range(50))).repartition(5)
    failing_expr = F.when(
        F.col("community_area") == 49, F.raise_error("made-up fault")
    ).otherwise(1)
    for write in (lake.daily_counts().append, lake.daily_counts().replace):
        with pytest.raises(Exception, match="made-up fault"):
            write(df.withColumn("crime_count", failing_expr.cast("long")))
    assert_same_rows(lake.daily_counts().read(), [(JANUARY, 1, 1)])


def test_stale_writer_raises_concurrent_write_error(lake, counts):
    first_writer = lake.daily_counts()
    stale_writer = lake.daily_counts()
    first_writer.append(counts((JANUARY, 1, 1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(counts((JANUARY, 1, 2)))
    assert_same_rows(lake.daily_counts().read(), [(JANUARY, 1, 1)])


def test_reader_keeps_snapshot_when_table_is_overwritten(lake, counts):
    before_df = lake.publish("totals", counts((JANUARY, 1, 1)))
    after_df = lake.publish("totals", before_df.withColumn("crime_count", F.lit(2)))
    assert_same_rows(before_df, [(JANUARY, 1, 1)])
    assert_same_rows(after_df, [(JANUARY, 1, 2)])


def test_upsert_rewrites_only_affected_partitions(lake, counts):
    table = lake.daily_counts()
    table.append(
        counts((JANUARY, 1, 1), (FEBRUARY, 1, 2), (FEBRUARY, 2, 3), (FEBRUARY, 3, 4))
    )
    january_files = table.read([JANUARY]).inputFiles()
    changes_df = counts((FEBRUARY, 1, 9), (FEBRUARY, 3, 0), (MARCH, 1, 5))
    table.upsert(
        changes_df.filter("crime_count > 0"), DAY_AREA_KEY, replacing=changes_df
    )
    assert table.read([JANUARY]).inputFiles() == january_files
    assert_same_rows(
        table.read(),
        [(JANUARY, 1, 1), (FEBRUARY, 1, 9), (FEBRUARY, 2, 3), (MARCH, 1, 5)],
    )


def test_adopted_data_is_not_copied_or_modified(lake, counts, tmp_path):
    source_dir = tmp_path / "source"
    counts((JANUARY, 1, 1), (FEBRUARY, 1, 2)).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    lake.daily_counts().adopt(str(source_dir))
    assert not list(Path(lake.root).rglob("*.parquet"))

    lake.daily_counts().upsert(counts((FEBRUARY, 1, 7)), DAY_AREA_KEY)
    lake.daily_counts().adopt(str(source_dir))
    reopened_table = lake.table(lake.daily_counts().name)
    assert_same_rows(reopened_table.read(), [(JANUARY, 1, 1), (FEBRUARY, 1, 7)])
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


@pytest.mark.parametrize("name", ["daily_counts", "incidents"])
def test_partition_read_of_adopted_table_pushes_down_date_filters(
    lake, awkward_dir, name, capsys
):
    table = getattr(lake.with_stored_tables(awkward_dir), name)()
    first, *middle, last = table.partitions()
    boundary_df = table.read([first, last])
    boundary_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert (
        f"GreaterThanOrEqual(date,{first}" in pushed_filters
        and f"(date,{last}" in pushed_filters
    )
    assert table.partitions_of(boundary_df) == [first, last]
    subset_dfs = [boundary_df, table.read(middle[::2]), table.read(middle[1::2])]
    assert sum(df.count() for df in subset_dfs) == table.read().count()


def test_partition_row_counts_stay_accurate_across_write_modes(lake, counts):
    table = lake.daily_counts()
    table.replace_partitions(
        counts((JANUARY, 1, 1), (FEBRUARY, 1, 1)), [JANUARY, FEBRUARY]
    )
    table.replace_partitions(
        counts((MARCH, 1, 1), (MARCH, 2, 1), (MARCH, 3, 1)), [MARCH]
    )
    table.append(counts((JANUARY, 2, 1)))
    table.upsert(counts(), DAY_AREA_KEY, replacing=counts((FEBRUARY, 1, 1)))
    assert [
        lake.daily_counts().size(partition) for partition in (JANUARY, FEBRUARY, MARCH)
    ] == [2, 0, 3]


def test_adopting_nonexistent_path_raises_missing_table_error(lake, tmp_path):
    with pytest.raises(MissingTableError):
        lake.with_stored_tables(str(tmp_path))
    assert not lake.incidents().exists


def test_compaction_preserves_progress_and_does_not_count_as_append(
    lake, counts, monkeypatch
):
    table = lake.daily_counts()
    table.append(counts((JANUARY, 1, 1)), {"source": 1})
    table.append(counts((JANUARY, 2, 1)))
    table.replace(table.read())
    assert len(table.read().inputFiles()) == 1
    assert lake.daily_counts().progress == {"source": 1}
    assert_same_rows(table.appended_since(1), [(JANUARY, 2, 1)])
    # Simulate expiration of the folders superseded by compaction.
    monkeypatch.setattr(HadoopPath, "has", lambda *_: False)
    assert_same_rows(table.appended_since(1), [(JANUARY, 1, 1), (JANUARY, 2, 1)])


def test_only_folders_unreferenced_by_retained_versions_are_superseded(lake, counts):
    table = lake.daily_counts()
    table.append(counts((JANUARY, 1, 1), (FEBRUARY, 1, 1)))
    table.upsert(counts((FEBRUARY, 1, 2)), DAY_AREA_KEY)
    assert table.superseded_folders(keep_versions=2) == []
    [folder] = table.superseded_folders(keep_versions=1)
    assert folder.endswith(str(FEBRUARY)) and Path(folder).is_dir()
    assert not any(folder in file for file in table.read().inputFiles())


def test_append_evolves_schema_with_new_columns(lake, spark):
    table = lake.table("growing")
    table.append(create_small_dataframe(spark, [(1,)], "a int"))
    table.append(create_small_dataframe(spark, [(2, "x")], "a int, b string"))
    assert_same_rows(table.read(), [(1, None), (2, "x")])


def test_finds_latest_version_for_any_version_count(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for version in range(18):
        assert version_log.latest() == version
        version_log.publish(version + 1, {})
