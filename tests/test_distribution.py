"""Test that distributed operators match reference results and avoid single-task bottlenecks."""

import random
from datetime import datetime, timedelta
from itertools import pairwise, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from blotter.operators.cleaning import get_new_incidents
from blotter.operators.components import cluster_cells
from blotter.operators.graph import component_roots
from blotter.operators.keys import BROADCAST_KEYS_SETTING
from blotter.operators.ordering import get_latest_rows, number_rows
from blotter.operators.panel import recount
from blotter.operators.skew import join_lookup
from blotter.plans import features, incidents, monitoring, quality, trends
from blotter.schemas import INCIDENTS, SILVER_BATCHES
from blotter.session import settings, create_small_dataframe
from blotter.sources import inputs
from tests.compare import assert_same_rows
from tests.rows import RUN_DAY, make_dataframe, make_incident


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to simulate plans for large inputs."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark.conf.set(BROADCAST_KEYS_SETTING, "0")
    with settings(spark, conf_overrides):
        yield
    spark.conf.unset(BROADCAST_KEYS_SETTING)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_across_partitions(spark):
    numbered_df, row_count = number_rows(
        spark.range(1_000).repartition(5), [F.desc("id")]
    )
    assert row_count == 1_000 and numbered_df.rdd.getNumPartitions() == 8
    assert_same_rows(numbered_df, [(value, 999 - value) for value in range(1_000)])


@pytest.mark.parametrize("limit", [1, 25, 1_000])
def test_ties_at_limit_are_broken_by_id(spark, limit):
    start = datetime(2026, 3, 8)
    rows = [(str(n), start + timedelta(minutes=25 * (n % 9))) for n in range(90)]
    ranked_rows = sorted(rows, key=lambda row: (start - row[1], row[0]))[:limit]
    input_df = create_small_dataframe(spark, rows, "id string, date timestamp_ntz")
    expected = [(*row, rank) for rank, row in enumerate(ranked_rows, start=1)]
    assert_same_rows(get_latest_rows(input_df, "date", ["id"], limit), expected)


@pytest.mark.usefixtures("as_if_large", "small_keys_are_hot")
def test_skewed_join_key_is_distributed_across_tasks(spark):
    skewed_df = spark.range(4_000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id"))
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    assert_same_rows(
        joined_df, [(n, n, 1) if n % 2 else (n, None, 2_000) for n in range(4_000)]
    )
    [max_partition_rows] = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < 1_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("limit", "is_broadcast"), [("2", True), ("1", False)])
def test_batch_is_broadcast_only_within_threshold(spark, capsys, limit, is_broadcast):
    existing_df = make_dataframe(
        spark, [make_incident("a"), make_incident("b")], INCIDENTS
    )
    batch_df = make_dataframe(
        spark,
        [make_incident(incident_id, run_date=RUN_DAY) for incident_id in "bc"],
        SILVER_BATCHES,
    )
    spark.conf.set(BROADCAST_KEYS_SETTING, limit)
    new_df = get_new_incidents(batch_df, existing_df)
    spark.conf.unset(BROADCAST_KEYS_SETTING)
    assert ("Broadcast" in get_query_plan(new_df, capsys)) == is_broadcast
    assert [row.id for row in new_df.collect()] == ["c"]


def test_recount_scans_only_dates_with_new_incidents(spark, sample_dir, capsys):
    new_df = make_dataframe(
        spark, [make_incident("a", date=datetime(2026, 1, 5, 23))], INCIDENTS
    )
    plan = get_query_plan(
        recount(inputs.INCIDENTS.read(spark, sample_dir), new_df), capsys
    )
    assert (
        "GreaterThanOrEqual(date,2026-01-05T00:00), LessThan(date,2026-01-06T00:00)"
        in plan
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    # The chain needs enough iterations that planning would fail if size estimates compounded.
    nodes = random.Random(1).sample(range(20_000), 20_000)
    edges = [*pairwise(nodes), (-4, -5), (-5, -4), (-6, -6)]
    roots_df = component_roots(
        create_small_dataframe(spark, edges, "one long, other long")
    )
    assert_same_rows(roots_df, [*((node, 0) for node in range(1, 20_000)), (-4, -5)])


@pytest.mark.parametrize("tile_side", [4, 256])
def test_cell_clusters_match_flood_fill(spark, tile_side):
    rng = random.Random(2)
    cells = [cell for cell in product(range(-15, 25), repeat=2) if rng.random() < 0.4]
    unvisited, expected = set(cells), []
    for root in cells:
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            expected += [(*cell, *root) for cell in frontier]
            cell_offsets = product(frontier, (-1, 0, 1), (-1, 0, 1))
            frontier = {(x + dx, y + dy) for (x, y), dx, dy in cell_offsets} & unvisited
    clustered_df = cluster_cells(
        create_small_dataframe(spark, cells, "cell_x long, cell_y long"), tile_side
    )
    assert_same_rows(clustered_df.select("cell_x", "cell_y", "cluster.*"), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (features.area_day_panel, 2),
        (features.training_features, 3),
        (features.serving_features, 2),
        (features.calendar_filled_features, 1),
        (trends.daily_count_spikes, 1),
        (trends.recursive_mean_forecast, 1),
        (quality.type_coercion_audit, 1),
        (incidents.repeat_incidents_on_block, 1),
        (incidents.map_grid_density, 2),
        (monitoring.run_log_daily_health, 2),
    ],
)
def test_plans_have_expected_shuffle_count_and_no_python_udfs(
    spark, sample_dir, capsys, job, shuffles
):
    plan = get_query_plan(job(spark, sample_dir), capsys)
    assert plan.count(") Exchange") == shuffles
    for forbidden_operator in (
        "SinglePartition",
        "Broadcast",
        "Cartesian",
        "Python",
        "Pandas",
    ):
        assert forbidden_operator not in plan


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_semi_join_on_areas_matches_shuffle_plan_features(
    spark, sample_dir, capsys
):
    expected = features.serving_features(spark, sample_dir).collect()
    spark.conf.unset(BROADCAST_KEYS_SETTING)
    filtered_df = features.serving_features(spark, sample_dir)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(filtered_df, capsys)
    assert_same_rows(filtered_df, expected)


def test_area_filter_is_pushed_down_to_both_scans_and_columns_are_pruned(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        features.recent_area_history(spark, sample_dir, area=43), capsys
    )
    assert plan.count("EqualTo(community_area,43)") == 2
    assert "description" not in plan
