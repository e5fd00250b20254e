"""Find connected components of similar items in hash buckets without enumerating all pairs.

Each bucket member is first compared only with the bucket's leader, which connects a group of
duplicates in linear time. Members still outside their leader's component are flagged as unmatched
(``is_stray``), and only these are compared with the rest of the bucket, in tiles of bounded size.
The resulting components are identical to those from an all-pairs comparison within each bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.graph import component_roots
from blotter.operators.skew import join_stored_lookup
from blotter.session import PersistFn

TILE_KEY = ["bucket", "tile"]

CompareFn = Callable[[DataFrame], DataFrame]


def _get_followers(members: DataFrame, keep: PersistFn) -> DataFrame:
    """Return each non-leader ``item`` with its ``leader``, the minimum item in its bucket."""
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    shared_buckets = keep(bucket_sizes.filter(F.col("size") > 1))
    members = keep(
        join_stored_lookup(members, shared_buckets, ["bucket"], spread_by=["item"])
    )
    leaders = keep(members.groupBy("bucket").agg(F.min("item").alias("leader")))
    with_leaders = join_stored_lookup(members, leaders, ["bucket"], spread_by=["item"])
    return keep(with_leaders.filter(F.col("item.node") != F.col("leader.node")))


def _with_group(
    rows: DataFrame, item_col: str, output_col: str, roots: DataFrame
) -> DataFrame:
    rows = rows.withColumn("node", F.col(f"{item_col}.node"))
    with_roots = join_stored_lookup(
        rows, roots, ["node"], spread_by=["item"], how="left"
    )
    return with_roots.withColumn(output_col, F.coalesce("root", "node")).drop(
        "node", "root"
    )


def partition_counts(
    unmatched_cost: Column, matched_cost: Column, part_cost: int
) -> list[Column]:
    """Return the partition counts for a bucket's unmatched and matched members."""
    return [
        F.ceil(unmatched_cost / part_cost).alias("stray_parts"),
        F.greatest(F.ceil(matched_cost / part_cost), F.lit(1)).alias("others"),
    ]


def dealt_into_tiles(rows: DataFrame, node: str) -> DataFrame:
    """Hash-partition members using ``partition_counts`` and replicate them across their tiles.

    Each partition of unmatched members forms one tile with every other partition in its bucket.
    """
    is_unmatched = F.col("is_stray")
    unmatched_parts = F.col("stray_parts")
    matched_parts = F.col("others")
    node_hash = F.xxhash64(node)
    part_id = F.when(is_unmatched, F.pmod(node_hash, unmatched_parts)).otherwise(
        unmatched_parts + F.pmod(node_hash, matched_parts)
    )
    partner_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_parts + matched_parts).otherwise(unmatched_parts)
        - 1,
    )
    rows = rows.withColumn("partner", F.explode(F.array_remove(partner_ids, part_id)))
    return rows.withColumn(
        "tile",
        F.greatest(part_id, "partner") * unmatched_parts + F.least(part_id, "partner"),
    )


def _assign_tiles(
    followers: DataFrame, roots: DataFrame, part_cost: int, keep: PersistFn
) -> DataFrame:
    """Return one row per follower and assigned tile, for buckets with unmatched members."""
    rows = followers.filter(F.col("size") > 2)
    rows = _with_group(
        _with_group(rows, "item", "group", roots), "leader", "leading", roots
    )
    is_unmatched = F.col("is_stray")
    rows = keep(
        rows.selectExpr("bucket", "item", "group", "group != leading AS is_stray")
    )

    def sum_cost(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("item.cost")).otherwise(0))

    counts = rows.groupBy("bucket").agg(
        *partition_counts(sum_cost(is_unmatched), sum_cost(~is_unmatched), part_cost)
    )
    counts = keep(counts.filter(F.col("stray_parts") > 0))
    with_counts = join_stored_lookup(rows, counts, ["bucket"], spread_by=["item"])
    return dealt_into_tiles(with_counts, "item.node").select(
        *TILE_KEY, "item", "group", "is_stray"
    )


def find_connected_components(
    members: DataFrame,
    keep: PersistFn,
    *,
    compare_with_leaders: CompareFn,
    compare_in_tiles: CompareFn,
    part_cost: int,
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its connected component.

    Args:
        members: Rows with a ``bucket`` and an ``item`` struct holding a unique ``node`` and a
            positive ``cost``. The minimum struct is the bucket's leader; this choice affects
            runtime but not the result.
        compare_with_leaders: Takes rows with an ``item`` and a ``leader`` and returns the node
            pairs of those that are similar.
        compare_in_tiles: Takes rows with ``TILE_KEY``, ``item``, ``group`` and ``is_stray``.
            Returns node pairs that connect each unmatched item to the similar items in its tile.
        part_cost: Target cost per partition, about half the total cost of the items in a tile.
    """
    followers = _get_followers(members, keep)
    roots = component_roots(compare_with_leaders(followers))
    tile_edges = keep(
        compare_in_tiles(_assign_tiles(followers, roots, part_cost, keep))
    )
    return roots if tile_edges.isEmpty() else component_roots(roots.union(tile_edges))
