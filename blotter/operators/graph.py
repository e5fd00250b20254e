"""Connected components of a graph, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import fits_broadcast, join_lookup
from blotter.session import scratch_tables, through_table


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    """Normalise a two-column edge list to distinct (``low``, ``high``) pairs without self-loops."""
    src, dst = edges_df.columns
    ordered_df = edges_df.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return ordered_df.filter(F.col("low") != F.col("high")).distinct()


def _compute_contraction_labels(edges_df: DataFrame, step: int) -> DataFrame:
    """Label each ``node`` with its first neighbour in this step's pseudorandom order.

    Even steps merge all leaves of a star into one node. Odd steps treat each node as its own
    neighbour, so that isolated pairs also merge.
    """
    column_pairs = [("low", "high"), ("high", "low")]
    if step % 2:
        column_pairs += [("low", "low"), ("high", "high")]
    candidates = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("name"))
        for src, dst in column_pairs
    ]
    label = F.min(F.struct(F.xxhash64("name", F.lit(step)), "name"))["name"]
    return (
        edges_df.select(F.inline(F.array(*candidates)))
        .groupBy("node")
        .agg(label.alias("name"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Map ``column`` through the two-column ``labels_df``, leaving unmatched values unchanged."""
    lookup_df = labels_df.toDF(column, "_new")
    if can_broadcast:
        joined_df = df.join(F.broadcast(lookup_df), column, "left")
    else:
        joined_df = join_lookup(
            df, lookup_df, [column], spread_by=df.columns, how="left"
        )
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are excluded. Implements randomised contraction from Bögeholz et al.,
    "In-database connected component analysis" (2020): nodes with the same label are merged, so the
    graph shrinks by a constant fraction per step and no task collects an entire neighbourhood.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        edges_df, steps, can_broadcast = (
            checkpoint(_to_undirected_edges(edges_df)),
            [],
            False,
        )
        while not steps or not edges_df.isEmpty():
            labels_df = checkpoint(_compute_contraction_labels(edges_df, len(steps)))
            # The node count never grows, so skip the size check once the labels fit a broadcast.
            can_broadcast = can_broadcast or fits_broadcast(labels_df)
            steps.append((labels_df, can_broadcast))
            edges_df = _relabel_nodes(
                _relabel_nodes(edges_df, "low", labels_df, can_broadcast),
                "high",
                labels_df,
                can_broadcast,
            )
            edges_df = checkpoint(_to_undirected_edges(edges_df))
        labels_df, can_broadcast = steps.pop()
        for prev_labels_df, prev_can_broadcast in reversed(steps):
            labels_df, can_broadcast = (
                _relabel_nodes(prev_labels_df, "name", labels_df, can_broadcast),
                prev_can_broadcast,
            )
        labels_df = checkpoint(labels_df)
        roots_df = _relabel_nodes(
            labels_df,
            "name",
            labels_df.groupBy("name").agg(F.min("node")),
            can_broadcast,
        )
        return through_table(
            roots_df.filter(F.col("node") != F.col("name")).toDF("node", "root")
        )
