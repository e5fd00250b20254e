"""Connected components of a set of grid cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.arithmetic import floor_divide
from blotter.operators.graph import component_roots
from blotter.session import materialize

CELL_KEY = ["cell_x", "cell_y"]
TILE_SIDE = 256

# Edges are undirected, so checking four of each cell's eight neighbours finds them all.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _label_within_tiles(cells_df: DataFrame, tile_side: int) -> DataFrame:
    """Add ``piece``, the smallest cell in each cell's connected component within its tile."""
    tile_key = {"_tile_x": "cell_x", "_tile_y": "cell_y"}

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.drop_columns(list(tile_key)).sort_by(
            [(name, "ascending") for name in CELL_KEY]
        )
        x, y = (tile[name].to_numpy() for name in CELL_KEY)
        # Pad each grid column by one so neighbour offsets cannot wrap into the next column.
        stride = tile_side + 1
        flat_idx = (x - x.min()) * stride + (y - y.min())
        neighbour_idx = np.concatenate(
            [flat_idx + dx * stride + dy for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS]
        )
        matches = np.flatnonzero(np.isin(neighbour_idx, flat_idx))
        edges = np.array(
            [matches % len(flat_idx), np.searchsorted(flat_idx, neighbour_idx[matches])]
        )
        # Union-find: point each edge's higher label at its lower one, then apply pointer jumping.
        parent = np.arange(len(flat_idx))
        while np.not_equal(*(labels := parent[edges])).any():
            np.minimum.at(parent, labels.max(axis=0), labels.min(axis=0))
            parent = parent[parent]
        return tile.append_column("piece_x", [x[parent]]).append_column(
            "piece_y", [y[parent]]
        )

    schema = f"{cells_df.schema.toNullable().toDDL()}, piece_x long, piece_y long"
    return (
        cells_df.withColumns(
            {
                key: floor_divide(F.col(coord), tile_side)
                for key, coord in tile_key.items()
            }
        )
        .groupBy(*tile_key)
        .applyInArrow(label_tile, schema)
        .withColumn(
            "piece", F.struct(F.col("piece_x").alias("x"), F.col("piece_y").alias("y"))
        )
        .drop("piece_x", "piece_y")
    )


def cluster_cells(cells_df: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Add ``cluster``, the smallest cell (by x, then y) in each cell's 8-connected component.

    Components are first labelled within fixed-size tiles. Local components that touch across tile
    borders form a much smaller graph, which ``component_roots`` resolves.
    """
    labelled_df = materialize(_label_within_tiles(cells_df, tile_side))
    on_border = [
        F.pmod(name, F.lit(tile_side)).isin(0, tile_side - 1) for name in CELL_KEY
    ]
    border_df = labelled_df.filter(on_border[0] | on_border[1])
    neighbours = [
        F.struct(
            (F.col("cell_x") + dx).alias("cell_x"),
            (F.col("cell_y") + dy).alias("cell_y"),
        )
        for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    neighbours_df = border_df.select(
        F.col("piece").alias("from_piece"), F.inline(F.array(*neighbours))
    )
    roots_df = component_roots(
        neighbours_df.join(border_df, CELL_KEY).select("from_piece", "piece")
    )
    return (
        labelled_df.join(roots_df.withColumnRenamed("node", "piece"), "piece", "left")
        .withColumn("cluster", F.coalesce("root", "piece"))
        .drop("root", "piece")
    )
