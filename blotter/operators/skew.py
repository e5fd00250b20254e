"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.blotter.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 10_000
BROADCAST_BYTES_SETTING = "spark.blotter.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Estimated size of a row with a few numeric columns in a broadcast join's hash table.
NARROW_ROW_BYTES = 96


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a predicate that matches hot keys, or return None if there are none.

    A key is hot if it has at least ``spark.blotter.hotKeyRows`` rows. Only the hashes of the top
    10,000 are collected, so any hot key left out has less than 0.01% of the rows. Callers use the
    predicate to choose an execution path per row; both paths must give the same result.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    key_counts_df = rows.groupBy(F.expr(key_hash).alias("hash")).count()
    hot_keys = (
        key_counts_df.filter(F.col("count") >= threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return F.expr(f"{key_hash} IN ({', '.join(f'{row.hash}L' for row in hot_keys)})")


def _equi_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key but may be too large to broadcast.

    Hot keys are salted with a hash of ``spread_by``, and only their lookup rows are replicated.
    If no column distinguishes rows within a key, pass an empty ``spread_by`` to leave skew handling
    to adaptive query execution. The join is null-safe. ``how`` must be inner or left.
    """
    is_hot = build_hot_key_predicate(rows, key) if spread_by else None
    if is_hot is not None:
        num_salts = F.when(
            is_hot, 4 * rows.sparkSession.sparkContext.defaultParallelism
        ).otherwise(1)
        rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        )
        key = [*key, "_salt"]
    return _equi_join(rows, lookup, key, how).drop("_salt")


def fits_broadcast(df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES) -> bool:
    """Check if ``row_bytes`` summed over all rows is at most ``spark.blotter.broadcastBytes``."""
    limit = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= int(limit)


def join_stored_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    row_bytes: Column | int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Broadcast join ``lookup`` if it fits, to avoid shuffling ``rows``; else use ``join_lookup``.

    The size check scans ``lookup``, so it should be cheap to read twice. Results are identical.
    """
    if fits_broadcast(lookup, row_bytes):
        return _equi_join(rows, F.broadcast(lookup), key, how)
    return join_lookup(rows, lookup, key, spread_by=spread_by, how=how)


def repartition_small_scan(rows: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a batch scan with fewer partitions than cores. Other scans are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= num_cores:
        return rows
    return rows.repartition(num_cores, unique_col)
