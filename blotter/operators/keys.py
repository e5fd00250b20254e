"""Key-based deduplication, anti-joins and prefiltering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS_SETTING = "spark.blotter.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 2_000_000


def _quote_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since source column names may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(
        *(_quote_column(name) for name in df.columns if name not in key_cols)
    )
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row")
    )
    return deduped_df.select(*key_cols, "_row.*").select(
        *map(_quote_column, df.columns)
    )


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Null keys compare equal, and nulls sort first.

    Partial aggregation runs before the shuffle, so hot keys add no extra cost.
    """
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def get_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``get_first_per_key``."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def anti_join_on_key(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, reading only that table's key columns."""
    return df.join(existing_df.select(*key_cols), list(key_cols), "left_anti").select(
        *df.columns
    )


def prefilter_by_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    incoming_count: int | None = None,
) -> DataFrame:
    """Prefilter ``existing_df``, keeping at least the rows whose key is in ``incoming_df``.

    This avoids shuffling a large table for a small batch. Up to ``spark.blotter.broadcastKeys``
    incoming rows, their 8-byte key hashes are broadcast to filter the scan. Above that limit,
    ``existing_df`` is returned unfiltered. Triggers a count unless ``incoming_count`` is given.
    """
    limit = existing_df.sparkSession.conf.get(
        BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)
    )
    if (incoming_df.count() if incoming_count is None else incoming_count) > int(limit):
        return existing_df
    hashes_df = F.broadcast(incoming_df.select(F.xxhash64(*key_cols).alias("_hash")))
    return existing_df.join(
        hashes_df, F.xxhash64(*key_cols) == F.col("_hash"), "left_semi"
    )
