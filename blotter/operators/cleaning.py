"""Clean raw (bronze) rows into typed, deduplicated (silver) rows with all required values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, TimestampNTZType

from blotter.errors import MissingColumnsError
from blotter.functions.arithmetic import finite_or_null
from blotter.functions.parsing import parse_decimal, parse_timestamp, parse_whole_number
from blotter.operators.keys import (
    anti_join_on_key,
    get_first_per_key,
    prefilter_by_keys,
)
from blotter.operators.skew import join_lookup
from blotter.operators.validation import ABSENT_COLUMNS_FIELD
from blotter.schemas import AREA_COLUMN, BATCH_COLUMN, FEED_RECORD, INCIDENTS

_PARSERS_BY_TYPE = {
    TimestampNTZType(): parse_timestamp,
    DoubleType(): parse_decimal,
    LongType(): parse_whole_number,
}
PARSERS = {
    column.name: _PARSERS_BY_TYPE[column.dataType]
    for column in INCIDENTS
    if column.dataType in _PARSERS_BY_TYPE
}

# An incident cannot be counted without these columns.
NON_NULL_COLUMNS = ["date", "primary_type", AREA_COLUMN]
# The id comes first because Spark sorts fastest on a high-cardinality leading column.
DEDUP_KEY = ["id", BATCH_COLUMN]


def input_order_columns(bronze_df: DataFrame) -> list[str]:
    """Return the columns that define the arrival order of rows within a batch."""
    order_columns = [
        name for name in ("seq", "page_id", "record_index") if name in bronze_df.columns
    ]
    if not order_columns:
        raise MissingColumnsError("Bronze rows need seq, or page_id and record_index")
    return order_columns


def add_missing_columns(bronze_df: DataFrame) -> DataFrame:
    """Add any missing incident columns as typed nulls."""
    missing_fields = [
        FEED_RECORD[name] for name in INCIDENTS.names if name not in bronze_df.columns
    ]
    return bronze_df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def parse_columns(bronze_df: DataFrame) -> DataFrame:
    """Parse the timestamp, coordinate and code columns that are present."""
    return bronze_df.withColumns(
        {
            name: parse(F.col(name))
            for name, parse in PARSERS.items()
            if name in bronze_df.columns
        }
    )


def clean(bronze_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the first row per id and batch, parse it, and drop it if a required value is null.

    Deduplication runs first, so an id is dropped from the batch if its first row is invalid. Null
    ids are treated as a single id. Text is neither trimmed nor case-folded.

    Args:
        keep: If given, the only columns to retain besides the batch, id and required columns.
    """
    order_columns = input_order_columns(bronze_df)
    bronze_df = add_missing_columns(bronze_df)
    if keep is not None:
        bronze_df = bronze_df.select(
            *order_columns, *DEDUP_KEY, *NON_NULL_COLUMNS, *keep
        )
    deduped_df = get_first_per_key(
        bronze_df.drop("location", ABSENT_COLUMNS_FIELD), DEDUP_KEY, order_columns
    )
    return parse_columns(deduped_df).dropna(subset=NON_NULL_COLUMNS)


def stored_columns(df: DataFrame) -> list[Column]:
    """Return expressions for the 21 stored columns, with missing columns, NaN and infinity as null."""

    def conform_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        value = F.col(field.name).cast(field.dataType)
        return finite_or_null(value) if field.dataType == DoubleType() else value

    return [conform_column(field).alias(field.name) for field in INCIDENTS]


def get_new_incidents(
    silver_df: DataFrame, *existing_dfs: DataFrame, batch_sizes: Sequence[int] = ()
) -> DataFrame:
    """Return the earliest row for each id not yet stored, as if loading the batches sequentially.

    Passing ``batch_sizes`` avoids a count, and also the deduplication shuffle for a single batch.
    """
    new_df = silver_df.filter(F.col("id").isNotNull()).select(
        BATCH_COLUMN, *stored_columns(silver_df)
    )
    if len(batch_sizes) != 1:
        new_df = get_first_per_key(new_df, ["id"], [BATCH_COLUMN])
    for existing_df in existing_dfs:
        new_df = anti_join_on_key(
            new_df,
            prefilter_by_keys(existing_df, silver_df, ["id"], sum(batch_sizes) or None),
            ["id"],
        )
    return new_df.drop(BATCH_COLUMN)


def rejection_reason() -> Column:
    """Return an expression for a raw row's first row-level validation error, or null if valid."""
    return (
        F.when(parse_timestamp(F.col("date")).isNull(), "bad_date")
        .when(F.col("primary_type").isNull(), "no_type")
        .when(parse_whole_number(F.col(AREA_COLUMN)).isNull(), "bad_area")
        .when(F.col("id").isNull(), "no_id")
    )


def get_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning or the incident load, each with its ``reason``.

    ``recoverable`` flags a valid duplicate that is lost only because its first occurrence is invalid.
    """
    checked_df = bronze_df.withColumns(
        {
            "_defect": rejection_reason(),
            "_order": F.struct(*input_order_columns(bronze_df)),
        }
    )
    duplicate_keys_df = (
        checked_df.groupBy(*DEDUP_KEY)
        .agg(
            F.min(F.struct("_order", "_defect")).alias("_first"),
            F.count("*").alias("_copies"),
        )
        .filter(F.col("_copies") > 1)
    )
    is_duplicate = F.coalesce(F.col("_order") > F.col("_first._order"), F.lit(False))
    is_recoverable = (
        is_duplicate & F.col("_defect").isNull() & F.col("_first._defect").isNotNull()
    )
    return (
        join_lookup(
            checked_df, duplicate_keys_df, DEDUP_KEY, spread_by=["_order"], how="left"
        )
        .withColumn(
            "reason", F.when(is_duplicate, "duplicate").otherwise(F.col("_defect"))
        )
        .withColumn("recoverable", is_recoverable)
        .filter(F.col("reason").isNotNull())
        .drop("_defect", "_order", "_first", "_copies")
    )
