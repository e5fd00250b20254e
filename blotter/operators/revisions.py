"""Change detection, upserts and history for incident updates that an insert-only load ignores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.keys import get_last_per_key
from blotter.schemas import AREA_COLUMN, BATCH_COLUMN

# Incident columns that counts and rates depend on.
STATE_COLUMNS = ["date", "primary_type", AREA_COLUMN, "arrest", "domestic"]


def _is_newer(incoming_ts: Column, existing_ts: Column) -> Column:
    """Check if ``incoming_ts`` is strictly later, treating null as earlier than any timestamp."""
    return incoming_ts.isNotNull() & (
        existing_ts.isNull() | (incoming_ts > existing_ts)
    )


def _drop_null_ids(silver_df: DataFrame) -> DataFrame:
    return silver_df.filter(F.col("id").isNotNull())


def find_corrections(silver_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return one row per stored incident and field changed by its latest version, if newer."""
    latest_df = get_last_per_key(
        _drop_null_ids(silver_df), ["id"], ["updated_on", BATCH_COLUMN]
    )
    current_df = existing_df.select(
        "id", F.struct("updated_on", *STATE_COLUMNS).alias("stored")
    )
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in STATE_COLUMNS
    ]
    return (
        latest_df.join(current_df, "id")
        .filter(_is_newer(F.col("updated_on"), F.col("stored.updated_on")))
        .select(
            "id",
            F.explode(F.array_compact(F.array(*changed_fields))).alias("field"),
            BATCH_COLUMN,
            "updated_on",
            F.col("stored.updated_on").alias("stored_updated_on"),
        )
    )


def get_versions_to_upsert(silver_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, based on ``updated_on``. Ties keep the earlier arrival.

    The ``replaces`` struct holds the columns of the existing row being replaced, and is null
    for a new id.
    """
    latest_df = get_last_per_key(
        _drop_null_ids(silver_df), ["id"], ["updated_on", -F.unix_date(BATCH_COLUMN)]
    )
    current_df = existing_df.select(
        "id", F.struct(*existing_df.drop("id").columns).alias("replaces")
    )
    return latest_df.join(current_df, "id", "left").filter(
        F.col("replaces").isNull()
        | _is_newer(F.col("updated_on"), F.col("replaces.updated_on"))
    )


def build_scd2_history(silver_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its run date until the next one.

    Silver has at most one row per id and batch, so the number of run dates bounds each partition.
    """
    window = Window.partitionBy("id").orderBy(BATCH_COLUMN)
    state = F.struct(*STATE_COLUMNS)
    return (
        _drop_null_ids(silver_df)
        .withColumn("_is_repeat", state.eqNullSafe(F.lag(state).over(window)))
        .filter(~F.col("_is_repeat"))
        .select(
            "id",
            F.row_number().over(window).alias("version"),
            F.col(BATCH_COLUMN).alias("valid_from"),
            F.lead(BATCH_COLUMN).over(window).alias("valid_to"),
            *STATE_COLUMNS,
        )
    )
