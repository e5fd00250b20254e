"""Streaming totals per area from incidents that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.dates import day_of
from blotter.operators import cleaning
from blotter.operators.keys import get_last_per_key, prefilter_by_keys
from blotter.operators.panel import (
    RATE_COLUMNS,
    group_by_day_and_area,
    flag_rate_exprs,
    flag_total_exprs,
)
from blotter.schemas import (
    AREA_COLUMN,
    BATCH_COLUMN,
    BRONZE_BATCHES,
    DAY_AREA_KEY,
    INCIDENTS,
)
from blotter.session import cached
from blotter.sources.lake import Lake
from blotter.sources.table import VersionedTable, partition_by_day
from blotter.streaming.arrivals import Arrivals, MicroBatch, for_each_batch

WINDOW_DAYS = 7
# Number of micro-batches between compactions, which drop superseded incident versions.
COMPACTION_INTERVAL = 24

_VERSIONS_SCHEMA = (
    "id string, version struct<run_date: date, seq: long>, date date, community_area long, "
    "arrest boolean, domestic boolean"
)
_DAILY_TOTALS_SCHEMA = (
    "date date, community_area long, incidents long, arrests long, domestics long"
)
_WEEKLY_TOTALS_SCHEMA = (
    "community_area long, window_end date, incidents long, arrests long"
)


def _open_daily_table(
    lake: Lake, name: str, schema_ddl: str, date_column: str
) -> VersionedTable:
    return lake.table(
        name,
        schema=StructType.fromDDL(schema_ddl),
        partition=partition_by_day(date_column),
    )


def _apply_deltas(
    table: VersionedTable, delta_batch: MicroBatch, key_columns: list[str]
) -> None:
    """Idempotently add signed deltas to the affected partitions, dropping keys with no incidents."""
    if delta_batch.is_in(table):
        return
    sum_exprs = [
        F.sum(name).alias(name)
        for name in table.schema.names
        if name not in key_columns
    ]
    with cached(delta_batch.rows.select(*table.schema.names)) as deltas_df:
        partitions = table.partitions_of(deltas_df)
        totals_df = (
            table.read(partitions)
            .unionByName(deltas_df)
            .groupBy(*key_columns)
            .agg(*sum_exprs)
        )
        table.replace_partitions(
            totals_df.filter(F.col("incidents") > 0), partitions, delta_batch.mark
        )


def track_trailing_weeks(
    lake: Lake, arrivals: Arrivals, days: int = WINDOW_DAYS
) -> DataFrame:
    """Maintain incident and arrest counts per area over sliding windows of ``days`` calendar days.

    State is stored in the table with no watermark, so late incidents are never dropped and the
    latest windows are available immediately. Returns the table.
    """

    def open_totals_table() -> VersionedTable:
        return _open_daily_table(
            lake, "trailing_weeks", _WEEKLY_TOTALS_SCHEMA, "window_end"
        )

    def process_batch(batch: MicroBatch) -> None:
        daily_totals_df = group_by_day_and_area(batch.rows).agg(*flag_total_exprs())
        window_ends = F.explode(F.sequence("date", F.date_add("date", days - 1)))
        delta_batch = batch._replace(
            rows=daily_totals_df.withColumn("window_end", window_ends)
        )
        _apply_deltas(open_totals_table(), delta_batch, [AREA_COLUMN, "window_end"])

    arrivals.run(
        lake,
        trailing_weeks=for_each_batch(
            arrivals.read(lake.spark, INCIDENTS), process_batch
        ),
    )
    return open_totals_table().read()


def _build_changelog(messages_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Emit each id's newer version with ``sign`` 1 and retract the version it replaces with -1."""
    latest_df = get_last_per_key(messages_df, ["id"], ["version"])
    existing_df = prefilter_by_keys(versions_df, messages_df, ["id"])
    payload = F.struct(*latest_df.drop("id").columns)
    new_df = latest_df.select("id", payload.alias("new"))
    old_df = get_last_per_key(existing_df, ["id"], ["version"]).select(
        "id", payload.alias("old")
    )
    signed_records = F.array(
        F.col("new").withField("sign", F.lit(1)),
        F.col("old").withField("sign", F.lit(-1)),
    )
    return (
        new_df.join(old_df, "id", "left")
        .filter(F.col("old").isNull() | (F.col("new.version") > F.col("old.version")))
        .select("id", F.inline(F.array_compact(signed_records)))
    )


def _aggregate_deltas(changelog_df: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return changelog_df.groupBy(*DAY_AREA_KEY).agg(
        F.sum(sign).alias("incidents"),
        F.sum(F.when(F.col("arrest"), sign).otherwise(0)).alias("arrests"),
        F.sum(F.when(F.col("domestic"), sign).otherwise(0)).alias("domestics"),
    )


def track_corrected_rates(
    lake: Lake, arrivals: Arrivals, compact_every: int = COMPACTION_INTERVAL
) -> DataFrame:
    """Maintain counts and rates per day and area, using only the latest message for each id.

    Each micro-batch applies its deltas to the stored totals and then appends its new versions. If
    it fails in between, the retry skips the deltas that were already committed. Returns the rates.
    """

    def open_totals_table() -> VersionedTable:
        return _open_daily_table(lake, "live_area_totals", _DAILY_TOTALS_SCHEMA, "date")

    def process_batch(batch: MicroBatch) -> None:
        versions_table = lake.table(
            "incident_versions", schema=StructType.fromDDL(_VERSIONS_SCHEMA)
        )
        with cached(batch.rows) as df, cached(
            _build_changelog(df, versions_table.read())
        ) as changelog_df:
            _apply_deltas(
                open_totals_table(),
                batch._replace(rows=_aggregate_deltas(changelog_df)),
                DAY_AREA_KEY,
            )
            versions_table.append(changelog_df.filter(F.col("sign") > 0).drop("sign"))
        if versions_table.pieces() > compact_every:
            versions_table.replace(
                get_last_per_key(versions_table.read(), ["id"], ["version"])
            )

    messages_df = (
        cleaning.parse_columns(arrivals.read(lake.spark, BRONZE_BATCHES))
        .dropna(subset=["id", *cleaning.NON_NULL_COLUMNS])
        .select(
            "id",
            F.struct(BATCH_COLUMN, "seq").alias("version"),
            day_of("date").alias("date"),
            AREA_COLUMN,
            "arrest",
            "domestic",
        )
    )
    arrivals.run(lake, corrected_rates=for_each_batch(messages_df, process_batch))
    return (
        open_totals_table()
        .read()
        .withColumns(flag_rate_exprs())
        .select(*DAY_AREA_KEY, "incidents", *RATE_COLUMNS)
    )
