"""Streaming updates of serving features and forecasts from daily counts arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.ml.forecast import forecast
from blotter.ml.model import load_model
from blotter.operators import features
from blotter.operators.features import DEFAULT_HORIZON, SERVING_ROWS
from blotter.operators.panel import RATE_COLUMNS, compute_daily_rates
from blotter.schemas import AREA_COLUMN, DAILY_COUNTS, DAY_AREA_KEY
from blotter.session import cached
from blotter.sources.lake import Lake
from blotter.sources.table import VersionedTable
from blotter.streaming.arrivals import Arrivals, MicroBatch, for_each_batch

# A micro-batch reads and rewrites only the buckets of its areas, so there should be several times
# as many buckets as areas updated per micro-batch. The bucket count is fixed at table creation.
NUM_AREA_BUCKETS = 64

_STATE_SCHEMA = (
    "community_area long, last_date date, history_rows long, lag_1 double, lag_7 double, "
    "lag_30 double, rolling_avg_7 double, rolling_avg_30 double, "
    "history array<struct<date: date, crime_count: long>>"
)
_FORECASTS_SCHEMA = "community_area long, step int, date date, rolling_avg_7 double, predicted_crimes double"


def _open_area_table(
    lake: Lake, name: str, schema_ddl: str, buckets: int
) -> VersionedTable:
    bucket_expr = f"pmod(xxhash64({AREA_COLUMN}), {buckets})"
    return lake.table(
        name, schema=StructType.fromDDL(schema_ddl), partition=bucket_expr
    )


def _compute_updated_states(
    state_table: VersionedTable, counts: DataFrame
) -> DataFrame:
    """Return the updated state of each area in ``counts``, overwriting dates already stored."""
    states = state_table.read(state_table.partitions_of(counts))
    incoming = F.col("history")
    stored = F.col("stored")
    retained = F.filter(
        stored, lambda entry: ~F.array_contains(incoming["date"], entry["date"])
    )
    merged = F.sort_array(F.concat(incoming, F.coalesce(retained, F.array())), False)
    return (
        features.collect_area_histories(counts)
        .join(
            states.select(AREA_COLUMN, F.col("history").alias("stored")),
            AREA_COLUMN,
            "left",
        )
        .select(AREA_COLUMN, F.slice(merged, 1, SERVING_ROWS).alias("history"))
        .transform(features.area_series)
        .withColumn("history_rows", F.size("history").cast("long"))
        .withColumns(features.build_series_features(F.col("series")))
        .select(*states.columns)
    )


def track_serving_state(
    lake: Lake, arrivals: Arrivals, buckets: int = NUM_AREA_BUCKETS
) -> DataFrame:
    """Maintain one row per area with its latest 60 counts, lag features and rolling averages.

    State is stored in the table itself, so idle areas never expire. Returns the state table.
    """

    def process_batch(batch: MicroBatch) -> None:
        state_table = _open_area_table(lake, "serving_state", _STATE_SCHEMA, buckets)
        state_table.upsert(
            _compute_updated_states(state_table, batch.rows), [AREA_COLUMN]
        )

    stream = arrivals.read(lake.spark, DAILY_COUNTS)
    arrivals.run(lake, serving_state=for_each_batch(stream, process_batch))
    return _open_area_table(lake, "serving_state", _STATE_SCHEMA, buckets).read()


def stream_forecasts(
    lake: Lake,
    arrivals: Arrivals,
    model_path: str,
    incidents: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    buckets: int = NUM_AREA_BUCKETS,
) -> DataFrame:
    """Upsert an area's forecast whenever counts arrive for it, and return the forecast table.

    The model and the daily rates from ``incidents`` are loaded once, when the job starts.
    """
    model = load_model(lake.spark, model_path)
    rates = compute_daily_rates(incidents).select(*DAY_AREA_KEY, *RATE_COLUMNS)

    def process_batch(batch: MicroBatch) -> None:
        state_table = _open_area_table(lake, "forecast_state", _STATE_SCHEMA, buckets)
        forecast_table = _open_area_table(
            lake, "live_forecasts", _FORECASTS_SCHEMA, buckets
        )
        with cached(_compute_updated_states(state_table, batch.rows)) as updated_states:
            predictions = forecast(
                model, features.build_area_states(updated_states, rates), horizon
            )
            forecast_table.upsert(
                predictions.select(*forecast_table.schema.names), [AREA_COLUMN]
            )
            state_table.upsert(updated_states, [AREA_COLUMN])

    with cached(rates):
        stream = arrivals.read(lake.spark, DAILY_COUNTS)
        arrivals.run(lake, forecasts=for_each_batch(stream, process_batch))
    return _open_area_table(lake, "live_forecasts", _FORECASTS_SCHEMA, buckets).read()
