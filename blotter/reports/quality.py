"""Data quality reports on invalid data and records dropped during ingestion."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import seconds_between
from blotter.functions.parsing import parse_timestamp
from blotter.operators import cleaning, feed, validation
from blotter.operators.keys import anti_join_on_key, get_first_per_key
from blotter.operators.panel import count_incidents
from blotter.schedule import BACKFILL_LOOKBACK, DAILY_LOOKBACK, scheduled_run_time
from blotter.schemas import BATCH_COLUMN, COUNT_COLUMN, DAY_AREA_KEY, INCIDENTS
from blotter.session import materialize

# Maximum age for each lateness bucket. Anything older is "too_old".
LATENESS_THRESHOLDS = {
    "future": timedelta(0),
    "in_window": DAILY_LOOKBACK,
    "week": timedelta(days=7),
    "backfill": BACKFILL_LOOKBACK,
}
SECONDS_PER_HOUR = 3_600

# JSON types by the first character of a serialized value. Any other character starts a number.
_JSON_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def compute_batch_verdicts(pages: DataFrame) -> DataFrame:
    """Return each run's record count, required keys missing from all its records, and verdict."""
    missing_keys = validation.missing_required_keys(F.json_object_keys("text"))
    checks = validation.check_batches(
        feed.extract_json_records(pages).select(
            BATCH_COLUMN, missing_keys.alias(validation.ABSENT_COLUMNS_FIELD)
        )
    )
    verdict = (
        F.when(F.col("records").isNull(), "empty")
        .when(F.size("missing") > 0, "failed")
        .otherwise("passed")
    )
    return (
        feed.get_run_dates(pages)
        .join(checks, BATCH_COLUMN, "left")
        .select(
            BATCH_COLUMN,
            F.coalesce("records", F.lit(0)).alias("records"),
            F.concat_ws(",", "missing").alias("missing_columns"),
            verdict.alias("verdict"),
        )
    )


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    first_char = F.substring(F.coalesce(F.to_json(value), F.lit("null")), 1, 1)
    return F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))


def profile_schema_drift(pages: DataFrame) -> DataFrame:
    """Count records per run, field and JSON type.

    Records are first counted by inferred schema, so only one sample per group is exploded.
    """
    record_schema = F.coalesce(F.schema_of_variant(F.try_parse_json("text")), "text")
    schema_counts = materialize(
        feed.extract_json_records(pages)
        .withColumn("shape", record_schema)
        .groupBy(F.xxhash64("shape"), BATCH_COLUMN, "shape")
        .agg(F.count("*").alias("records"), F.first("text").alias("example"))
        .select(BATCH_COLUMN, "records", "example")
    )

    def describe_field(entry: Column) -> Column:
        return F.struct(
            entry.key.alias("field"), _json_type(entry.value).alias("json_type")
        )

    fields = F.transform(
        F.map_entries(F.from_json("example", "map<string, variant>")), describe_field
    )
    run_totals = schema_counts.groupBy(BATCH_COLUMN).agg(
        F.sum("records").alias("run_records")
    )
    return (
        schema_counts.select(
            BATCH_COLUMN, "records", F.inline(F.array_distinct(fields))
        )
        .groupBy(BATCH_COLUMN, "field", "json_type")
        .agg(F.sum("records").alias("records"))
        .join(run_totals, BATCH_COLUMN)
        .withColumn("is_stored", F.col("field").isin(INCIDENTS.names))
    )


def count_cleaning_drops(bronze: DataFrame) -> DataFrame:
    """Count the rows read, dropped by each cleaning step and written, per batch."""
    is_complete = F.coalesce(cleaning.rejection_reason() == "no_id", F.lit(True))
    key_stats = bronze.groupBy(*cleaning.DEDUP_KEY).agg(
        F.count("*").alias("copies"),
        F.min_by(is_complete, F.struct(*cleaning.input_order_columns(bronze))).alias(
            "survives"
        ),
    )
    return key_stats.groupBy(BATCH_COLUMN).agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(~F.col("survives")).alias("null_rows_removed"),
        F.count_if("survives").alias("rows_written"),
    )


def count_cast_failures(bronze: DataFrame) -> DataFrame:
    """Count null, unparseable and parseable values per batch and typed column."""

    def count_parse_results(name: str) -> Column:
        non_null_count = F.count(name)
        parsed_count = F.count(cleaning.PARSERS[name](F.col(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - non_null_count).alias("missing"),
            (non_null_count - parsed_count).alias("unreadable"),
            parsed_count.alias("readable"),
        )

    batches = cleaning.add_missing_columns(bronze).groupBy(BATCH_COLUMN)
    parse_counts = batches.agg(
        F.array(*map(count_parse_results, cleaning.PARSERS)).alias("tallies")
    )
    return parse_counts.select(BATCH_COLUMN, F.inline("tallies"))


def profile_lateness(bronze: DataFrame, stored_incidents: DataFrame) -> DataFrame:
    """Count the incidents first seen in each batch, by lateness bucket."""
    order_columns = [BATCH_COLUMN, *cleaning.input_order_columns(bronze)]
    arrivals = bronze.select(
        "id", *order_columns, parse_timestamp(F.col("date")).alias("date")
    )
    first_arrivals = get_first_per_key(
        arrivals.dropna(subset=["id", "date"]), ["id"], order_columns
    )
    age = scheduled_run_time(F.col(BATCH_COLUMN)) - F.col("date")
    bucket_exprs = [
        F.when(age <= F.lit(max_age), name)
        for name, max_age in LATENESS_THRESHOLDS.items()
    ]
    age_hours = (
        seconds_between(F.col("date"), scheduled_run_time(F.col(BATCH_COLUMN)))
        / SECONDS_PER_HOUR
    )
    return (
        anti_join_on_key(first_arrivals, stored_incidents, ["id"])
        .groupBy(
            BATCH_COLUMN, F.coalesce(*bucket_exprs, F.lit("too_old")).alias("lateness")
        )
        .agg(F.count("*").alias("incidents"), F.max(age_hours).alias("max_age_hours"))
    )


def find_count_mismatches(counts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Find the days and areas whose stored count differs from the number of stored incidents."""
    mismatch_type = (
        F.when(F.col(COUNT_COLUMN).isNull(), "no_count")
        .when(F.col("incident_rows") == 0, "no_incidents")
        .when(F.col("difference") > 0, "too_low")
        .otherwise("too_high")
    )
    return (
        counts.join(count_incidents(incidents, "incident_rows"), DAY_AREA_KEY, "full")
        .fillna(0, "incident_rows")
        .withColumn(
            "difference", F.col("incident_rows") - F.coalesce(COUNT_COLUMN, F.lit(0))
        )
        .filter(F.col("difference") != 0)
        .withColumn("finding", mismatch_type)
    )
