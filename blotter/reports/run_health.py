"""Pipeline health reports from the run log. Exact duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.etl.run_log import FAILED, SUCCESS, Stage
from blotter.functions.arithmetic import floor_divide
from blotter.functions.dates import (
    MICROS_PER_MINUTE,
    day_of,
    epoch_micros,
    seconds_between,
)
from blotter.operators.ordering import with_running_aggregates
from blotter.retries import Retries

DAILY_PROCESSES = [
    str(process) for process in Stage if process is not Stage.EXTRACT_INITIAL
]
MAX_BURST_GAP_MICROS = 10 * MICROS_PER_MINUTE
# The initial attempt plus all of its retries.
MIN_BURST_FAILURES = 1 + Retries().times


def _is_failed() -> Column:
    return F.col("status") == FAILED


def _is_successful() -> Column:
    return F.col("status") == SUCCESS


def compute_daily_health(attempts: DataFrame) -> DataFrame:
    """Report attempts, failures, skips, row counts, durations and last error per day and stage."""
    has_message = F.col("error_message").isNotNull()
    latest_first = F.struct(-epoch_micros(F.col("run_date")), "error_message")
    row_count_exprs = [
        F.sum(F.when(_is_successful(), F.col(name)).otherwise(0)).alias(name)
        for name in ("rows_fetched", "rows_loaded")
    ]
    return (
        attempts.distinct()
        .groupBy(day_of("run_date").alias("log_date"), "process")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(_is_failed()).alias("failures"),
            F.count_if(_is_successful() & has_message).alias("skips"),
            *row_count_exprs,
            F.avg("duration_sec").alias("mean_duration_sec"),
            F.max("duration_sec").alias("max_duration_sec"),
            F.min(F.when(_is_failed() & has_message, latest_first)).error_message.alias(
                "last_error"
            ),
        )
    )


def find_missed_run_ranges(attempts: DataFrame) -> DataFrame:
    """Find ranges of consecutive days in the logged period when a daily stage never succeeded."""
    attempts = attempts.withColumn("day", day_of("run_date"))
    expected_runs = (
        attempts.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
        .select(F.explode("days").alias("day"))
        .withColumn("process", F.explode(F.lit(DAILY_PROCESSES)))
    )
    join_keys = ["process", "day"]
    successes = attempts.filter(_is_successful()).select(*join_keys).distinct()
    failures = attempts.filter(_is_failed()).distinct().groupBy(*join_keys).count()
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("process").orderBy("day"))
    )
    return (
        expected_runs.join(successes, join_keys, "left_anti")
        .join(failures, join_keys, "left")
        .withColumn("stretch", island_key)
        .groupBy("process", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("missed_days"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("failed_attempts"),
        )
        .drop("stretch")
    )


def find_outages(attempts: DataFrame) -> DataFrame:
    """Group each stage's failures into outages that end at the next strictly later success."""
    outcomes_by_timestamp = (
        attempts.distinct()
        .groupBy("process", "run_date")
        .agg(
            F.count_if(_is_failed()).alias("failures"),
            F.min(F.when(_is_successful(), F.col("run_date"))).alias("success"),
        )
        .withColumn("countdown", -epoch_micros(F.col("run_date")))
    )
    # In reverse chronological order, the next success is the minimum over the preceding rows.
    with_next_success = with_running_aggregates(
        outcomes_by_timestamp, ["process"], "countdown", {"success": F.min}
    )
    first_failed_at = F.min("run_date")
    recovered_at = F.col("earlier_success")
    return (
        with_next_success.filter(F.col("failures") > 0)
        .groupBy("process", recovered_at)
        .agg(
            first_failed_at.alias("first_failed_at"),
            F.max("run_date").alias("last_failed_at"),
            F.sum("failures").alias("failed_attempts"),
            recovered_at.alias("recovered_at"),
            seconds_between(first_failed_at, recovered_at).alias("recovery_sec"),
        )
        .drop("earlier_success")
    )


def failure_slots(attempts: DataFrame) -> DataFrame:
    """Aggregate each stage's failures into ten-minute tumbling windows, in batch or streaming.

    Failures in the same window always belong to the same burst, so only their count and first and
    last timestamps are needed. Error messages are hashed to keep the streaming state small.
    """
    slot = floor_divide(epoch_micros(F.col("run_date")), MAX_BURST_GAP_MICROS)
    return (
        attempts.filter(_is_failed())
        .withColumn("error_message", F.sha2("error_message", 256))
        .dropDuplicates()
        .groupBy("process", slot.alias("slot"))
        .agg(
            F.min("run_date").alias("first_failed_at"),
            F.max("run_date").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
    )


def sessionize_failures(
    slots: DataFrame, min_failures: int = MIN_BURST_FAILURES
) -> DataFrame:
    """Sessionize ``failure_slots`` into bursts with at most ten minutes between failures.

    A stage has at most 144 slots per day, regardless of how many attempts it logs.
    """
    process_window = Window.partitionBy("process").orderBy("slot")
    previous_end = epoch_micros(F.lag("last_failed_at").over(process_window))
    gap_micros = epoch_micros(F.col("first_failed_at")) - previous_end
    return (
        slots.withColumn("is_start", gap_micros > MAX_BURST_GAP_MICROS)
        .withColumn("burst", F.count_if("is_start").over(process_window))
        .groupBy("process", "burst")
        .agg(
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("burst")
    )
