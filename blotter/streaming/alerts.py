"""Streaming failure alerts from the run log."""

from pyspark.sql import DataFrame

from blotter.reports.run_health import sessionize_failures, failure_slots
from blotter.schemas import STAGE_ATTEMPTS
from blotter.sources.lake import Lake
from blotter.sources.table import VersionedTable, partition_by_month
from blotter.streaming.arrivals import Arrivals, MicroBatch, for_each_batch

ALERTS_TABLE = "failure_bursts"


def track_failure_bursts(lake: Lake, arrivals: Arrivals) -> DataFrame:
    """Maintain a table of failure bursts that are long enough to exhaust a stage's retries.

    The stream aggregates failures into ten-minute slots, which are sessionized into bursts after
    every micro-batch, so a late-arriving failure can merge two bursts. Returns the alerts table.
    """
    slot_updates_df = failure_slots(arrivals.read(lake.spark, STAGE_ATTEMPTS))

    def open_slots_table() -> VersionedTable:
        partition = partition_by_month("first_failed_at")
        return lake.table(
            "failure_slots", schema=slot_updates_df.schema, partition=partition
        )

    def process_batch(batch: MicroBatch) -> None:
        open_slots_table().upsert(batch.rows, ["process", "slot"])
        lake.publish(ALERTS_TABLE, sessionize_failures(open_slots_table().read()))

    arrivals.run(lake, failure_bursts=for_each_batch(slot_updates_df, process_batch))
    return lake.table(
        ALERTS_TABLE, schema=sessionize_failures(open_slots_table().read()).schema
    ).read()
