"""An upserted copy of the incidents. Unlike the insert-only table, it reflects source updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from blotter.operators.cleaning import stored_columns
from blotter.operators.revisions import get_versions_to_upsert
from blotter.schemas import BATCH_COLUMN, INCIDENTS
from blotter.session import cached
from blotter.sources.lake import Lake
from blotter.sources.table import VersionedTable, partition_by_day

# Both extra columns are null in the table's initial rows.
LATEST_INCIDENTS = (
    StructType([*INCIDENTS])
    .add("source_batch", DateType())
    .add("outcome", StringType())
)


def latest_incidents(lake: Lake) -> VersionedTable:
    """Return the table that holds the latest version of each incident."""
    return lake.table(
        "latest_incidents", schema=LATEST_INCIDENTS, partition=partition_by_day("date")
    )


def upsert_incidents(table: VersionedTable, silver: DataFrame) -> None:
    """Upsert incidents by id, replacing a row only if the new ``updated_on`` is strictly later.

    Only the date partitions that contain a replaced row are rewritten.
    """
    incoming = silver.select(BATCH_COLUMN, *stored_columns(silver))
    changes = get_versions_to_upsert(
        incoming, table.read().select("id", "date", "updated_on", "outcome")
    )
    is_insert = F.col("replaces").isNull() | (F.col("replaces.outcome") == "inserted")
    with cached(changes):
        replaced = changes.select("id", "replaces.date").dropna()
        upserts = changes.select(
            *INCIDENTS.names,
            F.col(BATCH_COLUMN).alias("source_batch"),
            F.when(is_insert, "inserted").otherwise("updated").alias("outcome"),
        )
        table.upsert(upserts, ["id"], replacing=replaced)
