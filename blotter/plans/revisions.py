"""Jobs that process source corrections to previously reported incidents."""

from pyspark.sql import DataFrame, SparkSession

from blotter.etl.merge import latest_incidents, upsert_incidents
from blotter.operators import revisions
from blotter.operators.cleaning import clean
from blotter.sources import inputs
from blotter.sources.lake import Lake


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of stored incidents that the source has since corrected."""
    silver_df = clean(
        inputs.BRONZE.read(spark, data_dir), keep=["arrest", "domestic", "updated_on"]
    )
    return revisions.find_corrections(silver_df, inputs.INCIDENTS.read(spark, data_dir))


def upsert_latest_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batches into a table that holds each incident's most recently updated version.

    Returns each incident's state, source batch and merge outcome (inserted,
    updated or kept).
    """
    table = latest_incidents(Lake.at(spark, output_dir))
    table.adopt(inputs.INCIDENTS.path(data_dir))
    upsert_incidents(table, clean(inputs.BRONZE.read(spark, data_dir)))
    output_columns = [
        "id",
        *revisions.STATE_COLUMNS,
        "updated_on",
        "source_batch",
        "outcome",
    ]
    return table.read().select(*output_columns).fillna({"outcome": "kept"})


def incident_change_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each incident's SCD Type 2 history, with validity intervals based on run dates."""
    silver_df = clean(inputs.BRONZE.read(spark, data_dir), keep=["arrest", "domestic"])
    return Lake.at(spark, output_dir).publish(
        "incident_history", revisions.build_scd2_history(silver_df)
    )
