"""Validate that each batch has the required columns.

Reading with a schema makes a missing key indistinguishable from a null value, so each record
tracks its missing required keys. A column is missing from a batch if it is absent from all of the
batch's records or from all of its files.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import MissingColumnsError
from blotter.schemas import BATCH_COLUMN, REQUIRED_COLUMNS
from blotter.session import settings

ABSENT_COLUMNS_FIELD = "absent_columns"


def missing_required_keys(keys: Column) -> Column:
    """Return an array of the required column names missing from a record's ``keys``."""
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), keys)


def find_missing_columns(columns: Iterable[str]) -> list[str]:
    """Return the required column names missing from ``columns`` (case-sensitive)."""
    present = set(columns)
    return [name for name in REQUIRED_COLUMNS if name not in present]


def missing_in_all_rows(absent_keys: Column) -> Column:
    """Build an aggregate listing, in order, the required columns in every row's ``absent_keys``."""
    missing_exprs = [
        F.when(F.count_if(F.array_contains(absent_keys, name)) == F.count("*"), name)
        for name in REQUIRED_COLUMNS
    ]
    return F.array_compact(F.array(*missing_exprs))


def check_batches(records_df: DataFrame) -> DataFrame:
    """Return one row per feed batch with its ``records`` count and ``missing`` columns."""
    missing = missing_in_all_rows(F.col(ABSENT_COLUMNS_FIELD)).alias("missing")
    return records_df.groupBy(BATCH_COLUMN).agg(F.count("*").alias("records"), missing)


def find_missing_columns_by_batch(
    df: DataFrame, file_uri: Column
) -> dict[date, list[str]]:
    """Map each stored batch to the required columns missing from its records or files.

    A column missing from the files reads as all null, so file schemas are only inspected for
    batches with an all-null required column. ``file_uri`` identifies each row's source file.
    """
    spark = df.sparkSession
    absent_keys = (
        F.col(ABSENT_COLUMNS_FIELD)
        if ABSENT_COLUMNS_FIELD in df.columns
        else F.lit(None).cast("array<string>")
    )
    non_null_counts = [
        F.count(name) if name in df.columns else F.lit(0) for name in REQUIRED_COLUMNS
    ]
    has_all_null_column = F.least(*non_null_counts) == 0
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        batch_stats = (
            df.groupBy(BATCH_COLUMN)
            .agg(missing_in_all_rows(absent_keys), has_all_null_column)
            .collect()
        )
        missing_by_batch = {batch: missing for batch, missing, _ in batch_stats}
        for batch in [
            batch
            for batch, missing, has_all_null in batch_stats
            if has_all_null and not missing
        ]:
            files = (
                df.filter(F.col(BATCH_COLUMN) == batch)
                .select(file_uri)
                .distinct()
                .collect()
            )
            batch_df = spark.read.parquet(
                *(unquote(path) for (path,) in files), mergeSchema=True
            )
            missing_by_batch[batch] = find_missing_columns(batch_df.columns)
    return missing_by_batch


def build_missing_columns_error(
    missing_by_batch: Mapping[date, Sequence[str]],
) -> MissingColumnsError:
    """Build an error that lists each batch and its missing columns."""
    messages = [
        f"{batch} lacks {', '.join(names)}"
        for batch, names in sorted(missing_by_batch.items())
    ]
    return MissingColumnsError(f"Required columns are absent: {'; '.join(messages)}")
