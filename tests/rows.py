"""Test row factories with defaults, so each test specifies only the relevant values."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RUN_DAY = date(2026, 3, 2)
RUN_TIME = datetime(2026, 3, 2, 6)


def make_record(incident_id: str | None, **values: object) -> dict:
    """Build a raw source record with all required keys."""
    return {
        "id": incident_id,
        "case_number": "C1",
        "date": "2026-03-01T12:00:00.000",
        "primary_type": "THEFT",
        "community_area": "7",
        "district": "1",
        "beat": "11",
        "latitude": "24.5",
        "longitude": "-54.5",
        "arrest": False,
        "domestic": False,
    } | values


def make_bronze_row(seq: int, incident_id: str | None, **values: object) -> dict:
    """Build a bronze row: a source record plus ingestion metadata."""
    return {"seq": seq, "run_date": RUN_DAY} | make_record(incident_id, **values)


def make_page(page_id: int, body: list | str | None, **values: object) -> dict:
    """Build a source API response page. A list body is serialized as a JSON array."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "fetched_at": RUN_TIME,
        "http_status": 200,
        "body": body_text,
    } | values


def make_incident(incident_id: str, **values: object) -> dict:
    """Build a row of the incidents table."""
    defaults = {
        "date": datetime(2026, 3, 1, 12),
        "primary_type": "THEFT",
        "community_area": 7,
    }
    return {"id": incident_id} | defaults | values


def make_attempt(ended_at: datetime, status: str, **values: object) -> dict:
    """Build a run log row."""
    defaults = {
        "process": "transform",
        "rows_fetched": 0,
        "rows_loaded": 0,
        "duration_sec": 1.0,
    }
    return {"run_date": ended_at, "status": status} | defaults | values


def drop_keys(row: dict, *keys: str) -> dict:
    """Return a copy of the row without the given keys."""
    return {key: value for key, value in row.items() if key not in keys}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)
