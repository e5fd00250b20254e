"""Column names and schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AREA_COLUMN = "community_area"
COUNT_COLUMN = "crime_count"
BATCH_COLUMN = "run_date"
DAY_AREA_KEY = ["date", AREA_COLUMN]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 21 stored columns of an incident, in table order.
INCIDENTS = _build_schema(
    id=StringType(),
    case_number=StringType(),
    date=TimestampNTZType(),
    iucr=StringType(),
    primary_type=StringType(),
    description=StringType(),
    fbi_code=StringType(),
    block=StringType(),
    location_description=StringType(),
    community_area=LongType(),
    district=LongType(),
    ward=LongType(),
    beat=LongType(),
    x_coordinate=DoubleType(),
    y_coordinate=DoubleType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    arrest=BooleanType(),
    domestic=BooleanType(),
    year=LongType(),
    updated_on=TimestampNTZType(),
)

# Columns that every batch must have, though their values may be null.
REQUIRED_COLUMNS = (
    "id",
    "case_number",
    "date",
    "primary_type",
    "community_area",
    "district",
    "beat",
    "latitude",
    "longitude",
    "arrest",
    "domestic",
)

# Source fields are strings, except for the two boolean flags. The two extra fields are not stored.
FEED_RECORD = _build_schema(
    **{
        field.name: BooleanType() if field.dataType == BooleanType() else StringType()
        for field in INCIDENTS
    },
    location=_build_schema(
        latitude=StringType(), longitude=StringType(), accuracy=StringType()
    ),
    intake_channel=StringType(),
)

FEED_PAGES = _build_schema(
    page_id=LongType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)

_BATCH_METADATA = _build_schema(seq=LongType(), run_date=DateType())
BRONZE_BATCHES = StructType([*_BATCH_METADATA, *FEED_RECORD])
SILVER_BATCHES = StructType(
    [*_BATCH_METADATA, *INCIDENTS, FEED_RECORD["intake_channel"]]
)

DAILY_COUNTS = _build_schema(
    date=DateType(), community_area=LongType(), crime_count=LongType()
)

STAGE_ATTEMPTS = _build_schema(
    run_date=TimestampNTZType(),
    process=StringType(),
    status=StringType(),
    rows_fetched=LongType(),
    rows_loaded=LongType(),
    error_message=StringType(),
    duration_sec=DoubleType(),
)

RUN_LOG = StructType([*STAGE_ATTEMPTS, *_build_schema(batch_date=DateType())])

FORECAST_REQUESTS = _build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    community_area=LongType(),
    days_ahead=IntegerType(),
)
