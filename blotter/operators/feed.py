"""Parse landed API responses (pages) into incident records.

A page is valid if its status is 200 and its entire body is a single valid JSON array. Each object
in that array is a record. Invalid pages produce no records and never fail a job.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import day_of
from blotter.functions.parsing import parse_timestamp
from blotter.operators.ordering import get_latest_rows
from blotter.operators.skew import repartition_small_scan
from blotter.operators.validation import ABSENT_COLUMNS_FIELD, missing_required_keys
from blotter.schedule import Mode
from blotter.schemas import BATCH_COLUMN, FEED_PAGES, FEED_RECORD, REQUIRED_COLUMNS

HTTP_OK = 200
FAILED_VERDICTS = ("no_answer", "http_error", "malformed")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end-of-page-7f3c9a51"

# Matches numbers that Spark's JSON reader would reformat.
_REFORMATTED_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Captures the text up to the next such number after a colon outside a string, then the number.
_NEXT_REFORMATTED_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^":]++|:(?!\s*+{_REFORMATTED_NUMBER_PATTERN}))*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})'


def _elements(body: Column) -> Column:
    """Parse the body into an array of strings, or null if it is not exactly one JSON array.

    Spark ignores trailing content after a value's closing bracket. To detect it, the body is
    wrapped in an outer array with a sentinel, which is the second element only if there is none.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(f',["{_END_SENTINEL}"]]'))

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.get(pair, 1) == F.lit([_END_SENTINEL])), pair[0]
        )

    parsed_once = F.array(
        F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(parsed_once, unwrap_if_valid)[0]


def _with_json_objects(
    pages_df: DataFrame, body_override: Column | None = None
) -> DataFrame:
    """Add an ``objects`` array with the JSON text of each object and null for other elements.

    The column itself is null for invalid pages.
    """
    body, elements = F.col("body"), F.col("_elements")
    # Parsing unquotes string elements, so one that starts with a brace would look like an object.
    # The rare pages that may contain one are parsed again with those braces masked.
    needs_masking = body.contains('"{') | body.contains("\\u007")
    masked_elements = _elements(F.regexp_replace(body, r'"(?:\{|\\u007[bB])', '"_'))
    objects = F.zip_with(
        elements,
        F.when(needs_masking, masked_elements).otherwise(elements),
        lambda element, masked: F.when(masked.startswith("{"), element),
    )
    return (
        repartition_small_scan(pages_df, "page_id")
        .withColumn("body", body if body_override is None else body_override)
        .withColumn(
            "_elements", F.when(F.col("http_status") == HTTP_OK, _elements(body))
        )
        .withColumn("objects", objects)
        .drop("_elements")
    )


def classify_pages(pages_df: DataFrame) -> DataFrame:
    """Add each page's ``verdict`` and its ``records`` and ``other_elements`` counts."""
    status = F.col("http_status")
    objects = F.col("objects")
    record_count = F.col("records")
    verdict = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(objects.isNull(), "malformed")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    other_count = F.coalesce(F.array_size(objects), F.lit(0)) - record_count
    return (
        _with_json_objects(pages_df)
        .withColumn(
            "records",
            F.coalesce(F.array_size(F.array_compact(objects)), F.lit(0)).cast("long"),
        )
        .select(
            "*",
            _inline_struct(
                F.struct(verdict.alias("verdict"), other_count.alias("other_elements"))
            ),
        )
        .drop("objects")
    )


def filter_failed_pages(classified_df: DataFrame) -> DataFrame:
    """Return the failed pages to retry, with their original columns and ``verdict``."""
    return classified_df.filter(F.col("verdict").isin(*FAILED_VERDICTS)).select(
        *FEED_PAGES.names, "verdict"
    )


def _inline_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns using a generator.

    The generator blocks predicate pushdown, which would repeat the struct's parsing in each filter.
    """
    return F.inline_outer(F.array(struct))


def extract_json_records(
    pages_df: DataFrame, body_override: Column | None = None
) -> DataFrame:
    """Return one row per record with its page ID, run date, array index and JSON ``text``."""
    return (
        _with_json_objects(pages_df, body_override)
        .select(
            "page_id",
            day_of("fetched_at").alias(BATCH_COLUMN),
            F.posexplode_outer("objects").alias("record_index", "text"),
        )
        .filter(F.col("text").isNotNull())
    )


def _extract_json_with_quoted_numbers(pages_df: DataFrame) -> DataFrame:
    """Extract JSON records, quoting numbers Spark would reformat. Page validity is unaffected."""
    body = F.col("body")
    quoted_body = F.regexp_replace(body, _NEXT_REFORMATTED_NUMBER_PATTERN, '$1"$2"')
    needs_quoting = body.rlike(rf'"\s*+:\s*+{_REFORMATTED_NUMBER_PATTERN}')
    return extract_json_records(
        pages_df, F.when(needs_quoting, quoted_body).otherwise(body)
    )


def _parse_json_records(texts: DataFrame) -> DataFrame:
    any_required_null = reduce(or_, (F.col(name).isNull() for name in REQUIRED_COLUMNS))
    return (
        texts.select("*", _inline_struct(F.from_json("text", FEED_RECORD)))
        .withColumn(
            ABSENT_COLUMNS_FIELD,
            F.when(
                any_required_null, missing_required_keys(F.json_object_keys("text"))
            ),
        )
        .drop("text")
    )


def records(pages_df: DataFrame) -> DataFrame:
    """Parse pages into one row per record with its raw values and missing required keys.

    Keys are case-sensitive, non-boolean flags become null and numbers keep their original text.
    """
    return _parse_json_records(_extract_json_with_quoted_numbers(pages_df))


def filter_to_extract_window(
    pages_df: DataFrame, mode: Mode, as_of: Column, limit: int | None = None
) -> DataFrame:
    """Return records in the extract window for ``as_of``, optionally only the latest ``limit``."""

    def filter_by_date(df: DataFrame, date: Column) -> DataFrame:
        dated_df = df.select("*", _inline_struct(F.struct(date.alias("_date"))))
        dated_df = dated_df.withColumn("_time", parse_timestamp(F.col("_date")))
        dated_df = dated_df.filter(mode.covers(F.col("_time"), as_of))
        if limit is not None:
            dated_df = get_latest_rows(
                dated_df, "_time", ["page_id", "record_index"], limit
            )
        return dated_df.select(*df.columns)

    if mode is Mode.INITIAL:
        return filter_by_date(records(pages_df), F.col("date"))
    # One day is a small fraction of the feed, so filter on the date before parsing other fields.
    raw_date = F.from_json("text", "date string")["date"]
    return _parse_json_records(
        filter_by_date(_extract_json_with_quoted_numbers(pages_df), raw_date)
    )


def get_run_dates(pages_df: DataFrame) -> DataFrame:
    """Return the distinct fetch dates, including those with no valid pages."""
    return pages_df.select(day_of("fetched_at").alias(BATCH_COLUMN)).distinct()
