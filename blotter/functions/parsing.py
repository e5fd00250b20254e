"""Strict parsers for the source's string values. Invalid values become null.

Spark's casts alone are too lenient: they accept ``2026`` as a timestamp and ``1d`` as a number.
Each parser therefore validates the format first and relies on the cast only for the range check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.arithmetic import finite_or_null

TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?"
# Capture groups: integer digits, fractional digits and exponent.
DECIMAL_PATTERN = r"[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?"
PLAIN_INTEGER_PATTERN = r"[+-]?\d+(?:\.0*)?"


def _to_trimmed_string(value: Column) -> Column:
    return F.trim(value.cast("string"))


def _matches_pattern(value: Column, pattern: str) -> Column:
    return _to_trimmed_string(value).rlike(rf"\A{pattern}\z")


def parse_timestamp(value: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd``, with an optional ``HH:mm:ss[.f]`` after ``T`` or a space."""
    return F.when(
        _matches_pattern(value, TIMESTAMP_PATTERN),
        _to_trimmed_string(value).try_cast("timestamp_ntz"),
    )


def parse_decimal(value: Column) -> Column:
    """Parse a finite number in decimal notation, with or without an exponent."""
    return F.when(
        _matches_pattern(value, DECIMAL_PATTERN),
        finite_or_null(_to_trimmed_string(value).try_cast("double")),
    )


def parse_whole_number(value: Column) -> Column:
    """Parse a number that is exactly a long: ``007``, ``12.0`` and ``1.5e1``, but not ``12.5``."""
    text = _to_trimmed_string(value)
    digits = F.rtrim(F.regexp_replace(text, DECIMAL_PATTERN, "$1$2"), F.lit("0"))
    scale = F.length(digits) - F.length(F.regexp_extract(text, DECIMAL_PATTERN, 1))
    exponent = F.regexp_extract(text, DECIMAL_PATTERN, 3).try_cast("short")
    number = text.try_cast("decimal(19,0)").try_cast("long")
    from_scientific = F.when(digits == "", 0).when(scale <= exponent, number)
    from_plain = F.when(_matches_pattern(value, PLAIN_INTEGER_PATTERN), number)
    return from_plain.when(_matches_pattern(value, DECIMAL_PATTERN), from_scientific)
