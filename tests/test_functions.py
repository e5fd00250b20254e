"""Test parsing, rounding, calendar and metric expressions against hand-computed values."""

from datetime import date, datetime
from fractions import Fraction
from math import floor

from pyspark.sql import functions as F

from blotter.functions import arithmetic, dates, parsing
from blotter.session import create_small_dataframe


def evaluate_expression(spark, expression, values, data_type):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", expression(F.col("value"))).collect())


def test_parse_timestamp_accepts_only_documented_formats(spark):
    # The unparseable strings are synthetic test data.
    expected = {
        "2026-01-06": datetime(2026, 1, 6),
        "2026-01-07 08:00:00": datetime(2026, 1, 7, 8),
        " 2026-03-08T02:30:00.000 ": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T23:59:59.1234569": datetime(2024, 2, 29, 23, 59, 59, 123456),
    } | dict.fromkeys(
        [
            "2026-02-29",
            "2026-01-06T25:00:00",
            "2026",
            "0000-01-01",
            "2026-01-06\n",
            "now",
            "",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, parsing.parse_timestamp, expected, "string")
        == expected
    )


def test_parse_whole_number_accepts_only_integers_and_preserves_precision(spark):
    expected = {"007": 7, " 12.0 ": 12, "-3": -3, "9007199254740993": 9007199254740993}
    expected |= dict.fromkeys(
        ["12.5", "12.000000000000000001", "9" * 19, "١٢", ".", "", None]
    )
    expected |= {
        "1e2": 100,
        "-1.25E+2": -125,
        "4300e-2": 43,
        ".0": 0,
        "0e999999999999": 0,
    }
    expected |= dict.fromkeys(
        ["125e-1", "1e19", "1e-999999999", "1e999999999", "1e", "e1"]
    )
    assert (
        evaluate_expression(spark, parsing.parse_whole_number, expected, "string")
        == expected
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    expected = {"41.8": 41.8, "-.5 ": -0.5, "3": 3.0, "1e3": 1000.0, "5.0E-4": 0.0005}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1d", "24,5", "9" * 400, "1e400", ".", "", None]
    )
    assert (
        evaluate_expression(spark, parsing.parse_decimal, expected, "string")
        == expected
    )


def test_rates_round_the_exact_ratio_half_up(spark):
    pairs = [(hits, total) for total in (3, 11, 32, 800) for hits in range(total + 1)]
    pairs.append((10**12, 32 * 10**12))
    df = create_small_dataframe(spark, pairs, "hits long, total long")
    for hits, total, rate in df.select("*", arithmetic.rounded_rate(*df)).collect():
        assert rate == floor(Fraction(hits, total) * 10_000 + Fraction(1, 2)) / 10_000


def test_forecasts_round_to_even_and_are_never_negative(spark):
    expected = {-0.4: 0.0, 0.125: 0.12, 0.375: 0.38, 3.14159: 3.14}
    assert (
        evaluate_expression(spark, arithmetic.as_count_forecast, expected, "double")
        == expected
    )


def test_calendar_features_at_year_and_season_boundaries(spark):
    expected = {
        date(2024, 2, 29): [3, 2, 29, 1, 9, 0, 1],
        date(2024, 12, 30): [0, 12, 30, 4, 1, 0, 1],
        date(2026, 3, 1): [6, 3, 1, 1, 9, 1, 2],
        date(2026, 6, 6): [5, 6, 6, 2, 23, 1, 3],
        date(2026, 11, 30): [0, 11, 30, 4, 49, 0, 4],
        date(2027, 1, 3): [6, 1, 3, 1, 53, 1, 1],
    }

    def build_feature_array(date_col):
        return F.array(*dates.calendar_features(date_col).values())

    assert evaluate_expression(spark, build_feature_array, expected, "date") == expected


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    def seconds_since_midnight(timestamp_col):
        return dates.seconds_between(
            dates.timestamp_ntz_literal(datetime(2026, 3, 8)), timestamp_col
        )

    expected = {
        datetime(2026, 3, 8, 2, 30): 9_000.0,
        datetime(2026, 3, 8, 4, 0, 0, 5): 14_400.000005,
    }
    assert (
        evaluate_expression(spark, seconds_since_midnight, expected, "timestamp_ntz")
        == expected
    )
