"""Tests for column expressions against hand-computed cases and Python reference results."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import evaluate_on
from txnscore.functions.buckets import bucket_number, equal_width_bin_number
from txnscore.functions.scores import credit_score, high_risk_flag
from txnscore.functions.times import (
    elapsed_days,
    instant_literal,
    parse_instant,
    parse_timestamp_with_format,
    utc_date,
    utc_hour,
)

NAN = math.nan


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert evaluate_on(spark, column_fn(col("x")), cases, data_type) == list(
        cases.values()
    )


def test_parses_valid_timestamps_to_utc(spark):
    cases = {
        "2024-01-01T10:00:00Z": datetime(2024, 1, 1, 10),
        "2024-03-01T01:30:00+03:00": datetime(2024, 2, 29, 22, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00.5-00:30": datetime(2024, 1, 1, 0, 30, 0, 500_000),
        "1582-10-10T23:59:59Z": datetime(1582, 10, 10, 23, 59, 59),
        "9999-12-31T00:09:08Z": datetime(9999, 12, 31, 0, 9, 8),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert_cases(spark, parse_instant, cases)


def test_parses_invalid_timestamps_to_null(spark):
    invalid = [
        None,
        "",
        "now",
        "2024",
        "2024-02-30",
        "03/02/2024",
        " 2024-01-01",
        "2024-01-01\n",
    ]
    invalid += ["2023-02-29T10:00:00Z", "2024-13-01T10:00:00Z", "2024-01-01Txx:00:00Z"]
    invalid_suffixes = [
        "T24:00:00Z",
        "T10:00",
        "T10:00:60",
        "T10:00:00.1234567",
        "T10:00:00+0300",
        "Z",
    ]
    assert_cases(
        spark,
        parse_instant,
        dict.fromkeys(invalid + [f"2024-01-01{suffix}" for suffix in invalid_suffixes]),
    )


def test_parses_timestamps_with_custom_format(spark):
    cases = {"03/02/2024 23:15": datetime(2024, 2, 3, 23, 15), "soon": None}
    assert_cases(
        spark, lambda text: parse_timestamp_with_format(text, "dd/MM/yyyy HH:mm"), cases
    )


def test_utc_hour_and_date_handle_pre_epoch_timestamps(spark):
    timestamp = "1969-12-31T23:59:59Z"
    assert_cases(spark, lambda text: utc_hour(parse_instant(text)), {timestamp: 23})
    assert_cases(
        spark,
        lambda text: utc_date(parse_instant(text)).cast("string"),
        {timestamp: "1969-12-31"},
    )


def test_elapsed_days_floors_to_24_hour_periods(spark):
    end = datetime(2024, 3, 11, 2, tzinfo=timezone.utc)
    days_by_hours = {11: 0, 23.99: 0, 24: 1, 48: 2, -1: -1, -24: -1, -25: -2}
    cases = {
        end - timedelta(hours=hours): days for hours, days in days_by_hours.items()
    }
    assert_cases(
        spark,
        lambda start: elapsed_days(start, instant_literal(end)),
        cases,
        "timestamp",
    )


def test_credit_scores_are_clamped_and_rounded_half_to_even(spark):
    cases = {
        -1.0: 850,
        0.25: 712,
        0.31: 680,
        0.5: 575,
        0.75: 438,
        2.0: 300,
        None: None,
        NAN: None,
    }
    assert_cases(spark, credit_score, cases, "double")
    assert_cases(
        spark, lambda p: credit_score(p, 0, 100), {0.0: 100, 0.3: 70, 1.0: 0}, "double"
    )


def test_high_risk_threshold_is_inclusive(spark):
    assert_cases(
        spark, high_risk_flag, {0.49: 0, 0.5: 1, None: None, NAN: None}, "double"
    )


def test_buckets_are_closed_on_the_right(spark):
    cases = {-5.0: 1, 1.0: 1, 1.5: 2, 2.0: 2, 3.0: 3, 9.0: 4, None: None}
    assert_cases(spark, lambda _: bucket_number("x", [1.0, 2.0, 3.0]), cases, "double")


@pytest.mark.parametrize(
    ("low", "high"), [(0.1, 0.7), (-1e300, 1.7e308), (1e15, 1e15 + 49)]
)
def test_equal_width_binning_is_exact_near_bin_edges(spark, low, high):
    width = Fraction(high) - Fraction(low)
    edges = [float(Fraction(low) + width * step / 50) for step in range(51)]
    boundary_values = {
        math.nextafter(edge, target) for edge in edges for target in (low, edge, high)
    }
    cases = {
        v: min(math.floor(50 * (Fraction(v) - Fraction(low)) / width) + 1, 50)
        for v in boundary_values
    }
    assert_cases(
        spark, lambda _: equal_width_bin_number("x", low, high, 50), cases, "double"
    )
