"""Tests for customer features, datetime features and cleaning, using hand-verifiable inputs."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_by_key, rows_of, transactions
from txnscore.functions.times import parse_instant
from txnscore.operators import cleaning, features, timeline
from txnscore.schema import (
    FEATURES,
    IDENTIFIERS,
    MissingColumnsError,
    feature_names,
    numeric_columns,
    text_columns,
)


def test_aggregates_spending_per_customer(four_customers):
    expected = [
        ("C1", 300.0, 150.0, 2, 50 * math.sqrt(2), 300, 150.0),
        ("C2", 125.0, 62.5, 2, 12.5 * math.sqrt(2), 125, 62.5),
        ("C3", 10.0, 10.0, 1, 0.0, 10, 10.0),
        ("C4", 500.0, 500.0, 1, 0.0, 500, 500.0),
    ]
    assert_same_rows(features.aggregate_customer_spending(four_customers), expected)


@pytest.mark.parametrize(
    ("snapshot", "expected"),
    [
        (None, [3, 1, 35, 1]),
        ("2024-01-05", [2, 0, 34, 0]),
        ("2024-01-04T13:00+01:00", [2, -1, 34, 0]),
    ],
)
def test_recency_with_default_and_explicit_snapshots(
    four_customers, snapshot, expected
):
    rfm_df = features.customer_rfm(four_customers, snapshot)
    assert [
        recency for _, recency in rows_of(rfm_df, "customer_id", "recency")
    ] == expected


def test_rfm_accepts_timestamp_typed_column(four_customers):
    time_col = "transaction_start_time"
    typed_df = four_customers.withColumn(time_col, parse_instant(col(time_col)))
    assert_same_rows(
        features.customer_rfm(typed_df), features.customer_rfm(four_customers)
    )


def test_error_lists_missing_columns_in_order(four_customers):
    with pytest.raises(MissingColumnsError, match=r"\['amount', 'txn_value'\]"):
        features.customer_features(four_customers.drop("txn_value", "amount"))
    with pytest.raises(MissingColumnsError, match="transaction_start_time"):
        timeline.with_datetime_features(four_customers.drop("transaction_start_time"))


def test_features_handle_missing_values_and_null_customer_id(spark):
    df = transactions(
        spark,
        {"customer_id": "blank", "amount": math.nan, "transaction_start_time": "junk"},
        {"customer_id": "early", "transaction_start_time": "2024-01-01"},
        {"transaction_start_time": "2024-01-11"},
    )
    by_customer = collect_by_key(features.customer_features(df), "customer_id")
    assert (
        by_customer.keys() == {"blank", "early"}
        and by_customer["early"]["recency"] == 11
    )
    blank_features = [by_customer["blank"][name] for name in FEATURES]
    assert blank_features == [0, None, 0, 0, 0, None, 0, 0] + [None] * 8


def test_transaction_count_falls_back_to_amount_without_id_column(spark):
    df = transactions(spark, {"customer_id": "a", "amount": 5.0}, {"customer_id": "a"})
    for input_df, count in ((df, 0), (df.drop("transaction_id"), 1)):
        assert rows_of(
            features.aggregate_customer_spending(input_df), "transaction_count"
        ) == [(count,)]


def test_stddev_of_identical_amounts_is_exactly_zero(spark):
    df = transactions(spark, *[{"customer_id": "a", "amount": 0.1}] * 29).repartition(5)
    assert rows_of(features.aggregate_customer_spending(df), "std_amount") == [(0.0,)]


def test_mode_breaks_ties_by_smallest_value_in_native_type(spark):
    values = [("b", 100), ("B", 9), ("é", 20), (None, None), (None, None)]
    records = (
        {"customer_id": "a", "channel_id": c, "country_code": n} for c, n in values
    )
    df = transactions(spark, *records).select(
        "customer_id", "country_code", "channel_id"
    )
    modes_df = features.customer_modes(df)
    assert modes_df.columns == [
        "customer_id",
        "most_common_country_code",
        "most_common_channel_id",
    ]
    assert rows_of(modes_df) == [("a", 9, "B")]


def test_returns_only_numeric_features_without_categorical_columns(four_customers):
    minimal_df = four_customers.select(
        "customer_id", "amount", "txn_value", "transaction_start_time"
    )
    result_df = features.customer_features(minimal_df)
    assert feature_names(result_df) == list(FEATURES[:9]) and result_df.count() == 4


def test_datetime_features_use_utc(spark):
    df = transactions(spark, {"transaction_start_time": "2024-03-01T01:30:00+03:00"})
    datetime_cols = [f"transaction_{part}" for part in ("hour", "day", "month", "year")]
    assert rows_of(timeline.with_datetime_features(df), *datetime_cols) == [
        (22, 29, 2, 2024)
    ]


def test_monthly_rfm_includes_inactive_customers_and_skips_empty_months(spark):
    base_record = {"customer_id": "a", "transaction_id": "t", "txn_value": 5}
    df = transactions(
        spark,
        {**base_record, "transaction_start_time": "2024-01-31T23:00:00Z"},
        {"transaction_start_time": "2024-03-15"},
        {**base_record, "transaction_start_time": "2024-04-01"},
        {**base_record, "transaction_start_time": "junk"},
    )
    assert rows_of(timeline.compute_monthly_rfm(df)) == [
        ("a", datetime(2024, 2, 1), 1, 5, 0),
        ("a", datetime(2024, 4, 1), 1, 5, 60),
        ("a", datetime(2024, 5, 1), 2, 10, 30),
    ]


def test_cleaning_drops_invalid_rows_fills_nulls_and_is_idempotent(spark):
    df = transactions(
        spark,
        {"customer_id": "a", "amount": 1.0, "channel_id": ""},
        {"customer_id": "b", "amount": math.nan},
        {"amount": 1.0},
    )
    cleaned_df = cleaning.clean_transactions(df)
    assert rows_of(cleaned_df, "txn_value", "channel_id", "product_id") == [
        (0, "", "Missing")
    ]
    assert_same_rows(cleaning.clean_transactions(cleaned_df), cleaned_df)


def test_distinguishes_redelivered_from_conflicting_duplicates(spark):
    df = transactions(
        spark,
        {"transaction_id": "resent", "batch_id": "1", "amount": math.nan},
        {"transaction_id": "resent", "batch_id": "2"},
        {"transaction_id": "changed", "amount": 1.0},
        {"transaction_id": "changed", "amount": 2.0},
        {"transaction_id": "single"},
        {},
        {},
    )
    expected = [("changed", 2, 0, 2, True), ("resent", 2, 2, 1, False)]
    assert rows_of(cleaning.find_duplicate_transaction_ids(df)) == expected


def test_columns_are_selected_by_type(four_customers):
    df = four_customers.withColumn("flag", lit(True))
    assert numeric_columns(df) == ["amount", "txn_value"]
    assert numeric_columns(df, exclude=["amount"], booleans=True) == [
        "txn_value",
        "flag",
    ]
    string_cols = ["transaction_start_time", "product_category", "channel_id"]
    assert text_columns(df, exclude=IDENTIFIERS) == string_cols
