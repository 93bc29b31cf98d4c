"""Tests for Weight of Evidence (WoE) against hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    rows_of,
    shuffled_columns,
    table,
)
from txnscore.operators import woe
from txnscore.queries import evidence
from txnscore.schema import MissingColumnsError

NUMERIC_SCHEMA = "x double, is_high_risk int"


def test_low_cardinality_feature_gets_one_bucket_per_value(spark):
    df = table(spark, NUMERIC_SCHEMA, (1, 1), (1, 0), (2, 0), (2, 0))
    expected = [
        ("x", 1, 1.0, 1.0, 2, 1, 1, 0.75, 0.375, math.log(0.5), -0.375 * math.log(0.5)),
        ("x", 2, 2.0, 2.0, 2, 0, 2, 0.25, 0.625, math.log(2.5), 0.375 * math.log(2.5)),
    ]
    assert_same_rows(woe.compute_numeric_woe(df, ["x"]), expected)
    ranking = rows_of(woe.WoeEncoder(df, ["x"]).information_values())
    assert ranking == [("x", "category", 2, pytest.approx(0.603539), 1)]


def test_quantile_woe_includes_empty_buckets_and_excludes_nulls(spark):
    df = table(
        spark,
        NUMERIC_SCHEMA,
        *((x, int(x < 3)) for x in (1, 2, 3, 3, 3, 4, 5, 6)),
        (None, 1),
    )
    buckets = collect_by_key(woe.compute_numeric_woe(df, ["x"]), "bucket_no")
    assert [buckets[bucket_no]["row_count"] for bucket_no in sorted(buckets)] == [
        2,
        3,
        0,
        1,
        2,
    ]
    assert (buckets[3]["bad_dist"], buckets[3]["good_dist"]) == (0.5 / 4.5, 0.5 / 8.5)


def test_low_cardinality_feature_puts_nulls_in_last_bucket(spark):
    df = table(spark, NUMERIC_SCHEMA, (7, 0), (None, 1), (math.nan, 1))
    buckets = rows_of(
        woe.compute_numeric_woe(df, ["x"]), "bucket_no", "upper_edge", "bad"
    )
    assert buckets == [(1, 7, 0), (2, None, 2)]


def test_null_category_maps_to_missing_and_null_label_only_adds_to_row_count(spark):
    df = table(
        spark, "x string, is_high_risk int", (None, 1), ("Missing", 0), ("", None)
    )
    buckets = rows_of(
        woe.categorical_woe(df, ["x"]), "bucket", "row_count", "bad", "good"
    )
    assert buckets == [("", 1, 0, 0), ("Missing", 2, 1, 1)]


def test_label_join_shuffles_encoded_categories(
    spark, tiny_dir, large_table_routes, monkeypatch
):
    monkeypatch.setattr(woe, "categorical_woe", lambda labelled, features: labelled)
    labelled_df = evidence.woe_transaction_level(spark, tiny_dir)
    assert (
        "_codes" in shuffled_columns(labelled_df)
        and "_codes" not in labelled_df.columns
    )


def test_encoder_applies_fitted_buckets_to_new_rows(spark):
    schema = "x double, kind string, is_high_risk int"
    train_df = table(
        spark, schema, *((x, "ab"[x > 5], int(x < 5)) for x in range(1, 12))
    )
    encoder = woe.WoeEncoder(train_df, ["x", "kind"])
    numeric_woe = collect_by_key(encoder.numeric_table, "bucket_no", "woe")
    category_woe = collect_by_key(encoder.category_table, "bucket", "woe")
    values = [(-9, "a"), (3, "b"), (3.5, "A"), (99, None), (None, "a")]
    new_df = table(spark, "x double, kind string", *values)
    assert rows_of(encoder.encode(new_df), "x", "x_woe", "kind_woe") == [
        (-9, numeric_woe[1], category_woe["a"]),
        (3, numeric_woe[1], category_woe["b"]),
        (3.5, numeric_woe[2], None),
        (99, numeric_woe[5], None),
        (None, None, category_woe["a"]),
    ]
    assert (
        encoder.encode(new_df, default=0.0).dropna(subset=["x_woe", "kind_woe"]).count()
        == 5
    )


def test_missing_feature_or_target_raises_with_column_names(spark):
    with pytest.raises(MissingColumnsError, match=r"\['is_high_risk', 'y'\]"):
        woe.compute_numeric_woe(table(spark, "x double"), ["x", "y"])


def test_approx_buckets_have_edges_near_quintiles_and_exact_counts(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/risk_labels.parquet").dropna()
    pdf = pd.read_parquet(f"{data_dir}/raw_transactions.parquet").merge(labels)
    actual = (
        evidence.approx_woe_buckets(spark, data_dir).toPandas().sort_values("bucket_no")
    )
    assert set(actual["feature"]) == {"amount", "txn_value"}
    for name, buckets in actual.groupby("feature"):
        values = pdf[name].dropna()
        edges = [buckets["lower_edge"].min(), *buckets["upper_edge"]]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        for level, edge in zip(np.linspace(0, 1, 6), edges, strict=True):
            assert (
                np.mean(values < edge) - 0.005
                <= level
                <= np.mean(values <= edge) + 0.005
            )
        by_bucket = pdf.groupby(
            pd.cut(pdf[name], edges, include_lowest=True), observed=False
        )
        assert buckets["bad"].tolist() == by_bucket["is_high_risk"].sum().tolist()
        assert (buckets["bad"] + buckets["good"]).tolist() == by_bucket.size().tolist()
