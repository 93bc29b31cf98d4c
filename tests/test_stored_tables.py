"""Tests that output folders and the feature store handle failures, reruns and duplicate batches."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, pmod, raise_error, xxhash64

from tests.support import assert_same_rows, rows_of, transactions
from txnscore.jobs.feature_store import FeatureStore
from txnscore.operators.features import customer_features
from txnscore.sources import outputs
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import load_table


def test_partial_write_failure_preserves_previous_output(spark, tmp_path):
    OutputFolder(spark, tmp_path).replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(PySparkException):
        OutputFolder(spark, tmp_path).replace({"a": spark.range(9), "b": failing_df})
    assert OutputFolder(spark, tmp_path).read("a").count() == 1


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path):
    OutputFolder(spark, tmp_path).replace({"a": spark.range(1)})
    folder = OutputFolder(spark, tmp_path)
    versions = folder.editions
    for row_count in (2, 3, 4):
        folder.replace({"a": spark.range(row_count)})
        versions += folder.editions
    assert [Path(version.path).exists() for version in versions] == [
        True,
        False,
        True,
        True,
    ]
    assert folder.superseded() == versions[::2]
    (current_version,) = (tmp_path / "_current").read_text().split()
    assert spark.read.parquet(f"{tmp_path}/{current_version}/a").count() == 4
    assert OutputFolder(spark, tmp_path).read("a").count() == 4


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutputFolder(spark, tmp_path).read("a")


def test_incremental_merges_match_full_recompute(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "EDITIONS_BEFORE_REWRITE", 2)
    df = load_table(spark, tiny_dir, "raw_transactions")
    bucket = pmod(xxhash64("batch_id"), lit(4))
    merged = [
        FeatureStore(spark, tmp_path).merge(
            df.filter(bucket == bucket_id), f"in/part-{bucket_id}"
        )
        for bucket_id in (3, 0, 3, 2, 0, 1)
    ]
    assert merged == [True, True, False, True, False, True]
    assert_same_rows(FeatureStore(spark, tmp_path).read(), customer_features(df))


def test_failure_before_commit_leaves_store_unchanged(spark, tmp_path, stop_once):
    txn = {
        "customer_id": "a",
        "transaction_id": "t",
        "transaction_start_time": "2024-01-05",
    }
    late_txn = {**txn, "amount": 1e9 + 2, "transaction_start_time": "2024-01-01"}
    second_batch = transactions(
        spark, late_txn, {"transaction_start_time": "2024-01-10"}
    )
    columns = ("frequency", "recency", "std_amount")
    FeatureStore(spark, tmp_path).merge(
        transactions(spark, {**txn, "amount": 1e9}), "first"
    )
    stop_once("before")
    with pytest.raises(InterruptedError):
        FeatureStore(spark, tmp_path).merge(second_batch, "second")
    store = FeatureStore(spark, tmp_path)
    assert rows_of(store.read(), *columns) == [(1, 1, 0)]
    store.merge(second_batch, "second")
    assert rows_of(store.read(), *columns) == [(2, 6, pytest.approx(2**0.5))]


def test_merging_fractional_values_widens_column_type(spark, tmp_path):
    integer_df = transactions(spark, {"customer_id": "a", "txn_value": 2})
    store = FeatureStore(spark, tmp_path)
    fractional_df = integer_df.withColumn("txn_value", lit(0.5))
    for name, df in {
        "first": integer_df,
        "second": fractional_df,
        "third": integer_df,
    }.items():
        store.merge(df, name)
    assert rows_of(store.read(), "monetary") == [(4.5,)]
