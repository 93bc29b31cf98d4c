"""Tests that the utilities for large and skewed tables match their unoptimized equivalents."""

import math
from collections import Counter
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    collect_by_key,
    numbers,
    physical_plan,
    rows_of,
    table,
)
from txnscore.plans import quantiles, skew
from txnscore.plans.abbreviations import CODES_PER_COLUMN, DictionaryEncoder
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.ranking import with_average_ranks
from txnscore.plans.scratch import materialize, scratch_scope

QUANTILE_LEVELS = [Fraction(step, 8) for step in range(9)]
_random = np.random.default_rng(3)
EDGE_CASE_COLUMNS = {
    "heavy_tails": _random.standard_cauchy(3000) * 1e6,
    "crowded": 1e9 + _random.random(3000) * 1e-3,
    "mostly_tied": np.concatenate(
        [np.zeros(1500), np.full(1000, 7.0), 7 + _random.random(500)]
    ),
    "neighbouring_doubles": 1 + _random.integers(40, size=3000) * 2.0**-52,
    "all_magnitudes": _random.choice([-1, 1], 3000)
    * 10.0 ** _random.uniform(-320, 307, 3000),
}


@pytest.mark.parametrize("cells_per_pass", [50_000, 16])
def test_quantiles_are_exact_for_edge_case_distributions(
    spark, monkeypatch, cells_per_pass
):
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", cells_per_pass)
    schema = ", ".join(f"{name} double" for name in EDGE_CASE_COLUMNS)
    df = table(spark, schema, *zip(*EDGE_CASE_COLUMNS.values()))
    stats = quantiles.exact_quantiles(
        df, {name: col(name) for name in EDGE_CASE_COLUMNS}, QUANTILE_LEVELS
    )
    for name, values in EDGE_CASE_COLUMNS.items():
        expected = np.quantile(values, [float(level) for level in QUANTILE_LEVELS])
        actual = [stats[name].quantile(level) for level in QUANTILE_LEVELS]
        assert actual == pytest.approx(expected, rel=1e-15, abs=0), name


def test_quantiles_handle_infinities_and_all_null_columns(spark):
    df = numbers(spark, [-math.inf, 1.0, 2.0, 3.0, math.inf, None])
    stats = quantiles.exact_quantiles(
        df, {"x": col("x"), "none": lit(None)}, QUANTILE_LEVELS
    )
    assert [stats["x"].quantile(level) for level in QUANTILE_LEVELS[::2]] == [
        -math.inf,
        1,
        2,
        3,
        math.inf,
    ]
    assert stats["none"].quantile(QUANTILE_LEVELS[4]) is None


def test_order_statistics_preserve_bigint_precision(spark):
    df = numbers(spark, [2**62 + offset for offset in range(99)], "bigint")
    stats = quantiles.compute_order_statistics(
        df, {"x": col("x")}, lambda n: [n // 2], "bigint"
    )
    assert stats["x"].value_at(49) == 2**62 + 49


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (1/3 a single hot key, 1/3 null keys) and a lookup table."""
    keys = ["hot"] * 300 + [None] * 300 + [f"k{i}" for i in range(300)]
    facts_df = table(
        spark, "key string, n int", *((key, n) for n, key in enumerate(keys))
    )
    lookup_df = table(
        spark, "key string, code int", ("hot", -1), ("k7", 7), ("unused", 0)
    )
    return facts_df, lookup_df


def test_detects_low_parallelism_without_executing_query(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, num_cores):
        path = str(tmp_path / f"{num_files} files, 100% full")
        spark.range(1000, numPartitions=num_files).write.parquet(path)
        failing_df = (
            spark.read.parquet(path).where("raise_error('was run') IS NULL").distinct()
        )
        assert skew.has_low_parallelism(failing_df) == (2 * num_files <= num_cores)


@pytest.mark.parametrize("key", ["7L", "'text'", "X'00FF'", "string(NULL)"])
def test_finds_hot_keys_of_primitive_types(spark, large_table_routes, key):
    df = spark.range(50).selectExpr(f"{key} AS key")
    assert rows_of(skew.find_hot_keys(df, "key"), "_hot_key") == rows_of(df.distinct())


def test_broadcasts_lookup_only_within_size_threshold(skewed, monkeypatch):
    facts_df, lookup_df = skewed
    assert "BroadcastHashJoin" in physical_plan(
        skew.join_lookup(facts_df, lookup_df, "key")
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    assert not skew.fits_broadcast(lookup_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(skewed, large_table_routes, how):
    facts_df, lookup_df = skewed
    assert_same_rows(
        skew.join_lookup(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_balances_hot_keys_across_partitions(skewed, large_table_routes):
    joined_df = skew.join_lookup(*skewed, "key", "left")
    partition_sizes = Counter(
        rows_of(joined_df.withColumn("task", spark_partition_id()), "task")
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 150


def test_dictionary_encoder_encodes_only_frequent_strings_and_round_trips(spark):
    common = ["", " a", "a", "A", "\u00e9", "e\u0301", 'say "a", \\', "\0"]
    rare = [f"rare {i:03}" for i in range(2 * CODES_PER_COLUMN)]
    texts = [*common, None, "long" * 200] * 2 + rare
    df = table(
        spark,
        "n int, kind string, blank string",
        *((*r, None) for r in enumerate(texts)),
    )
    encoder = DictionaryEncoder(df, df.columns)
    encoded_df = encoder.shorten(df)
    unencoded_values = {None, "long" * 200, *rare[CODES_PER_COLUMN - len(common) :]}
    assert {kind for (kind,) in rows_of(encoded_df, "kind")} == unencoded_values
    assert encoder.expand(encoded_df).dtypes == df.dtypes
    assert_same_rows(encoder.expand(encoded_df), df)


def test_dictionary_encoder_preserves_invalid_utf8_bytes(spark):
    # Synthetic invalid UTF-8 bytes, alongside the Unicode replacement character (U+FFFD).
    df = spark.sql(
        "SELECT string(unhex(x)) AS kind FROM VALUES ('EFBFBD'), ('FE'), ('FF') t(x)"
    )
    encoder = DictionaryEncoder(df, ["kind"])
    decoded_df = encoder.expand(encoder.shorten(df))
    assert rows_of(decoded_df.select(F.hex("kind"))) == [("EFBFBD",), ("FE",), ("FF",)]


@pytest.mark.parametrize(
    ("how", "hot_rows", "categories"),
    [("left", 20, ["kind"]), ("inner", 10**6, ["kind", "key"]), ("left", 10**6, ["n"])],
)
def test_dictionary_encoded_join_matches_standard_join(
    skewed, large_table_routes, monkeypatch, how, hot_rows, categories
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    facts_df, lookup_df = skewed
    facts_df = facts_df.union(facts_df).withColumn(
        "kind", expr("string(nullif(n % 200, 0))")
    )
    for df in (facts_df, facts_df.limit(0)):
        joined_df = skew.join_lookup(df, lookup_df, "key", how, categories)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_encoded_join_uses_shuffled_hash_join_with_bounded_lookup_partitions(
    spark, large_table_routes, monkeypatch
):
    monkeypatch.setattr(skew, "LOOKUP_ROWS_PER_TASK", 10)
    lookup_df = spark.range(300)
    joined_df = skew.join_lookup(
        lookup_df.withColumn("kind", lit("a")), lookup_df, "id", "left", ["kind"]
    )
    plan = physical_plan(joined_df)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert plan.count("Exchange") == plan.count(", 30), REPARTITION") == 2


def test_finds_all_hot_keys_at_high_cardinality(spark, large_table_routes):
    df = spark.range(20 * 12_000).selectExpr("id % 12000 AS key")
    assert skew.find_hot_keys(df, "key").count() == 12_000


@pytest.mark.parametrize("broadcast_rows", [0, 2], ids=["joined", "broadcast"])
def test_aggregates_hot_and_non_hot_keys_exactly_once(
    skewed, large_table_routes, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)

    def aggregate_sequentially(df):
        return skew.aggregate_keys_sequentially(
            df, "key", {"sum": F.sum("n")}
        ).withColumn("hot", lit(0))

    def aggregate_with_groupby(df):
        return df.groupBy("key").agg(F.sum("n").alias("sum"), lit(1).alias("hot"))

    summary_df = skew.summarize_by_key(
        skewed[0], "key", ordinary=aggregate_sequentially, hot=aggregate_with_groupby
    )
    assert_same_rows(
        summary_df.drop("hot"), aggregate_with_groupby(skewed[0]).drop("hot")
    )
    assert rows_of(summary_df.where("hot = 1"), "key") == [("hot",), (None,)]


def test_ranks_average_ties_and_skip_nulls_across_partitions(spark, large_table_routes):
    values = [None, None, *np.random.default_rng(0).integers(40, size=200).tolist()]
    df = table(spark, "id int, x int", *enumerate(values))
    ranks = collect_by_key(with_average_ranks(df, {"rank": col("x")}), "id", "rank")
    assert ranks == {0: None, 1: None, **pd.Series(values).rank().dropna().to_dict()}


def test_materialize_writes_to_shared_folder(spark, shared_folder):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and all(
        shared_folder in path for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_own_tables_including_from_worker_threads(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    with scratch_scope():
        outer_path = create_scratch_file()
        with scratch_scope():
            (inner_path,) = run_concurrently(spark, [create_scratch_file])
        assert outer_path.exists() and not inner_path.exists()
    assert not outer_path.exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(5).count]) == [
        2,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
