"""Tests for exact profiling on edge-case columns and the error bounds of approximate profiling."""

import math
from collections import Counter
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    collect_by_key,
    numbers,
    rows_of,
    table,
    transactions,
)
from txnscore.jobs.report import write_report
from txnscore.operators import distributions, profiling, sketches
from txnscore.queries import profiles
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import load_table


@pytest.fixture
def awkward(spark):
    rows = [(1.0, 0.1, 5, None), (2.0, 0.1, None, math.nan), (3.0, 0.1, None, None)]
    schema = "`a.b` double, constant double, single int, empty double"
    return table(
        spark, schema, *rows, (10.0, None, None, None), (math.nan, None, None, None)
    )


@pytest.fixture(scope="module")
def raw(data_dir):
    return pd.read_parquet(f"{data_dir}/raw_transactions.parquet")


def test_describe_handles_constant_single_value_and_empty_columns(awkward):
    expected = [
        ("a.b", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("constant", 3, 0.1, 0.0, *[0.1] * 5),
        ("empty", 0, *[None] * 7),
        ("single", 1, 5.0, None, *[5.0] * 5),
    ]
    assert_same_rows(distributions.describe_numeric(awkward), expected)
    assert rows_of(sketches.approx_describe_numeric(awkward))[1:] == expected[1:]


def test_correlation_is_null_for_constant_column(awkward):
    matrix = {
        (a, b): stats
        for a, b, *stats in rows_of(distributions.correlation_matrix(awkward))
    }
    assert len(matrix) == 16 and matrix.pop(("a.b", "a.b")) == [4, 1.0]
    assert matrix["a.b", "constant"] == matrix["constant", "a.b"] == [3, None]
    assert all(correlation is None for _, correlation in matrix.values())


def test_histograms_keep_empty_bins_and_pad_constant_range(awkward):
    bins = rows_of(distributions.histograms(awkward, ["single", "empty"]))
    assert len(bins) == 50 and (bins[0][2], bins[-1][3]) == (4.5, 5.5)
    assert [(bin_no, count) for _, bin_no, _, _, count in bins if count] == [(26, 1)]


@pytest.mark.parametrize(
    ("values", "upper_edges", "counts"),
    [
        (range(1, 12), [3, 5, 7, 9, 11], [3, 2, 2, 2, 2]),
        ([1, 2, 3, 3, 3, 4, 5, 6, math.inf], [2.4, 3, 3.2, 4.6, 6], [2, 3, 0, 1, 2]),
        ([1, 2, 3, 4, 5, 5], [], []),
    ],
)
def test_equal_frequency_buckets(spark, values, upper_edges, counts):
    buckets = distributions.quantile_buckets(numbers(spark, values))
    assert rows_of(buckets, "upper_edge", "row_count") == list(zip(upper_edges, counts))


def test_boxplot_stats_and_iqr_outliers(spark):
    df = numbers(spark, [1, 2, 3, 4, 100, None, math.inf])
    assert rows_of(distributions.boxplot_stats(df)) == [("x", 2, 3, 4, -1, 7, 1, 4, 1)]
    assert rows_of(distributions.iqr_outliers(df, keep=[])) == [
        ("x", 100, "high", -1, 7)
    ]


def test_concentration_excludes_ties_beyond_cutoff(spark):
    top_df = distributions.concentration(
        numbers(spark, [9, 5, 5, 5, 1], "bigint"), ["x"], [1, 50]
    )
    assert rows_of(top_df) == [("x", 1, 1, 9, 9, 0.36), ("x", 50, 3, 5, 19, 0.76)]


def test_distinct_counts_treat_zero_and_negative_zero_as_equal(spark):
    df = numbers(spark, [0.0, -0.0, math.nan, None])
    assert rows_of(profiling.distinct_counts(df)) == [("x", 1, "category")]
    assert rows_of(sketches.approx_distinct_counts(df)) == [("x", 2, 1)]


def test_missing_percentage_rounds_half_to_even(spark):
    df = spark.range(4000).selectExpr(
        "nullif(id, 0) AS one", "if(id > 2, id, NULL) AS three", "id"
    )
    missing_df = profiling.missing_values(profiling.table_overview(df))
    assert rows_of(missing_df) == [("one", 2, 1, 0.02), ("three", 1, 3, 0.08)]


def test_approx_quartiles_are_within_rank_error(spark, data_dir, raw):
    actual = rows_of(profiles.approx_describe_numeric(spark, data_dir))
    assert len(actual) == 4
    for name, count, mean, std, min_value, *quartiles, max_value in actual:
        values = raw[name].dropna()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (mean, std) == pytest.approx((values.mean(), values.std()))
        for level, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                np.mean(values < value) - 0.001
                <= level
                <= np.mean(values <= value) + 0.001
            )


def test_approx_quantiles_weight_sketches_by_partition_size(spark):
    df = spark.range(0, 90_000, 1, 3).union(spark.range(90_000, 100_000, 1, 5))
    levels = distributions.quantile_levels(10)
    actual = sketches.approx_quantiles(df, {"id": col("id")}, levels, rank_error=0.001)[
        "id"
    ]
    assert actual == pytest.approx(range(0, 100_001, 10_000), abs=100)
    assert (actual[0], actual[-1]) == (0, 99_999)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, raw):
    actual = rows_of(profiles.approx_distinct_counts(spark, data_dir))
    assert len(actual) == 16
    for name, value_count, estimate in actual:
        assert estimate == pytest.approx(raw[name].nunique(), rel=0.03)
        assert estimate <= value_count == raw[name].count()


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, data_dir, raw
):
    actual = {
        row[:2]: row[2]
        for row in rows_of(profiles.approx_frequent_values(spark, data_dir))
    }
    for name in raw.select_dtypes(exclude="number"):
        non_null_count = raw[name].count()
        for value, count in Counter(raw[name].dropna()).items():
            if (name, value) in actual:
                assert (
                    abs(actual.pop((name, value)) - count)
                    <= 0.005 * non_null_count
                    <= count
                )
            else:
                assert count <= 0.01 * non_null_count
    assert not actual


def test_frequent_values_include_empty_strings(spark):
    df = table(
        spark, "x string, blank string", *((x, None) for x in ("", "", "a", None))
    )
    assert rows_of(sketches.approx_frequent_values(df)) == [("x", "", 2), ("x", "a", 1)]
    assert sketches.approx_frequent_values(df.where("x = 'b'")).isEmpty()


def test_frequent_values_handle_high_cardinality_and_partition_skew(spark):
    value_expr = (
        "if(id < 2100, 'early', if(id % 97 = 0, 'everywhere', string(id))) AS x"
    )
    result = sketches.approx_frequent_values(
        spark.range(0, 200_000, 1, 7).selectExpr(value_expr)
    )
    estimates = collect_by_key(result, "frequent_value", "count_estimate")
    assert estimates == pytest.approx({"early": 2100, "everywhere": 2040}, abs=500)


def test_report_sections_match_standalone_operators(spark, tiny_dir, tmp_path):
    amount_with_inf = when(col("amount") > 5000, math.inf).otherwise(col("amount"))
    df = load_table(spark, tiny_dir, "raw_transactions").withColumn(
        "endless", amount_with_inf
    )
    report = write_report(df, tmp_path)
    operators = {
        "table_overview": profiling.table_overview,
        "preview_rows": profiling.preview_rows,
        "top_categories": profiling.top_categories,
        "numeric_histograms": distributions.histograms,
        "boxplot_stats": distributions.boxplot_stats,
    }
    for section, operator in operators.items():
        assert_same_rows(report.read(section), operator(df))


def test_report_replaces_previous_output_and_lists_skipped_sections(spark, tmp_path):
    first = write_report(transactions(spark), tmp_path)
    assert first.read("summary").count() == 16 and first.read("skipped").isEmpty()
    assert rows_of(first.read("rfm_summary"), "customers") == [(0,)] * 4

    write_report(
        table(spark, "customer_id string, amount double", ("a", 1.0)), tmp_path
    )
    second = OutputFolder(spark, tmp_path)
    skipped = collect_by_key(second.read("skipped"), "section", "reason")
    assert skipped.keys() == {"correlation_matrix", "rfm_summary", "rfm_histograms"}
    assert "transaction_start_time, txn_value" in skipped["rfm_summary"]
    assert rows_of(second.read("summary"), "kind") == [("numeric",), ("text",)]


def measure_max_stage_tasks(spark, action):
    """Run an action and return its result and the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)


@pytest.fixture
def many_ids(spark):
    """Return a DataFrame sized for three tasks per core at 100 cells per task."""
    df = spark.range(150 * spark.sparkContext.defaultParallelism, numPartitions=2)
    return df.selectExpr("string(id) AS code", "string(nullif(id % 7, 0)) AS kind")


@pytest.mark.parametrize(
    "summary",
    [
        profiling.describe_categorical,
        profiling.distinct_counts,
        profiling.top_categories,
    ],
)
def test_summary_parallelism_scales_with_cell_count(
    spark, monkeypatch, many_ids, summary
):
    expected = rows_of(summary(many_ids))
    original_conf = spark.conf.getAll
    monkeypatch.setattr(profiling, "CELLS_PER_TASK", 100)
    actual, max_tasks = measure_max_stage_tasks(
        spark, lambda: rows_of(summary(many_ids))
    )
    assert actual == expected and max_tasks >= 3 * spark.sparkContext.defaultParallelism
    assert original_conf.items() <= spark.conf.getAll.items()


def test_text_profile_parallelism_scales_with_cell_count(spark, monkeypatch, many_ids):
    def collect_profile():
        return list(map(rows_of, profiling.text_profile(many_ids, many_ids.columns)))

    expected = collect_profile()
    monkeypatch.setattr(profiling, "CELLS_PER_TASK", 100)
    actual, max_tasks = measure_max_stage_tasks(spark, collect_profile)
    assert actual == expected and max_tasks >= 3 * spark.sparkContext.defaultParallelism
