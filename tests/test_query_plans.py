"""Tests for scans and shuffles in the most expensive queries, which drive their cost at scale."""

import re

import pytest

from tests.support import physical_plan
from txnscore.operators.features import summarize_customers
from txnscore.queries import catalog
from txnscore.sources.tables import load_table


@pytest.fixture
def plan_of(spark, tiny_dir, settings):
    """Return a function mapping a query name to its physical plan, with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    return lambda name: physical_plan(catalog()[name](spark, tiny_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("rfm_at_snapshot", 1),
        ("customer_modes", 1),
        ("customer_time_habits", 1),
        ("features_and_target", 2),
        ("one_hot_encode", 0),
        ("iqr_outliers", 0),
    ],
)
def test_query_has_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"Exchange (hash|range)partitioning", plan_of(name))) == shuffles
    )


def test_customer_features_scan_parse_and_shuffle_once(spark, tiny_dir, plan_of):
    plan = physical_plan(
        summarize_customers(load_table(spark, tiny_dir, "raw_transactions"))
    )
    assert [plan.count(op) for op in ("FileScan", "timestamp_seconds", "Exchange")] == [
        1,
        1,
        1,
    ]
    assert "raw_transactions" not in plan_of("customer_features") + plan_of(
        "customer_rfm"
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("rfm_at_snapshot")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = [
        "transaction_id",
        "customer_id",
        "txn_value",
        "transaction_start_time",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_top_categories_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan_of("top_categories"))
