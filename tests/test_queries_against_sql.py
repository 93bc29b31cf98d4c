"""Tests that every query with reference SQL returns the same rows as DuckDB."""

import random
import re
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, physical_plan
from txnscore.queries import catalog

TABLES = (
    "raw_transactions",
    "export_lines",
    "risk_labels",
    "scoring_requests",
    "holdout_predictions",
    "training_runs",
    "model_registry",
    "model_numeric_terms",
    "model_category_terms",
)
TABLES_WITH_DUPLICATES = ("raw_transactions", "scoring_requests", "holdout_predictions")
NON_NULL_COLUMNS = {
    *("file_id", "line_no", "line_text", "request_id", "received_at"),
    *("run_id", "job_id", "experiment", "model_family", "started_at"),
}
SIZE_DEPENDENT_QUERIES = (
    "ingest_csv_exports",
    "csv_inferred_types",
    "duplicate_transaction_ids",
    "customer_features",
    "customer_time_habits",
    "segment_risk_rank",
    "woe_encode_customers",
    "woe_transaction_level",
    "one_hot_encode",
    "preprocessor_fit",
    "roc_auc",
    "score_requests_batch",
    "stream_current_scores",
)
# These queries run against the empty and null-filled tables even in non-exhaustive test runs.
ALWAYS_BARE = (
    "ingest_csv_exports",
    "customer_features",
    "profile_report",
    "wide_feature_matrix",
    "model_version_lineage",
    "drift_report",
)

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in catalog().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def roughened_dir(tiny_dir, tmp_path_factory):
    """Write the tiny dataset shuffled, with duplicates and ~20% of transaction values nulled."""
    output_dir = tmp_path_factory.mktemp("roughened")
    rng = random.Random(7)
    for name in TABLES:
        source = pq.read_table(f"{tiny_dir}/{name}.parquet")
        rows = source.to_pylist()
        if name == "raw_transactions":
            rows = [
                {c: v for c, v in row.items() if rng.random() > 0.2} for row in rows
            ]
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + rows[5:6] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module", params=[0, 3], ids=["no_rows", "blank_rows"])
def bare_dir(request, tiny_dir, tmp_path_factory):
    """Copy the model tables and write the others either empty or with a few mostly null rows."""
    output_dir = tmp_path_factory.mktemp("bare")
    for name in TABLES:
        source = pq.read_table(f"{tiny_dir}/{name}.parquet")
        if not name.startswith("model_"):
            rows = [
                {"customer_id": str(i), "is_high_risk": 1}
                | {column: row[column] for column in row.keys() & NON_NULL_COLUMNS}
                for i, row in enumerate(source.slice(0, request.param).to_pylist())
            ]
            source = pa.Table.from_pylist(rows, source.schema)
        pq.write_table(source, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan(result))
    assert_matches_sql(result, sql, data_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_with_nulls_and_duplicates(spark, roughened_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, roughened_dir), sql, roughened_dir)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(n, marks=() if n in ALWAYS_BARE else pytest.mark.exhaustive)
        for n in QUERIES_WITH_SQL
    ],
)
def test_query_matches_sql_on_empty_or_null_input(spark, bare_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, bare_dir), sql, bare_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths_match_sql(
    spark, roughened_dir, large_table_routes, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, roughened_dir), sql, roughened_dir)
