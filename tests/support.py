"""Helpers for creating test DataFrames and comparing results."""

import math
import re
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from txnscore.plans.shapes import create_local_table
from txnscore.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def table(spark, schema, *rows):
    return create_local_table(spark, rows, schema)


def numbers(spark, values, data_type="double"):
    return create_local_table(spark, ([value] for value in values), f"x {data_type}")


def evaluate_on(spark, expression, values, data_type):
    """Evaluate an expression over ``values`` as column ``x``, preserving input order."""
    results = numbers(spark, values, data_type).select(expression).toArrow().column(0)
    return list(map(_normalize_value, results.to_pylist()))


def transactions(spark, *records):
    """Create a DataFrame with the full transaction schema from dicts; omitted columns are null."""
    rows = ([record.get(name) for name in TRANSACTION_COLUMNS] for record in records)
    return create_local_table(spark, rows, TRANSACTION_SCHEMA)


def rows_of(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps as naive UTC."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (
        arrow_table.column(name).to_pylist()
        for name in columns or arrow_table.column_names
    )
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*values)), key=_sort_key
    )


def collect_by_key(df, key, value=None):
    """Map each key to its row, or to its ``value`` column if given. Keys must be unique."""
    records = [
        {n: _normalize_value(v) for n, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]
    assert len({record[key] for record in records}) == len(records)
    return {record[key]: record[value] if value else record for record in records}


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(rows, key=_sort_key) if isinstance(rows, list) else rows_of(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_timestamp(
            actual_field.type
        ), actual_field.name
    assert_same_rows(actual, expected)


def pairwise_auc(labels, scores):
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df):
    """Return the names of all columns shuffled in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return [(v is None, float(f"{v:.8g}") if isinstance(v, float) else v) for v in row]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
