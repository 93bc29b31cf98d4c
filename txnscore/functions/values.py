"""Helpers for missing values, and aggregates that stay exact on constant or empty input."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    negative,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains special characters."""
    return col(quoted(name))


def to_sql_literal(value: float) -> str:
    """Format a number as a SQL literal without losing precision."""
    return str(value) if isinstance(value, int) else f"double('{float(value)!r}')"


def constant(value: dict | list, data_type: str) -> Column:
    """Build a nested literal in one call instead of one per element. Spark constant-folds it."""
    return from_json(lit(json.dumps(value)), data_type)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that both are treated as missing."""
    is_floating = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return nanvl(named(name), lit(None)) if is_floating else named(name)


def finite_or_null(df: DataFrame, name: str) -> Column:
    """Cast a numeric column to bigint or double, replacing NaN and infinite values with null."""
    if isinstance(df.schema[name].dataType, IntegralType):
        return named(name).cast("bigint")
    value = f"double({quoted(name)})"
    return expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def as_double(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def clamp_to_finite(value: Column) -> Column:
    """Clamp a non-null number to a finite range so that weighted sums do not produce NaN."""
    return least(greatest(value, lit(-1e300)), lit(1e300))


def mean(value: Column) -> Column:
    """Aggregate: return the mean, with no rounding error when all values are equal."""
    return when(is_constant(value), F.min(value).cast("double")).otherwise(avg(value))


def sample_std(value: Column) -> Column:
    """Aggregate: return the sample standard deviation.

    The result is null for fewer than two values, and otherwise exactly 0 if all values are equal.
    """
    return when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        stddev_samp(value)
    )


def spread(value: Column) -> Column:
    """Aggregate: return the z-score divisor (population standard deviation, or 1 if constant)."""
    return when(is_constant(value), 1.0).otherwise(stddev_pop(value))


def is_constant(value: Column) -> Column:
    """Aggregate: check whether all values are equal.

    Compares min and max because rounding errors can give equal values a nonzero variance.
    """
    return F.min(value) == F.max(value)


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate: return the non-null mode from value counts, breaking ties by smallest value."""
    sort_key = struct(negative(count).alias("deficit"), value.alias("value"))
    return F.min(when(isnotnull(value), sort_key)).getField("value")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
