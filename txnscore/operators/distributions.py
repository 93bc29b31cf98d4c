"""Exact distributions of numeric columns: summaries, buckets, box plots and correlations.

``columns`` defaults to all numeric columns. Most operators here scan their input two or three
times, so pass a stored table or ``materialize`` an expensive DataFrame first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    covar_pop,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from txnscore.functions.buckets import (
    bucket_number,
    equal_width_bin_number,
    equal_width_edges,
)
from txnscore.functions.values import (
    as_double,
    constant,
    finite_or_null,
    is_constant,
    mean,
    named,
    sample_std,
    total,
)
from txnscore.plans.quantiles import (
    Distribution,
    exact_quantiles,
    compute_order_statistics,
)
from txnscore.plans.shapes import (
    aggregate_to_rows,
    evaluated_once,
    unpivot_columns,
    struct_array,
    create_local_table,
)
from txnscore.schema import numeric_columns

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
WHISKER_IQR_MULTIPLIER = 1.5
TOP_PERCENTS = (1, 5, 10, 20, 50, 100)
HISTOGRAM_BINS = 50

_SUMMARY_SCHEMA = (
    "column_name string, value_count bigint, mean double, std double,"
    " min double, q1 double, median double, q3 double, max double"
)
_BOX_SCHEMA = (
    "column_name string, q1 double, median double, q3 double, lower_fence double,"
    " upper_fence double, lower_whisker double, upper_whisker double, outlier_count bigint"
)


class _BoxStats(NamedTuple):
    q1: float
    median: float
    q3: float
    lower_fence: float
    upper_fence: float


class NumericProfile(NamedTuple):
    """A table's row count and its ``describe_numeric``, ``boxplot_stats`` and ``histograms`` results."""

    row_count: int
    summary: DataFrame
    boxes: DataFrame
    histograms: DataFrame


def numeric_profile(df: DataFrame) -> NumericProfile:
    """Profile all numeric columns using a shared quantile search, aggregation and binning pass."""
    exprs = _finite_values(df, None)
    distributions = exact_quantiles(
        df, {name: as_double(name) for name in exprs}, QUARTILES
    )
    cols_with_inf = {
        n: e
        for n, e in exprs.items()
        if any(map(math.isinf, distributions[n].known_values()))
    }
    boxes = _compute_box_bounds(
        distributions | exact_quantiles(df, cols_with_inf, QUARTILES)
    )
    row_count, summary_rows, boxplot_rows, *ranges = df.agg(
        F.count("*"),
        struct_array(_summary_rows(_quartiles(distributions)), _SUMMARY_SCHEMA),
        struct_array(_boxplot_rows(exprs, boxes), _BOX_SCHEMA),
        *_min_max_aggregates(exprs),
    ).first()
    return NumericProfile(
        row_count,
        create_local_table(df.sparkSession, summary_rows, _SUMMARY_SCHEMA),
        create_local_table(df.sparkSession, boxplot_rows, _BOX_SCHEMA),
        _histograms(df, exprs, ranges, HISTOGRAM_BINS),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and interpolated quartiles."""
    exprs = {name: as_double(name) for name in resolve_columns(df, columns)}
    return numeric_summary(df, _quartiles(exact_quantiles(df, exprs, QUARTILES)))


def numeric_summary(
    df: DataFrame, quartiles: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Compute summary statistics in one pass and combine them with precomputed quartiles."""
    return aggregate_to_rows(df, _summary_rows(quartiles), _SUMMARY_SCHEMA)


def quantile_levels(bins: int) -> list[Fraction]:
    """Return the quantile levels 0, 1/bins, ..., 1."""
    return [Fraction(step, bins) for step in range(bins + 1)]


def quantile_edges(distribution: Distribution, bins: int) -> list[float]:
    """Return distinct equal-frequency bucket edges; empty for ``bins`` or fewer distinct values."""
    if len(distribution.known_values()) <= bins:
        return []
    return sorted({distribution.quantile(level) for level in quantile_levels(bins)})


def quantile_buckets(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    bin_counts: Sequence[int] = (5,),
) -> DataFrame:
    """Bin finite values into right-closed, equal-frequency buckets, once per bin count."""
    exprs = _finite_values(df, columns)
    levels = sorted({level for bins in bin_counts for level in quantile_levels(bins)})
    distributions = exact_quantiles(df, exprs, levels, distinct_up_to=max(bin_counts))
    bin_specs = [
        (n, bins, quantile_edges(distributions[n], bins))
        for n, bins in product(exprs, bin_counts)
    ]
    buckets = create_local_table(
        df.sparkSession,
        (
            (cut_no, name, bins, bucket_no, lower, upper)
            for cut_no, (name, bins, edges) in enumerate(bin_specs)
            for bucket_no, (lower, upper) in enumerate(pairwise(edges), 1)
        ),
        "cut_no int, column_name string, bins int, bucket_no int,"
        " lower_edge double, upper_edge double",
    )
    bucket_exprs = [bucket_number(name, edges[1:-1]) for name, _, edges in bin_specs]
    return _count_rows_per_bucket(
        buckets, "bucket_no", _select_aliased(df, exprs), bucket_exprs
    )


def histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, including empty bins."""
    exprs = _finite_values(df, columns)
    return _histograms(df, exprs, df.agg(*_min_max_aggregates(exprs)).first(), bins)


def boxplot_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return quartiles, fences, whiskers and outlier count for each column with finite values."""
    exprs = _finite_values(df, columns)
    boxes = _compute_box_bounds(exact_quantiles(df, exprs, QUARTILES))
    return aggregate_to_rows(df, _boxplot_rows(exprs, boxes), _BOX_SCHEMA)


def iqr_outliers(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per value strictly outside the IQR fences, with its row's ``keep`` columns."""
    exprs = _finite_values(df, columns)
    boxes = _compute_box_bounds(exact_quantiles(df, exprs, QUARTILES))
    outlier_exprs = {
        name: when(~exprs[name].between(box.lower_fence, box.upper_fence), exprs[name])
        for name, box in boxes.items()
    }
    fences = create_local_table(
        df.sparkSession,
        ((name, box.lower_fence, box.upper_fence) for name, box in boxes.items()),
        "column_name string, lower_fence double, upper_fence double",
    )
    side = when(col("outlier_value") < col("lower_fence"), "low").otherwise("high")
    return (
        unpivot_columns(
            df, outlier_exprs, "column_name", "outlier_value", "double", keep
        )
        .filter(isnotnull("outlier_value"))
        .join(broadcast(fences), "column_name")
        .select(
            *keep,
            "column_name",
            "outlier_value",
            side.alias("side"),
            *fences.columns[1:],
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, over rows where both are finite.

    The result is null if either column is constant, a case in which Spark's ``corr`` would fail.
    """
    exprs = _finite_values(df, columns)
    names = list(exprs)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    pair_indices = constant(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a: int, b: int>>"
    )
    x, y = col("x"), col("y")
    unclamped = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    pearson = signum(unclamped) * least(F.abs(unclamped), lit(1.0))
    correlation = when(is_constant(x) | is_constant(y), None).when(F.expr("a = b"), 1.0)
    pair_stats = (
        df.select(array(*exprs.values()).cast("array<double>").alias("row"))
        .transform(evaluated_once)
        .select("row", inline(pair_indices))
        .selectExpr("a", "b", "row[a] AS x", "row[b] AS y")
        .dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_count"),
            correlation.otherwise(pearson).alias("correlation"),
        )
    )
    cells = create_local_table(
        df.sparkSession,
        (
            (names[a], names[b], *sorted((a, b)))
            for a, b in product(range(len(names)), repeat=2)
        ),
        "column_a string, column_b string, a int, b int",
    )
    matrix = cells.join(broadcast(pair_stats), ["a", "b"], "left")
    return matrix.drop("a", "b").fillna({"pair_count": 0})


def concentration(
    customers: DataFrame,
    measures: Sequence[str],
    percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Compute the share of each integer measure contributed by the top N percent of customers.

    This avoids a sort: the top group consists of all customers above the cutoff value, plus enough
    customers tied at the cutoff to reach the required group size.
    """

    def top_count(count: int, percent: int) -> int:
        return math.ceil(Fraction(count * percent, 100))

    exprs = {name: named(name) for name in measures}
    distributions = compute_order_statistics(
        customers,
        exprs,
        lambda n: [n - top_count(n, percent) for percent in percents],
        "bigint",
    )
    cutoffs = create_local_table(
        customers.sparkSession,
        (
            (
                name,
                percent,
                top_count(d.count, percent),
                d.value_at(d.count - top_count(d.count, percent)),
            )
            for name, d in distributions.items()
            for percent in percents
            if d.count
        ),
        "measure string, top_percent int, customers bigint, least_value bigint",
    )
    excess = greatest(col("value") - col("least_value"), lit(0))
    top_total = col("customers") * col("least_value") + total(excess)
    return (
        unpivot_columns(customers, exprs, "measure", "value", "bigint")
        .join(broadcast(cutoffs), "measure")
        .groupBy(*cutoffs.columns)
        .agg(
            top_total.alias("total"),
            try_divide(top_total, F.sum("value")).alias("share"),
        )
    )


def resolve_columns(df: DataFrame, columns: Sequence[str] | None) -> Sequence[str]:
    """Return ``columns``, defaulting to all numeric columns. Raise ``ValueError`` if empty."""
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        raise ValueError("There is no numeric column to describe")
    return columns


def _select_aliased(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.select(*(expr.alias(name) for name, expr in exprs.items()))


def _finite_values(df: DataFrame, columns: Sequence[str] | None) -> dict[str, Column]:
    return {name: finite_or_null(df, name) for name in resolve_columns(df, columns)}


def _count_rows_per_bucket(
    buckets: DataFrame, bucket_col: str, df: DataFrame, bucket_exprs: Sequence[Column]
) -> DataFrame:
    """Add each bucket's ``row_count`` (0 if empty); ``bucket_exprs[cut_no]`` gives a row's bucket."""
    binned = df.select(
        posexplode(array(*bucket_exprs).cast("array<int>")).alias("cut_no", bucket_col)
    )
    counts = binned.groupBy("cut_no", bucket_col).count()
    joined = buckets.join(broadcast(counts), ["cut_no", bucket_col], "left")
    return joined.select(
        *buckets.columns[1:], coalesce("count", lit(0)).alias("row_count")
    )


def _quartiles(
    distributions: Mapping[str, Distribution],
) -> dict[str, list[float | None]]:
    return {name: list(map(d.quantile, QUARTILES)) for name, d in distributions.items()}


def _summary_rows(quartiles: Mapping[str, Sequence[float | None]]) -> Iterator[Column]:
    for name, col_quartiles in quartiles.items():
        value = as_double(name)
        moments = (F.count(value), mean(value), sample_std(value))
        yield struct(
            lit(name), *moments, F.min(value), *map(lit, col_quartiles), F.max(value)
        )


def _min_max_aggregates(exprs: Mapping[str, Column]) -> list[Column]:
    return [struct(F.min(expr), F.max(expr)) for expr in exprs.values()]


def _histograms(
    df: DataFrame, exprs: Mapping[str, Column], ranges: Sequence[Sequence], bins: int
) -> DataFrame:
    col_ranges = [
        (name, low, high) for name, (low, high) in zip(exprs, ranges) if low is not None
    ]
    bin_table = create_local_table(
        df.sparkSession,
        (
            (cut_no, name, bin_no, float(lower), float(upper))
            for cut_no, (name, low, high) in enumerate(col_ranges)
            for bin_no, (lower, upper) in enumerate(
                pairwise(equal_width_edges(low, high, bins)), 1
            )
        ),
        "cut_no int, column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    bin_exprs = [equal_width_bin_number(*col_range, bins) for col_range in col_ranges]
    return _count_rows_per_bucket(
        bin_table, "bin_no", _select_aliased(df, exprs), bin_exprs
    )


def _boxplot_rows(
    exprs: Mapping[str, Column], boxes: Mapping[str, _BoxStats]
) -> Iterator[Column]:
    for name, box in boxes.items():
        value = exprs[name]
        is_low = value < box.lower_fence
        is_high = value > box.upper_fence
        lower_whisker = least(F.min(when(~is_low, value)), lit(box.q1))
        upper_whisker = greatest(F.max(when(~is_high, value)), lit(box.q3))
        outlier_count = count_if(is_low | is_high)
        yield struct(
            *map(lit, (name, *box)), lower_whisker, upper_whisker, outlier_count
        )


def _compute_box_bounds(
    distributions: Mapping[str, Distribution],
) -> dict[str, _BoxStats]:
    boxes = {}
    for name, distribution in distributions.items():
        if distribution.count:
            q1, median, q3 = map(distribution.quantile, QUARTILES)
            fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
            boxes[name] = _BoxStats(
                q1, median, q3, q1 - fence_offset, q3 + fence_offset
            )
    return boxes
