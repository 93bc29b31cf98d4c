"""Drift detection between baseline and current data using the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    log,
    try_element_at,
    when,
)

from txnscore.functions.buckets import bucket_number
from txnscore.functions.values import as_double, named, total
from txnscore.operators.distributions import quantile_levels
from txnscore.operators.woe import DECIMALS, DEFAULT_BINS, SMOOTHING
from txnscore.plans.quantiles import Distribution, exact_quantiles
from txnscore.plans.shapes import evaluated_once, unpivot_columns, create_local_table
from txnscore.schema import numeric_columns


def compute_drift_buckets(
    baseline: DataFrame, current: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count ``baseline_rows`` and ``current_rows`` per column (``measure``) and ``bucket``.

    Numeric columns with more than ``bins`` distinct baseline values are binned by baseline
    quantiles; other columns get one bucket per value. Missing values go in the null bucket, and
    empty buckets are omitted. ``baseline`` is scanned several times.
    """
    measures = baseline.columns
    numeric_cols = numeric_columns(baseline)
    rounded = {name: F.round(as_double(name), DECIMALS) for name in numeric_cols}
    distributions = exact_quantiles(
        baseline, rounded, quantile_levels(bins), distinct_up_to=bins
    )
    bucket_exprs = {name: named(name) for name in measures}
    bucket_exprs |= {
        name: _numeric_bucket(name, distributions[name], bins) for name in numeric_cols
    }
    combined = baseline.withColumn("_is_current", lit(False)).unionByName(
        current.select(*map(named, measures), lit(True).alias("_is_current"))
    )
    rows = evaluated_once(combined.withColumns(rounded))
    return (
        unpivot_columns(
            rows, bucket_exprs, "measure", "bucket", "string", keep=["_is_current"]
        )
        .groupBy("measure", "bucket")
        .agg(
            expr("count_if(NOT _is_current) AS baseline_rows"),
            expr("count_if(_is_current) AS current_rows"),
        )
    )


def summarize_drift(buckets: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return row counts, missing-value counts and the PSI (``stability_index``) for each measure.

    ``buckets`` should be the materialized output of ``compute_drift_buckets``. As a rule of thumb,
    a PSI below 0.1 indicates little drift and one above 0.25 indicates significant drift.
    """
    sides = ("baseline", "current")
    totals = buckets.groupBy("measure").agg(
        count("*").alias("buckets"),
        *(F.sum(f"{side}_rows").alias(side) for side in sides),
    )
    expected, actual = (
        (col(f"{side}_rows") + SMOOTHING)
        / (greatest(side, lit(1)) + SMOOTHING * col("buckets"))
        for side in sides
    )
    summary = (
        buckets.join(broadcast(totals), "measure")
        .groupBy("measure")
        .agg(
            count("*").alias("buckets"),
            *(F.sum(f"{side}_rows").alias(f"{side}_rows") for side in sides),
            *(
                total(when(isnull("bucket"), col(f"{side}_rows"))).alias(
                    f"{side}_missing"
                )
                for side in sides
            ),
            F.sum((actual - expected) * log(actual / expected)).alias(
                "stability_index"
            ),
        )
    )
    all_measures = create_local_table(
        buckets.sparkSession, ([name] for name in measures), "measure string"
    )
    return all_measures.join(summary, "measure", "left").fillna(0)


def _numeric_bucket(name: str, baseline: Distribution, bins: int) -> Column:
    if len(baseline.known_values()) <= bins:
        return named(name)
    edges = sorted({baseline.quantile(level) for level in quantile_levels(bins)[1:-1]})
    labels = [
        f"({low}, {high}]" for low, high in zip(["-inf", *edges], [*edges, "inf"])
    ]
    return try_element_at(lit(labels), bucket_number(name, edges))
