"""Weight of Evidence (WoE) and Information Value (IV), the classic scorecard diagnostics.

Each feature is binned into buckets. A bucket's WoE is the log ratio of its share of good rows
(target 0) to its share of bad rows (target 1), so a positive WoE means lower risk. A feature's IV
is summed over its buckets and measures how well they separate the two classes.

Numeric features need several passes, so pass a stored table or ``materialize`` the input first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    row_number,
    try_element_at,
    when,
)
from pyspark.sql.types import FractionalType

from txnscore.functions.buckets import bucket_number
from txnscore.functions.values import as_double, constant, finite_or_null, named
from txnscore.operators.cleaning import MISSING_TEXT
from txnscore.operators.distributions import quantile_levels, quantile_edges
from txnscore.operators.sketches import approx_quantiles
from txnscore.plans.codebook import CodeBook
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.quantiles import exact_quantiles
from txnscore.plans.scratch import materialize
from txnscore.plans.shapes import evaluated_once, unpivot_columns, create_local_table
from txnscore.schema import TARGET, numeric_columns, require_columns

DEFAULT_BINS = 5
# Added to every count so that a bucket with only one class still has a finite WoE.
SMOOTHING = 0.5
# Floating-point sums vary slightly with row order; rounding keeps bucket assignment stable.
DECIMALS = 6


@dataclass(frozen=True)
class Buckets:
    """The binning of a numeric feature: by ``quantile`` edges, or one ``category`` per value."""

    binning: str
    bounds: tuple[tuple[float, float], ...]

    def number(self, name: str) -> Column:
        """Return the 1-based bucket number for column ``name``, or null if no bucket matches.

        Quantile buckets are right-closed, extend beyond the outer edges and exclude nulls.
        Category binning puts nulls in an extra final bucket.
        """
        if self.binning == "quantile":
            return bucket_number(name, [upper for _, upper in self.bounds[:-1]])
        bucket_expr = when(isnull(named(name)), len(self.bounds) + 1)
        for bucket_no, (value, _) in enumerate(self.bounds, 1):
            bucket_expr = bucket_expr.when(named(name) == value, bucket_no)
        return bucket_expr


def fit_buckets(
    df: DataFrame, features: Sequence[str], bins: int = DEFAULT_BINS
) -> dict[str, Buckets]:
    """Fit exact equal-frequency buckets, or one per value for ``bins`` or fewer distinct values."""
    buckets = {}
    distributions = exact_quantiles(
        df, _round_features(df, features), quantile_levels(bins), distinct_up_to=bins
    )
    for name, distribution in distributions.items():
        if edges := quantile_edges(distribution, bins):
            buckets[name] = Buckets("quantile", tuple(pairwise(edges)))
        else:
            buckets[name] = Buckets(
                "category", tuple((v, v) for v in distribution.known_values())
            )
    return buckets


def compute_numeric_woe(
    df: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute the numeric WoE table: one row per feature and bucket, including empty buckets."""
    require_columns(df, (*features, target))
    return _compute_bucket_woe(
        df, _round_features(df, features), fit_buckets(df, features, bins), target
    )


def approx_numeric_woe(
    df: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    bins: int = DEFAULT_BINS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the WoE table over finite values, with approximate inner edges and exact counts.

    Takes two passes regardless of table size. Constant features produce no rows.
    """
    require_columns(df, (*features, target))
    values = {name: finite_or_null(df, name).cast("double") for name in features}
    buckets = {
        name: Buckets("quantile", tuple(pairwise(sorted(set(edges)))))
        for name, edges in approx_quantiles(
            df, values, quantile_levels(bins), rank_error
        ).items()
        if len(set(edges)) > 1
    }
    return _compute_bucket_woe(df, values, buckets, target)


def categorical_woe(
    df: DataFrame, features: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute the WoE table with one ``bucket`` per feature value; nulls map to ``Missing``.

    Rows with a null target count only toward ``row_count``. ``df`` is scanned once.
    """
    require_columns(df, (*features, target))
    buckets = {name: _category_bucket(name) for name in features}
    long_df = unpivot_columns(df, buckets, "feature", "bucket", "string", keep=[target])
    counts = materialize(
        long_df.groupBy("feature", "bucket").agg(*_class_counts(target))
    )
    # Feature cardinality is unbounded, so compute the totals with groupBy instead of a window.
    totals = counts.groupBy("feature").agg(
        *(t.alias(name) for name, t in _total_aggregates().items())
    )
    return _with_woe_and_iv(counts.join(broadcast(totals), "feature"))


class WoeEncoder:
    """Encoder that fits buckets and WoE values on one DataFrame and applies them to any other."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str = TARGET,
        bins: int = DEFAULT_BINS,
    ):
        require_columns(df, (*features, target))
        self.features = list(features)
        numeric_features = [
            name for name in features if name in numeric_columns(df, booleans=True)
        ]
        self._text = [name for name in features if name not in numeric_features]
        fit_numeric = partial(fit_buckets, df, numeric_features, bins)
        fit_categorical = partial(categorical_woe, df, self._text, target)
        self.buckets, self.category_table = run_concurrently(
            df.sparkSession, [fit_numeric, fit_categorical]
        )
        woe_df = _compute_bucket_woe(
            df, _round_features(df, numeric_features), self.buckets, target
        )
        self._numeric_rows = woe_df.collect()
        self.numeric_table = create_local_table(
            df.sparkSession, self._numeric_rows, woe_df.schema.toDDL()
        )

    def information_values(self) -> DataFrame:
        """Return each feature's binning method, bucket count and IV, ranked by descending IV."""
        binnings = {name: buckets.binning for name, buckets in self.buckets.items()}
        features_df = create_local_table(
            self.numeric_table.sparkSession,
            ((name, binnings.get(name, "category")) for name in self.features),
            "feature string, binning string",
        )
        totals = self.table().groupBy("feature")
        totals = totals.agg(
            count("*").cast("int").alias("buckets"), F.sum("iv").alias("iv")
        )
        rank_window = Window.orderBy(F.round("information_value", 9).desc(), "feature")
        return (
            features_df.join(broadcast(totals), "feature", "left")
            .fillna(0)
            .withColumnRenamed("iv", "information_value")
            .withColumn("iv_rank", row_number().over(rank_window))
        )

    def table(self) -> DataFrame:
        """Return the combined WoE table for all features.

        Numeric buckets have a number and edges; categorical buckets have a ``bucket`` label.
        """
        return self.numeric_table.unionByName(
            self.category_table, allowMissingColumns=True
        )

    def encode(self, df: DataFrame, default: float | None = None) -> DataFrame:
        """Append ``<feature>_woe`` for each feature; values with no bucket get ``default``."""
        require_columns(df, self.features)
        woe_values = {
            name: [None] * (len(b.bounds) + 1) for name, b in self.buckets.items()
        }
        for row in self._numeric_rows:
            woe_values[row["feature"]][row["bucket_no"] - 1] = row["woe"]
        rounded = {
            f"{name}_woe": value
            for name, value in _round_features(df, list(woe_values)).items()
        }
        numeric_exprs = {
            f"{name}_woe": try_element_at(
                constant(woe_values[name], "array<double>"),
                buckets.number(f"{name}_woe"),
            )
            for name, buckets in self.buckets.items()
        }
        category_lookups = {
            f"{name}_woe": (name, _category_bucket(name)) for name in self._text
        }
        numeric_encoded_df = df.withColumns(rounded).withColumns(numeric_exprs)
        encoded_df = self._codebook.attach(
            evaluated_once(numeric_encoded_df), category_lookups
        )
        output_columns = [f"{name}_woe" for name in self.features]
        return encoded_df.select(
            *(named(name) for name in df.columns if name not in output_columns),
            *(
                coalesce(named(name), lit(default)).alias(name)
                for name in output_columns
            ),
        )

    @cached_property
    def _codebook(self) -> CodeBook:
        lookup_df = self.category_table.withColumnsRenamed(
            {"bucket": "category", "woe": "code"}
        )
        return CodeBook(lookup_df)


def _round_features(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    return {
        name: (
            F.round(as_double(name), DECIMALS)
            if isinstance(df.schema[name].dataType, FractionalType)
            else as_double(name)
        )
        for name in features
    }


def _category_bucket(name: str) -> Column:
    return coalesce(named(name).cast("string"), lit(MISSING_TEXT))


def _compute_bucket_woe(
    df: DataFrame,
    values: Mapping[str, Column],
    buckets: Mapping[str, Buckets],
    target: str,
) -> DataFrame:
    """Compute class counts, WoE and IV for the given buckets."""
    values_df = df.select(
        target, *(value.alias(name) for name, value in values.items())
    )
    bucket_exprs = {name: spec.number(name) for name, spec in buckets.items()}
    long_df = unpivot_columns(
        values_df, bucket_exprs, "feature", "bucket_no", "int", keep=[target]
    )
    counts = long_df.groupBy("feature", "bucket_no").agg(*_class_counts(target))
    edges_df = create_local_table(
        df.sparkSession,
        (
            (name, bucket_no, *bounds)
            for name, spec in buckets.items()
            for bucket_no, bounds in enumerate(spec.bounds, 1)
        ),
        "feature string, bucket_no int, lower_edge double, upper_edge double",
    )
    joined_df = edges_df.join(
        counts.filter(isnotnull("bucket_no")), ["feature", "bucket_no"], "full"
    )
    feature_window = Window.partitionBy("feature")
    return _with_woe_and_iv(
        joined_df.fillna(0, ["row_count", "bad", "good"]).withColumns(
            {
                name: agg.over(feature_window)
                for name, agg in _total_aggregates().items()
            }
        )
    )


def _class_counts(target: str) -> list[Column]:
    label = col(target).cast("int")
    return [
        count("*").alias("row_count"),
        count_if(label == 1).alias("bad"),
        count_if(label == 0).alias("good"),
    ]


def _total_aggregates() -> dict[str, Column]:
    return {
        "buckets": count("*"),
        "total_bad": F.sum("bad"),
        "total_good": F.sum("good"),
    }


def _with_woe_and_iv(counts: DataFrame) -> DataFrame:
    """Derive class shares, WoE and IV from class counts and per-feature ``_total_aggregates``."""

    def smoothed_share(class_name: str) -> Column:
        denominator = greatest(f"total_{class_name}", lit(1)) + SMOOTHING * col(
            "buckets"
        )
        return (col(class_name) + SMOOTHING) / denominator

    bad, good = col("bad_dist"), col("good_dist")
    return (
        counts.withColumns(
            {"bad_dist": smoothed_share("bad"), "good_dist": smoothed_share("good")}
        )
        .withColumn("woe", log(good / bad))
        .withColumn("iv", (good - bad) * col("woe"))
        .drop(*_total_aggregates())
    )
