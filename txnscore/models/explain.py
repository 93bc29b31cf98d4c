"""Interpretable models: logistic regression coefficients and a Weight of Evidence (WoE) scorecard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from txnscore.functions.scores import logistic
from txnscore.functions.values import named
from txnscore.models.base import RiskModel
from txnscore.models.families import LOGISTIC
from txnscore.models.trained import TrainingSet
from txnscore.operators.preprocessing import PreprocessorModel
from txnscore.operators.woe import DEFAULT_BINS, WoeEncoder
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.shapes import create_local_table


def coefficient_table(
    customers: DataFrame,
    features: Sequence[str],
    c_values: Sequence[float] = LOGISTIC.defaults["C"],
) -> DataFrame:
    """Fit a model per ``c`` and return each term's log-odds ``coefficient`` and the ``objective``.

    The objective is ``c`` times the class-balanced log loss plus half the sum of squared coefficients.
    """
    spark = customers.sparkSession
    training = _require_both_classes(TrainingSet(customers, features))
    terms = training.preprocessor.output_columns().select("position", "output_name")

    def fit_model(c: float) -> DataFrame:
        model = LOGISTIC.fit(training, {"C": c}).classifier
        objective = c * training.rows * model.summary.objectiveHistory[-1]
        indexed_coefs = enumerate(
            [model.intercept, *model.coefficients.toArray().tolist()], -1
        )
        return create_local_table(
            spark,
            (
                (c, position, coefficient, objective)
                for position, coefficient in indexed_coefs
            ),
            "c double, position int, coefficient double, objective double",
        )

    fits = reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(fit_model, c) for c in c_values)),
    )
    term = coalesce("output_name", lit("intercept")).alias("term")
    return fits.join(terms, "position", "left").select(
        "c", term, "coefficient", "objective"
    )


class Scorecard(RiskModel):
    """A class-balanced logistic regression on WoE-encoded features.

    Customers in the same bucket for every feature get the same probability. Out-of-range values are
    clamped to the nearest bucket, and any other value without a bucket gets a WoE of 0.
    """

    def __init__(
        self,
        customers: DataFrame,
        features: Sequence[str],
        c: float = 1.0,
        bins: int = DEFAULT_BINS,
    ):
        self.encoder = WoeEncoder(customers, features, bins=bins)
        woe_cols = [f"{name}_woe" for name in features]
        passthrough = PreprocessorModel.pass_through(customers.sparkSession, woe_cols)
        training = TrainingSet(
            self.encoder.encode(customers, default=0.0), woe_cols, passthrough
        )
        model = LOGISTIC.fit(_require_both_classes(training), {"C": c}).classifier
        self.intercept: float = model.intercept
        self.coefficients = dict(zip(features, model.coefficients.toArray().tolist()))

    @property
    def feature_types(self) -> dict[str, str]:
        numeric = self.encoder.buckets
        return {
            name: "double" if name in numeric else "string"
            for name in self.coefficients
        }

    def with_probability(self, df: DataFrame) -> DataFrame:
        weights = {f"{name}_woe": weight for name, weight in self.coefficients.items()}
        log_odds = sum(
            (weight * named(name) for name, weight in weights.items()), self.intercept
        )
        encoded = self.encoder.encode(df, default=0.0)
        return encoded.withColumn("risk_probability", logistic(log_odds)).drop(*weights)

    def table(self) -> DataFrame:
        """Return each bucket's counts, WoE, coefficient and ``log_odds`` contribution."""
        buckets = self.encoder.table()
        schema = "feature string, coefficient double"
        weights = create_local_table(
            buckets.sparkSession, self.coefficients.items(), schema
        )
        return buckets.join(broadcast(weights), "feature").select(
            "feature",
            "bucket_no",
            "lower_edge",
            "upper_edge",
            "bucket",
            col("row_count").alias("customers"),
            "bad",
            "good",
            "woe",
            "coefficient",
            (col("coefficient") * col("woe")).alias("log_odds"),
            lit(self.intercept).alias("intercept"),
        )


def _require_both_classes(training: TrainingSet) -> TrainingSet:
    if len(training.class_sizes) < 2:
        raise ValueError("A logistic model needs customers of both classes")
    return training
