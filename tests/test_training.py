"""Tests for fitted models against an exact solver and holdout data. These take minutes to run."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import exp

from tests.support import collect_by_key, pairwise_auc, rows_of
from txnscore.models.explain import coefficient_table
from txnscore.models.trained import TrainingSet
from txnscore.operators.sampling import with_folds, with_train_test_split
from txnscore.queries import preprocessing, scoring
from txnscore.queries.inputs import materialize_training_customers
from txnscore.schema import FEATURES


@pytest.fixture(scope="module")
def customers(spark, data_dir):
    return materialize_training_customers(spark, data_dir)


@pytest.fixture(scope="module")
def known(customers):
    return customers.toPandas().set_index("customer_id")


@pytest.fixture(scope="module")
def prepared(customers):
    return TrainingSet(customers, FEATURES)


@pytest.fixture(scope="module")
def matrix(spark, data_dir, known):
    return pivot_to_wide(preprocessing.feature_matrix(spark, data_dir)).loc[known.index]


def pivot_to_wide(df):
    wide_pdf = df.toPandas().pivot(index=df.columns[0], columns="output_name")[
        "feature_value"
    ]
    return wide_pdf.fillna(0).assign(intercept=1.0)


class LogisticProblem:
    """Reference solver that minimizes class-balanced, L2-penalized log loss by Newton's method."""

    def __init__(self, matrix, labels, c):
        self.x = matrix.to_numpy()
        self.y = labels.to_numpy()
        self.weights = c * len(self.y) / (2 * np.bincount(self.y))[self.y]
        self.penalized = matrix.columns != "intercept"

    def objective(self, beta):
        logits = self.x @ beta
        return (
            self.weights @ (np.logaddexp(0, logits) - self.y * logits)
            + self.penalized @ beta**2 / 2
        )

    def solve(self):
        beta = np.zeros(self.x.shape[1])
        for _ in range(40):
            p = probability(self.x @ beta)
            gradient = self.x.T @ (self.weights * (p - self.y)) + self.penalized * beta
            hessian = (self.x.T * self.weights * p * (1 - p)) @ self.x + np.diag(
                self.penalized
            )
            beta -= np.linalg.solve(hessian, gradient)
        return beta


def probability(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def auc_gain_over(baseline, predictions):
    """Return the holdout ROC-AUC improvement over a single-feature baseline."""
    test_pdf = predictions[predictions["subset"] == "test"]
    assert sorted(predictions["customer_id"]) == sorted(baseline.index)
    assert len(test_pdf) == math.ceil(len(baseline) / 5)
    assert predictions["risk_probability"].between(0, 1).all()
    baseline_auc = pairwise_auc(
        test_pdf["actual"], baseline.fillna(0)[test_pdf["customer_id"]]
    )
    return pairwise_auc(test_pdf["actual"], test_pdf["risk_probability"]) - baseline_auc


def collect_risk_probabilities(model, customers):
    return rows_of(model.with_probability(customers), "customer_id", "risk_probability")


def test_request_probabilities_match_exact_solver(spark, data_dir, matrix, known):
    beta = LogisticProblem(matrix, known["is_high_risk"], c=1).solve()
    request_matrix = pivot_to_wide(
        preprocessing.request_feature_matrix(spark, data_dir)
    )
    expected = probability(
        request_matrix.reindex(columns=matrix.columns, fill_value=0) @ beta
    )
    actual = collect_by_key(
        scoring.saved_model_scoring(spark, data_dir), "request_id", "risk_probability"
    )
    assert actual == pytest.approx(expected.to_dict(), abs=0.005)


def test_coefficient_table_requires_both_classes(customers):
    with pytest.raises(ValueError, match="both classes"):
        coefficient_table(customers.where("is_high_risk = 0"), ["recency"])


def test_infinite_feature_raises_with_column_name(customers):
    overflow_df = customers.withColumn("growth", exp("monetary"))
    with pytest.raises(ValueError, match=r"\['growth'\]"):
        TrainingSet(overflow_df, ["recency", "growth"])


@pytest.fixture(scope="module")
def many_known(spark, large_dir):
    pdf = (
        materialize_training_customers(spark, large_dir)
        .toPandas()
        .set_index("customer_id")
    )
    assert len(pdf) >= 10_000
    return pdf
