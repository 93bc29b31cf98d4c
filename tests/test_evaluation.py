"""Tests for model evaluation metrics on stored experiment runs."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from tests.support import rows_of, table
from txnscore.queries import evaluation

_random = np.random.default_rng(11)
_labels = _random.integers(2, size=3000)
_signal = _labels + _random.normal(size=3000)
RUNS = {
    "spread": (_labels, _signal),
    "crowded": (_labels, 0.5 + _signal * 1e-12),
    "tied": (_labels, np.rint(_signal)),
    "constant": (_labels, np.zeros(3000)),
    "unbounded": ([0, 1, 0, 1], [-math.inf, math.inf, 0.0, -0.0]),
    "short": ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]),
}


def make_predictions(spark, runs, key_type="string"):
    rows = ((run_id, *row) for run_id, columns in runs.items() for row in zip(*columns))
    return table(
        spark, f"run_id {key_type}, is_high_risk int, probability double", *rows
    )


def test_approx_roc_auc_is_close_to_exact_for_stored_runs(spark, data_dir):
    exact = rows_of(evaluation.roc_auc(spark, data_dir))
    estimated = rows_of(evaluation.approx_roc_auc(spark, data_dir))
    assert estimated == [pytest.approx(row, abs=0.002) for row in exact]
