"""Tests for how large training sets are partitioned across tasks."""

import json
import threading

import pyarrow.parquet as pq
import pytest
from txnscore.models import trained


@pytest.fixture
def scattered(spark):
    return spark.range(600).selectExpr(
        "md5(string(id)) AS customer_id",
        "sin(id) AS x",
        "int(sin(id) > cos(7 * id)) is_high_risk",
    )


def test_training_set_is_stored_sorted_by_customer_id(scattered):
    files = sorted(trained.TrainingSet(scattered, ["x"]).vectors.inputFiles())
    stored_ids = [
        key for path in files for key in pq.read_table(path)["customer_id"].to_pylist()
    ]
    assert stored_ids == sorted(row.customer_id for row in scattered.collect())


def record_fit_threads(monkeypatch, *families):
    """Patch each model family's ``_fit`` to append the calling thread to the returned list."""
    threads = []
    for family in families:

        def record_and_fit(*args, fit=family._fit):
            threads.append(threading.current_thread())
            return fit(*args)

        monkeypatch.setattr(family, "_fit", record_and_fit)
    return threads
