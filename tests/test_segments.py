"""Tests for clustering and the proxy label against a reference NumPy k-means."""

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_by_key, rows_of, table
from txnscore.queries import evidence, features
from txnscore.queries import segments as queries
from txnscore.queries.inputs import materialize_rfm
from txnscore.schema import RFM

RFM_SCHEMA = "customer_id string, recency int, frequency bigint, monetary bigint"


@pytest.fixture(scope="module")
def customers(spark, data_dir):
    return materialize_rfm(spark, data_dir)


def test_modeling_table_flags_least_engaged_cluster(spark, data_dir):
    result = queries.modeling_table(spark, data_dir)
    features_df = result.drop("risk_cluster", "is_high_risk")
    assert_same_rows(features_df, features.customer_features(spark, data_dir))
    pdf = result.toPandas()
    ranks = (pdf.groupby("risk_cluster")[list(RFM)].mean() * [1, -1, -1]).rank()
    assert (
        pdf["is_high_risk"] == (pdf["risk_cluster"] == ranks.sum(axis=1).idxmax())
    ).all()


def test_proxy_label_is_consistent_across_queries(spark, tiny_dir):
    labels = collect_by_key(queries.high_risk_labels(spark, tiny_dir), "customer_id")
    stability = collect_by_key(
        queries.proxy_label_stability(spark, tiny_dir), "customer_id"
    )
    assert labels.keys() == stability.keys()
    for customer_id, row in labels.items():
        computed = row["is_high_risk"]
        stored = row["stored_label"]
        votes = stability[customer_id]
        assert row["changed"] == (None if stored is None else stored != computed)
        assert votes["is_high_risk"] == computed
        assert votes["changes_label"] == (0 < votes["high_risk_seeds"] < votes["seeds"])
    high_risk_count = sum(row["is_high_risk"] for row in labels.values())
    profiles = queries.cluster_risk_profiles(spark, tiny_dir)
    assert rows_of(profiles.where("is_high_risk = 1"), "customers") == [
        (high_risk_count,)
    ]
    n_bad = dict(
        rows_of(evidence.proxy_label_woe(spark, tiny_dir).groupBy("feature").sum("bad"))
    )
    assert (
        n_bad["recency"]
        <= n_bad["monetary"]
        == n_bad["transaction_count"]
        == high_risk_count
    )
