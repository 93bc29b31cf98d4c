"""Queries that cluster customers by behaviour and derive the proxy risk label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import segments
from txnscore.operators.features import customer_features
from txnscore.operators.kmeans import Centres
from txnscore.queries.inputs import labels, materialize_rfm, transactions
from txnscore.schema import CATEGORY_COLUMNS, DEFAULT_SEED, RFM

# Initial centroids for active, lapsed and high-value customers, as RFM z-scores.
WARM_START_CENTRES = ((-0.5, 0.0, 0.0), (1.5, 0.0, 0.0), (-1.0, 1.0, 1.0))
STABILITY_SEEDS = tuple(range(DEFAULT_SEED, DEFAULT_SEED + 5))


def modeling_table(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = segments.DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one row per customer with all features, a cluster ID and the proxy risk label."""
    return segments.modeling_table(transactions(spark, data_dir), n_clusters, seed)


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary z-scores used for clustering."""
    return segments.with_z_scores(materialize_rfm(spark, data_dir)).drop(*RFM)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three RFM clusters, using the best of ten k-means initializations."""
    return segments.cluster_customers(materialize_rfm(spark, data_dir)).drop(*RFM)


def rfm_clusters_warm_start(
    spark: SparkSession, data_dir: str, centres: Centres = WARM_START_CENTRES
) -> DataFrame:
    """Recluster customers, warm-starting from ``centres`` to keep cluster IDs stable."""
    clustered_df = segments.recluster_customers(
        materialize_rfm(spark, data_dir), centres
    )
    return clustered_df.select("customer_id", "risk_cluster", "squared_distance")


def cluster_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three RFM clusters with the metrics that determine which is high risk."""
    return segments.cluster_profiles(materialize_rfm(spark, data_dir))


def high_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's recomputed proxy label with the stored label."""
    labelled_df = segments.with_proxy_label(materialize_rfm(spark, data_dir))
    return segments.compare_labels(labelled_df, labels(spark, data_dir))


def segment_risk_rank(
    spark: SparkSession, data_dir: str, category: str = "product_category"
) -> DataFrame:
    """Segment customers by their most common ``category`` value and rank segments by RFM risk."""
    unused_columns = (name for name in CATEGORY_COLUMNS if name != category)
    customers_df = customer_features(
        transactions(spark, data_dir).drop(*unused_columns)
    )
    return segments.rank_segments(customers_df, f"most_common_{category}")


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering fit and high-risk customer counts for two to six clusters."""
    return segments.cluster_count_sweep(materialize_rfm(spark, data_dir))


def proxy_label_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = STABILITY_SEEDS
) -> DataFrame:
    """Count the seeds that flag each customer and report whether the label varies by seed."""
    return segments.label_stability(materialize_rfm(spark, data_dir), seeds)
