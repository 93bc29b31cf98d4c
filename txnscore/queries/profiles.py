"""Queries that profile the transaction table and its customers before modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.jobs import report
from txnscore.operators import distributions, profiling, sketches
from txnscore.operators.features import compute_customer_measures
from txnscore.plans.scratch import new_scratch_path
from txnscore.queries.inputs import transactions


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return its per-column summary."""
    return report.write_report(
        transactions(spark, data_dir), new_scratch_path(spark)
    ).read("summary")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and each column's data type, role and non-null count."""
    return profiling.table_overview(transactions(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions in a deterministic order."""
    return profiling.preview_rows(transactions(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, ranked by descending missing count."""
    return profiling.missing_values(table_overview(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    return distributions.describe_numeric(transactions(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column."""
    return profiling.describe_categorical(transactions(spark, data_dir))


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count and binning strategy for each column."""
    return profiling.distinct_counts(transactions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent values of each categorical column."""
    return profiling.top_categories(transactions(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each numeric column."""
    return distributions.histograms(transactions(spark, data_dir))


def amount_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ``amount`` and ``txn_value`` by exact quantiles, using both 5 and 20 buckets."""
    transactions_df = transactions(spark, data_dir)
    return distributions.quantile_buckets(
        transactions_df, ("amount", "txn_value"), bin_counts=(5, 20)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns."""
    return distributions.correlation_matrix(transactions(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    return distributions.boxplot_stats(transactions(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside each numeric column's 1.5 * IQR fences."""
    transactions_df = transactions(spark, data_dir)
    return distributions.iqr_outliers(
        transactions_df, keep=("transaction_id", "customer_id")
    )


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recency, frequency, monetary value and net amount across customers."""
    return report.rfm_summary(report.customer_profile(transactions(spark, data_dir)))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of customer recency, frequency and monetary value."""
    return report.rfm_histograms(report.customer_profile(transactions(spark, data_dir)))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top customers' share of total transaction count and value."""
    measures = ("frequency", "monetary")
    customers_df = compute_customer_measures(transactions(spark, data_dir)).select(
        *measures
    )
    return distributions.concentration(customers_df, measures)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric column in a single pass, using approximate quartiles."""
    return sketches.approx_describe_numeric(transactions(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in a single pass."""
    return sketches.approx_distinct_counts(transactions(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters in each string column, such as hot customer and account keys."""
    return sketches.approx_frequent_values(transactions(spark, data_dir))
