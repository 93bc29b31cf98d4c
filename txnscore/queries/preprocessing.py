"""Queries that fit preprocessing on one set of rows and apply it to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnscore.functions.times import instant_literal, start_timestamp
from txnscore.jobs.matrix import describe_matrix, write_matrix
from txnscore.operators.features import customer_features
from txnscore.operators.labels import join_customer_labels
from txnscore.operators.preprocessing import (
    Preprocessor,
    PreprocessorModel,
    fit_numbers,
    fit_text_imputation,
)
from txnscore.plans.scratch import materialize, new_scratch_path
from txnscore.queries.inputs import (
    labels,
    requests,
    materialize_training_customers,
    transactions,
)
from txnscore.schema import FEATURES, NUMERIC_FEATURES, TEXT_CATEGORY_COLUMNS
from txnscore.sources.requests import extract_complete_requests

FIT_BEFORE = "2024-07-01"


def impute_and_scale(
    spark: SparkSession, data_dir: str, fit_before: str = FIT_BEFORE
) -> DataFrame:
    """Median-impute and standardize numeric columns, fitting on transactions before the cutoff."""
    columns = ("amount", "txn_value", "country_code")
    transactions_df = transactions(spark, data_dir)
    train_df = materialize(_before(transactions_df, fit_before).select(*columns))
    scalers = {scaler.feature: scaler for scaler in fit_numbers(train_df, columns)}
    output_columns = []
    for name in columns:
        scaler, null_column = scalers.get(name), lit(None).cast("double")
        output_columns.append(
            (scaler.filled() if scaler else null_column).alias(f"{name}_filled")
        )
        output_columns.append(
            (scaler.scaled() if scaler else null_column).alias(f"{name}_scaled")
        )
    return transactions_df.select("transaction_id", *output_columns)


def impute_most_frequent(
    spark: SparkSession, data_dir: str, fit_before: str = FIT_BEFORE
) -> DataFrame:
    """Impute categorical columns with the mode, fitting on transactions before the cutoff."""
    transactions_df = transactions(spark, data_dir)
    imputers = fit_text_imputation(
        _before(transactions_df, fit_before), TEXT_CATEGORY_COLUMNS
    )
    imputed_df = transactions_df.withColumns(
        {imputer.feature: imputer.filled() for imputer in imputers}
    )
    return imputed_df.select("transaction_id", *TEXT_CATEGORY_COLUMNS)


def one_hot_encode(
    spark: SparkSession, data_dir: str, fit_before: str = FIT_BEFORE
) -> DataFrame:
    """One-hot encode channel and product category, fitting on transactions before the cutoff.

    Each vector is represented by its width and active index. The index is null for unseen values.
    """
    prefixes = {"channel_id": "channel", "product_category": "category"}
    transactions_df = transactions(spark, data_dir)
    model = Preprocessor(list(prefixes)).fit(_before(transactions_df, fit_before))
    widths = {encoder.feature: encoder.width for encoder in model.texts}
    output_columns = []
    for name, prefix in prefixes.items():
        category_index = (
            col(f"{name}_slot") if name in widths else lit(None).cast("int")
        )
        output_columns.append(category_index.alias(f"{prefix}_slot"))
        output_columns.append(lit(widths.get(name, 0)).alias(f"{prefix}_width"))
    return model.with_slots(transactions_df).select("transaction_id", *output_columns)


def preprocessor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on labelled customers, save and reload it, and return its parameters."""
    path = new_scratch_path(spark)
    Preprocessor(FEATURES).fit(materialize_training_customers(spark, data_dir)).save(
        path
    )
    return PreprocessorModel.load(path).output_columns()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format feature matrix for all customers, fitting only on labelled ones."""
    customers, model = _load_customers_and_fit_preprocessor(spark, data_dir)
    return model.long_matrix(customers, "customer_id")


def wide_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer feature matrix in wide format, then read it back and summarize each row."""
    customers, model = _load_customers_and_fit_preprocessor(spark, data_dir)
    summary_df = describe_matrix(
        write_matrix(customers, model, new_scratch_path(spark))
    )
    numeric_columns = [f"num__{name}" for name in NUMERIC_FEATURES]
    missing_columns = {
        name: lit(None).cast("double")
        for name in numeric_columns
        if name not in summary_df.columns
    }
    return summary_df.withColumns(missing_columns).select(
        "customer_id", *numeric_columns, *summary_df.columns[-3:]
    )


def request_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for complete scoring requests using the training preprocessor."""
    model = Preprocessor(FEATURES).fit(materialize_training_customers(spark, data_dir))
    return model.long_matrix(
        extract_complete_requests(requests(spark, data_dir)), "request_id"
    )


def _load_customers_and_fit_preprocessor(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PreprocessorModel]:
    customers = customer_features(transactions(spark, data_dir))
    labelled = materialize(join_customer_labels(customers, labels(spark, data_dir)))
    return customers, Preprocessor(FEATURES).fit(labelled)


def _before(df: DataFrame, cutoff: str) -> DataFrame:
    return df.filter(start_timestamp(df) < instant_literal(cutoff))
