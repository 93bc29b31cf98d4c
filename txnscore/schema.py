"""Column names, table layouts and the roles that columns play."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# The fields of a transaction: name in a CSV export, column name, column type.
TRANSACTION_FIELDS = (
    ("TransactionId", "transaction_id", "string"),
    ("BatchId", "batch_id", "string"),
    ("AccountId", "account_id", "string"),
    ("SubscriptionId", "subscription_id", "string"),
    ("CustomerId", "customer_id", "string"),
    ("CurrencyCode", "currency_code", "string"),
    ("CountryCode", "country_code", "bigint"),
    ("ProviderId", "provider_id", "string"),
    ("ProductId", "product_id", "string"),
    ("ProductCategory", "product_category", "string"),
    ("ChannelId", "channel_id", "string"),
    ("Amount", "amount", "double"),
    ("Value", "txn_value", "bigint"),
    ("TransactionStartTime", "transaction_start_time", "string"),
    ("PricingStrategy", "pricing_strategy", "string"),
    ("FraudResult", "fraud_result", "bigint"),
)
TRANSACTION_COLUMNS = tuple(name for _, name, _ in TRANSACTION_FIELDS)
TRANSACTION_SCHEMA = ", ".join(f"{name} {kind}" for _, name, kind in TRANSACTION_FIELDS)
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, customer_id string, body string"
)

REQUIRED_COLUMNS = ("customer_id", "amount", "txn_value", "transaction_start_time")
IDENTIFIERS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
)

# The columns whose most common value describes a customer.
CATEGORY_COLUMNS = (
    "currency_code",
    "country_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
)
TEXT_CATEGORY_COLUMNS = tuple(
    name for name in CATEGORY_COLUMNS if name != "country_code"
)
# All that the customer features are made from.
FEATURE_INPUTS = ("transaction_id", *REQUIRED_COLUMNS, *CATEGORY_COLUMNS)

SPENDING_FEATURES = (
    "total_amount",
    "avg_amount",
    "transaction_count",
    "std_amount",
    "total_value",
    "avg_value",
)
RFM = ("recency", "frequency", "monetary")
FEATURES = (
    *SPENDING_FEATURES,
    "frequency",
    "monetary",
    "recency",
    *(f"most_common_{name}" for name in CATEGORY_COLUMNS),
)
TEXT_FEATURES = tuple(f"most_common_{name}" for name in TEXT_CATEGORY_COLUMNS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)
TARGET = "is_high_risk"

DEFAULT_SEED = 42


class UnusableInputError(ValueError):
    """The input can't give a meaningful result."""


class MissingColumnsError(UnusableInputError):
    """A table lacks columns that the work needs."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"The input lacks required columns: {self.columns}")


def find_missing_columns(
    df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> list[str]:
    """The required names that ``df`` lacks, sorted. Case matters."""
    return sorted({name for name in required if name not in df.columns})


def require_columns(
    df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Pass ``df`` on if it has the required columns, else fail before any job starts."""
    if absent := find_missing_columns(df, required):
        raise MissingColumnsError(absent)
    return df


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename export-style columns such as ``CustomerId`` to the names the operators use."""
    names = {export: name for export, name, _ in TRANSACTION_FIELDS}
    return df.toDF(*(names.get(column, column) for column in df.columns))


def numeric_columns(
    df: DataFrame, exclude: Iterable[str] = (), booleans: bool = False
) -> list[str]:
    """Names of the number columns, and of the boolean ones on request, in table order."""
    return _columns_of_type(
        df, (NumericType, BooleanType) if booleans else (NumericType,), exclude
    )


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the text columns, in table order."""
    return _columns_of_type(df, (StringType,), exclude)


def feature_names(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Every column of a customer table but the key, the cluster, the target and ``exclude``."""
    return _columns_of_type(
        df, (DataType,), ("customer_id", "risk_cluster", TARGET, *exclude)
    )


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Iterable[str]
) -> list[str]:
    skipped = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in skipped
    ]
