"""Time-based transaction and customer features, computed in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    isnotnull,
    last_day,
    lead,
    lit,
    mode,
    month,
    size,
    year,
)

from txnscore.functions.times import (
    elapsed_days,
    start_timestamp,
    utc_date,
    utc_hour,
    utc_midnight,
)
from txnscore.functions.values import nan_to_null, total
from txnscore.operators.features import is_counted, filter_known_customers
from txnscore.plans.scratch import materialize
from txnscore.plans.skew import aggregate_keys_sequentially, summarize_by_key
from txnscore.schema import require_columns

TIME_PARTS = ("hour", "day", "month", "year")


def with_datetime_features(transactions: DataFrame) -> DataFrame:
    """Add ``start_utc`` and its UTC hour, day, month and year; all null for an unparseable time."""
    require_columns(transactions, ("transaction_start_time",))
    date = utc_date(col("start_utc"))
    return transactions.withColumn(
        "start_utc", start_timestamp(transactions)
    ).withColumns(
        {
            "transaction_hour": utc_hour(col("start_utc")),
            "transaction_day": dayofmonth(date),
            "transaction_month": month(date),
            "transaction_year": year(date),
        }
    )


def compute_time_patterns(transactions: DataFrame) -> DataFrame:
    """Return each customer's timestamped row count, active days and mode of each time part."""
    require_columns(transactions, ("customer_id", "transaction_start_time"))
    time_parts_df = with_datetime_features(filter_known_customers(transactions)).select(
        "customer_id",
        *(f"transaction_{part}" for part in TIME_PARTS),
        utc_date(col("start_utc")).alias("date"),
    )
    # Aggregation state is bounded by the distinct calendar values, not a customer's row count.
    aggs = {
        "timed_rows": count("date"),
        "active_days": collect_set("date"),
        **{
            f"most_common_{p}": mode(f"transaction_{p}", deterministic=True)
            for p in TIME_PARTS
        },
    }
    summary = summarize_by_key(
        time_parts_df,
        "customer_id",
        ordinary=lambda df: aggregate_keys_sequentially(df, "customer_id", aggs),
        hot=lambda df: df.groupBy("customer_id").agg(
            *(a.alias(n) for n, a in aggs.items())
        ),
    )
    return summary.withColumn("active_days", size("active_days").cast("bigint"))


def compute_monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Compute month-end snapshots of recency, frequency and monetary value (RFM) per customer.

    Every month with a parseable transaction time gets a snapshot at the start of the next month.
    Customers appear from their first month onward, even when inactive. Transactions are
    pre-aggregated by customer and month, so the running totals process one row per month
    regardless of a customer's volume.
    """
    require_columns(transactions)
    month_end = utc_midnight(date_add(last_day(utc_date(col("start_utc"))), 1))
    monthly_df = materialize(
        transactions.withColumn("start_utc", start_timestamp(transactions))
        .groupBy("customer_id", month_end.alias("month_end"))
        .agg(
            count_if(is_counted(transactions)).alias("frequency"),
            total(nan_to_null(transactions, "txn_value")).alias("monetary"),
            F.max("start_utc").alias("last_transaction"),
        )
    ).filter(isnotnull("month_end"))
    # Only four-digit years are parsed, which bounds the size of this array.
    snapshots = monthly_df.agg(collect_set("month_end")).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("month_end")
    cumulative_df = filter_known_customers(monthly_df).withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "next_change": lead("month_end").over(customer_window),
            "snapshots": snapshots,
        }
    )
    snapshots_in_range = F.filter(
        "snapshots",
        lambda ts: (ts >= col("month_end"))
        & coalesce(ts < col("next_change"), lit(True)),
    )
    return cumulative_df.withColumn("snapshot_at", explode(snapshots_in_range)).select(
        "customer_id",
        "snapshot_at",
        "frequency",
        "monetary",
        elapsed_days(col("last_transaction"), col("snapshot_at")).alias("recency"),
    )
