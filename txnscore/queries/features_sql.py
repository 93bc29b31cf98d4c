"""DuckDB reference SQL for the feature queries."""

from txnscore.queries.inputs_sql import FEATURE_ROWS, LABELLED, MEASURES, TRANSACTIONS
from txnscore.schema import TEXT_CATEGORY_COLUMNS

_FILLED_COLUMNS = ", ".join(
    f"coalesce({name}, 'Missing') AS {name}" for name in TEXT_CATEGORY_COLUMNS
)

CLEAN_MISSING_VALUES = f"""
SELECT transaction_id, customer_id, amount, coalesce(txn_value, 0) AS txn_value, {_FILLED_COLUMNS}
FROM raw_transactions WHERE customer_id IS NOT NULL AND NOT isnan(amount)
"""

DUPLICATE_TRANSACTION_IDS = f"""
WITH {TRANSACTIONS},
versions AS (
    SELECT transaction_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM txn) GROUP BY ALL
)
SELECT transaction_id, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
    version_count, version_count > 1 AS conflicting
FROM txn JOIN versions USING (transaction_id) GROUP BY ALL HAVING count(*) > 1
"""

DATETIME_FEATURES = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, customer_id, transaction_start_time, start_utc,
    hour(start_utc)::INT AS transaction_hour, day(start_utc)::INT AS transaction_day,
    month(start_utc)::INT AS transaction_month, year(start_utc)::INT AS transaction_year
FROM txn
"""

CUSTOMER_AGGREGATES = f"""
WITH {MEASURES}
SELECT customer_id, total_amount, avg_amount, transaction_count, std_amount, total_value, avg_value
FROM measures
"""

SNAPSHOT_DATE = f"""
WITH {TRANSACTIONS} SELECT max(start_utc) + INTERVAL 24 HOUR AS snapshot_at FROM txn
"""

CUSTOMER_RFM = f"""
WITH {MEASURES}
SELECT customer_id, snapshot_at, last_transaction, frequency, monetary, recency FROM measures
"""

RFM_AT_SNAPSHOT = f"""
WITH {MEASURES}
SELECT customer_id, frequency, monetary,
    floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(last_transaction)) / 864e8)::INT AS recency
FROM measures
"""

RFM_MONTHLY_BACKFILL = f"""
WITH {TRANSACTIONS},
snapshots AS (
    SELECT DISTINCT date_trunc('month', start_utc)::TIMESTAMP + INTERVAL 1 MONTH AS snapshot_at
    FROM txn
)
SELECT customer_id, snapshot_at, count(transaction_id) AS frequency,
    coalesce(sum(txn_value), 0)::BIGINT AS monetary,
    ((epoch_us(snapshot_at) - epoch_us(max(start_utc))) // 86400000000)::INT AS recency
FROM txn JOIN snapshots ON start_utc < snapshot_at
WHERE customer_id IS NOT NULL GROUP BY customer_id, snapshot_at
"""

CUSTOMER_MODES = (
    f"WITH {FEATURE_ROWS} SELECT customer_id, COLUMNS('^most_common_') FROM features"
)

_TIME_PART_MODES = ", ".join(f"""(
        SELECT {part}(start_utc)::INT AS part FROM txn
        WHERE customer_id = c.customer_id AND start_utc IS NOT NULL
        GROUP BY part ORDER BY count(*) DESC, part LIMIT 1
    ) AS most_common_{part}""" for part in ("hour", "day", "month", "year"))

CUSTOMER_TIME_HABITS = f"""
WITH {TRANSACTIONS}
SELECT *, {_TIME_PART_MODES}
FROM (
    SELECT customer_id, count(start_utc) AS timed_rows,
        count(DISTINCT start_utc::DATE) AS active_days
    FROM txn WHERE customer_id IS NOT NULL GROUP BY ALL
) c
"""

CUSTOMER_FEATURES = f"WITH {FEATURE_ROWS} SELECT * FROM features"

FEATURES_AND_TARGET = f"WITH {LABELLED} SELECT * FROM labelled"
