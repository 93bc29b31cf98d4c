"""DuckDB SQL that reproduces the final output of the streaming queries."""

from txnscore.queries.inputs_sql import MEASURES, TRANSACTIONS
from txnscore.queries.scoring_sql import REQUEST_RESPONSES, SCORED_CUSTOMERS

SCORE_REQUESTS_STREAM = f"""
WITH {REQUEST_RESPONSES}
SELECT request_id, received_at, model_version, risk_probability, is_high_risk, credit_score
FROM responses WHERE status = 'scored'
"""

STREAM_CURRENT_SCORES = f"""
WITH {REQUEST_RESPONSES}
SELECT customer_id, request_id, received_at, risk_probability, is_high_risk, credit_score
FROM responses WHERE status = 'scored' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1
"""

STREAM_HOURLY_SCORING = f"""
WITH {REQUEST_RESPONSES}
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (status = 'scored') AS scored,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'missing_feature') AS missing_feature,
    count(*) FILTER (status = 'bad_type') AS bad_type,
    count(*) FILTER (is_high_risk = 1) AS high_risk,
    avg(credit_score) AS avg_credit_score
FROM (SELECT DISTINCT request_id, received_at, status, is_high_risk, credit_score FROM responses)
GROUP BY ALL
"""

STREAM_CUSTOMER_AGGREGATES = f"""
WITH {MEASURES} SELECT * EXCLUDE (frequency, monetary, recency, snapshot_at) FROM measures
"""

STREAM_CUSTOMER_SCORES = f"""
WITH {SCORED_CUSTOMERS} SELECT customer_id, recency, risk_probability, is_high_risk, credit_score FROM book
"""

STREAM_DAILY_PROFILE = f"""
WITH {TRANSACTIONS}
SELECT coalesce(strftime(start_utc, '%Y-%m-%d'), 'unreadable') AS txn_day, count(*) AS row_count,
    count(*) - count(customer_id) AS missing_customer, count(*) - count(amount) AS missing_amount,
    count(*) FILTER (fraud_result = 1) AS fraud_rows,
    min(amount) AS min_amount, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM txn GROUP BY ALL
"""
