"""DuckDB SQL equivalents of the segmentation queries that do not require clustering."""

from txnscore.queries.inputs_sql import FEATURE_ROWS, MEASURES
from txnscore.schema import RFM

_Z_SCORES = ", ".join(
    f"coalesce(({m} - avg({m}) OVER ()) / nullif(stddev_pop({m}) OVER (), 0), 0) AS {m}_z"
    for m in RFM
)

RFM_STANDARDIZED = f"""
WITH {MEASURES}
SELECT customer_id, {_Z_SCORES}
FROM (SELECT * REPLACE (coalesce(recency, 0) AS recency) FROM measures)
"""

_RANKS = ", ".join(
    f"""CASE WHEN mean_{m} IS NOT NULL THEN rank() OVER (ORDER BY mean_{m} {order} NULLS LAST)
        + (count(*) OVER (PARTITION BY mean_{m}) - 1) / 2 END AS {m}_rank"""
    for m, order in zip(RFM, ("ASC", "DESC", "DESC"))
)

SEGMENT_RISK_RANK = f"""
WITH {FEATURE_ROWS},
profiles AS (
    SELECT most_common_product_category AS segment, count(*) AS customers,
        avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
        avg(monetary) AS mean_monetary
    FROM features WHERE segment IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, recency_rank + frequency_rank + monetary_rank AS risk_score
    FROM (SELECT *, {_RANKS} FROM profiles)
)
SELECT *, risk_score IS NOT NULL
    AND row_number() OVER (ORDER BY risk_score DESC NULLS LAST, segment) = 1 AS is_riskiest
FROM ranked
"""
