"""DuckDB reference SQL for the Weight of Evidence queries."""

from txnscore.queries.inputs_sql import IN_BUCKET, LABELLED, cells, quantile_buckets
from txnscore.schema import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_CATEGORY_COLUMNS,
    TEXT_FEATURES,
)

_PASSTHROUGH_COLUMNS = "customer_id, is_high_risk,"
_CLASS_COUNTS = "count(*) FILTER (is_high_risk = 1) AS bad, count(*) FILTER (is_high_risk = 0) AS good"
_BUCKET_TEXT = "coalesce({}, 'Missing')"


def _woe_sql(counts_table: str) -> str:
    return f"""
    SELECT *, ln(good_dist / bad_dist) AS woe, (good_dist - bad_dist) * woe AS iv
    FROM (
        SELECT *,
            (2 * bad + 1) / (2 * greatest(sum(bad) OVER w, 1) + count(*) OVER w) AS bad_dist,
            (2 * good + 1) / (2 * greatest(sum(good) OVER w, 1) + count(*) OVER w) AS good_dist
        FROM {counts_table} WINDOW w AS (PARTITION BY feature)
    )"""


_WOE_CTES = f"""{LABELLED},
{cells("labelled", NUMERIC_FEATURES, "round({}::DOUBLE, 6)", _PASSTHROUGH_COLUMNS)},
{quantile_buckets([5])},
single_values AS (
    SELECT *, dense_rank() OVER (PARTITION BY name ORDER BY v NULLS LAST)::INT AS bucket_no
    FROM cells WHERE name NOT IN (SELECT name FROM cut)
),
members AS (
    SELECT cut.name AS feature, bucket_no, lower_edge, upper_edge, customer_id, is_high_risk
    FROM cut LEFT JOIN cells ON cut.name = cells.name AND {IN_BUCKET}
    UNION ALL SELECT name, bucket_no, v, v, customer_id, is_high_risk FROM single_values
),
number_counts AS (
    SELECT feature, bucket_no, lower_edge, upper_edge, count(customer_id) AS customers, {_CLASS_COUNTS}
    FROM members GROUP BY ALL
),
number_woe AS ({_woe_sql("number_counts")}),
text_members AS (
    WITH {cells("labelled", TEXT_FEATURES, _BUCKET_TEXT, _PASSTHROUGH_COLUMNS)}
    SELECT {_PASSTHROUGH_COLUMNS} name AS feature, v AS bucket FROM cells
),
text_counts AS (
    SELECT feature, bucket, count(*) AS customers, {_CLASS_COUNTS} FROM text_members GROUP BY ALL
),
text_woe AS ({_woe_sql("text_counts")})"""

WOE_NUMERIC = f"WITH {_WOE_CTES} SELECT * FROM number_woe"

WOE_CATEGORICAL = f"WITH {_WOE_CTES} SELECT * FROM text_woe"

INFORMATION_VALUE_RANKING = f"""
WITH {_WOE_CTES}
SELECT feature, if(feature IN (SELECT name FROM cut), 'quantile', 'category') AS binning,
    count(iv)::INT AS buckets, coalesce(sum(iv), 0) AS information_value,
    row_number() OVER (ORDER BY round(information_value, 9) DESC, feature)::INT AS iv_rank
FROM (SELECT feature, iv FROM number_woe UNION ALL SELECT feature, iv FROM text_woe)
    RIGHT JOIN (SELECT unnest({list(FEATURES)}) AS feature) USING (feature)
GROUP BY feature
"""

_WOE_COLUMNS = ", ".join(
    f"max(woe) FILTER (feature = '{name}') AS {name}_woe" for name in FEATURES
)

WOE_ENCODE_CUSTOMERS = f"""
WITH {_WOE_CTES},
codes AS (
    SELECT {_PASSTHROUGH_COLUMNS} feature, woe FROM members JOIN number_woe USING (feature, bucket_no)
    UNION ALL SELECT {_PASSTHROUGH_COLUMNS} feature, woe FROM text_members JOIN text_woe USING (feature, bucket)
)
SELECT {_PASSTHROUGH_COLUMNS} {_WOE_COLUMNS} FROM codes WHERE customer_id IS NOT NULL GROUP BY ALL
"""

WOE_TRANSACTION_LEVEL = f"""
WITH payments AS (FROM raw_transactions LEFT JOIN risk_labels USING (customer_id)),
{cells("payments", TEXT_CATEGORY_COLUMNS, _BUCKET_TEXT, _PASSTHROUGH_COLUMNS)},
counts AS (
    SELECT name AS feature, v AS bucket, count(*) AS row_count, {_CLASS_COUNTS} FROM cells GROUP BY ALL
)
{_woe_sql("counts")}
"""
