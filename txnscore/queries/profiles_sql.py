"""DuckDB SQL equivalents of the exact profiling queries."""

from txnscore.queries.inputs_sql import (
    IN_BUCKET,
    MEASURES,
    TRANSACTIONS,
    cells,
    padded_cells,
    quantile_buckets,
)
from txnscore.schema import IDENTIFIERS, RFM, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

_NUMERIC_COLUMNS = tuple(
    name for _, name, dtype in TRANSACTION_FIELDS if dtype != "string"
)
_TEXT_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name not in _NUMERIC_COLUMNS
)
_AS_DOUBLE = "{}::DOUBLE"
_FINITE_OR_NULL = "if(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL)"
_STATISTICS = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
    max(v) AS max"""

TABLE_OVERVIEW = f"WITH {TRANSACTIONS} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
        CASE WHEN '{name}' IN {IDENTIFIERS} THEN 'identifier'
            WHEN '{dtype}' = 'string' THEN 'categorical' ELSE 'numeric' END AS column_role,
        count({name}) AS value_count, count(*) AS row_count, 16 AS column_count
    FROM txn""" for position, (_, name, dtype) in enumerate(TRANSACTION_FIELDS, 1))

PREVIEW_ROWS = f"""
WITH {TRANSACTIONS}
SELECT row_number() OVER (ORDER BY {", ".join(f"{c} NULLS LAST" for c in TRANSACTION_COLUMNS)})::INT
    AS position, * EXCLUDE (start_utc)
FROM txn QUALIFY position <= 5
"""

MISSING_VALUES = f"""
SELECT column_name, row_number() OVER (ORDER BY value_count, position)::INT AS position,
    row_count - value_count AS missing_count,
    round_even(10000 * missing_count / row_count, 0) / 100 AS missing_percent
FROM ({TABLE_OVERVIEW}) WHERE value_count < row_count
"""

DESCRIBE_NUMERIC = f"""
WITH {TRANSACTIONS}, {padded_cells("txn", _NUMERIC_COLUMNS, _AS_DOUBLE)}
SELECT name AS column_name, count(v) AS value_count, {_STATISTICS} FROM cells GROUP BY name
"""

_TOP_VALUES = f"""{padded_cells("raw_transactions", _TEXT_COLUMNS)},
ranked AS (
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, v)::INT AS position,
        v, count(*) AS row_count
    FROM cells WHERE v IS NOT NULL GROUP BY name, v
)"""

DESCRIBE_CATEGORICAL = f"""
WITH {_TOP_VALUES}
SELECT counts.*, v AS top_value, row_count AS top_count
FROM (
    SELECT name AS column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_count
    FROM cells GROUP BY name
) counts LEFT JOIN ranked ON name = column_name AND position = 1
"""

TOP_CATEGORIES = f"""
WITH {_TOP_VALUES}
SELECT name AS column_name, position, v AS category, row_count
FROM ranked WHERE position <= 15 AND name NOT IN {IDENTIFIERS}
"""

COLUMN_DISTINCT_COUNTS = f"WITH {TRANSACTIONS} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count,
        if({name in _NUMERIC_COLUMNS} AND distinct_count > 5, 'quantile', 'category') AS binning
    FROM txn""" for name in TRANSACTION_COLUMNS)

PROFILE_REPORT = f"""
SELECT column_name, if(column_name IN {_NUMERIC_COLUMNS}, 'numeric', 'text') AS kind, value_count,
    (SELECT count(*) FROM raw_transactions) - value_count AS missing_count,
    distinct_count, top_value, top_count, mean, std, min, q1, median, q3, max
FROM (({DESCRIBE_NUMERIC}) UNION ALL BY NAME ({DESCRIBE_CATEGORICAL}))
"""


def _histograms_sql(name_alias: str, count_alias: str) -> str:
    return f"""
ranges AS (
    SELECT name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
        max(v) + if(min(v) = max(v), 0.5, 0) AS hi, unnest(range(1, 51))::INT AS bin_no
    FROM cells WHERE v IS NOT NULL GROUP BY name
)
SELECT r.name AS {name_alias}, bin_no, lo + (hi - lo) * (bin_no - 1) / 50 AS lower_edge,
    lo + (hi - lo) * bin_no / 50 AS upper_edge, count(v) AS {count_alias}
FROM ranges r LEFT JOIN cells c
    ON r.name = c.name AND bin_no = least(floor(50 * (v - lo) / (hi - lo)) + 1, 50)
GROUP BY ALL"""


NUMERIC_HISTOGRAMS = f"""
WITH {cells("raw_transactions", _NUMERIC_COLUMNS, _FINITE_OR_NULL)}, {_histograms_sql("column_name", "row_count")}
"""

RFM_HISTOGRAMS = f"""
WITH {MEASURES}, {cells("measures", RFM, _AS_DOUBLE)}, {_histograms_sql("measure", "customers")}
"""

RFM_SUMMARY = f"""
WITH {MEASURES}, {padded_cells("measures", (*RFM, "total_amount"), _AS_DOUBLE)}
SELECT name AS measure, count(v) AS customers, {_STATISTICS} FROM cells GROUP BY name
"""

AMOUNT_QUANTILE_BUCKETS = f"""
WITH {cells("raw_transactions", ("amount", "txn_value"), _FINITE_OR_NULL)}, {quantile_buckets([5, 20])}
SELECT cut.name AS column_name, bins, bucket_no, lower_edge, upper_edge, count(v) AS row_count
FROM cut LEFT JOIN cells ON cut.name = cells.name AND {IN_BUCKET} GROUP BY ALL
"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM raw_transactions WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

_IQR_FENCE_CTES = f"""{cells("raw_transactions", _NUMERIC_COLUMNS, _FINITE_OR_NULL, "transaction_id, customer_id,")},
fences AS (
    SELECT name, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells WHERE v IS NOT NULL GROUP BY name
),
fenced AS (FROM cells JOIN fences USING (name))"""

BOXPLOT_STATS = f"""
WITH {_IQR_FENCE_CTES}
SELECT name AS column_name, q1, median, q3, lower_fence, upper_fence,
    least(min(v) FILTER (v >= lower_fence), q1) AS lower_whisker,
    greatest(max(v) FILTER (v <= upper_fence), q3) AS upper_whisker,
    count(*) FILTER (v NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM fenced GROUP BY name, q1, median, q3, lower_fence, upper_fence
"""

IQR_OUTLIERS = f"""
WITH {_IQR_FENCE_CTES}
SELECT transaction_id, customer_id, name AS column_name, v AS outlier_value,
    if(v < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM fenced WHERE v NOT BETWEEN lower_fence AND upper_fence
"""

CUSTOMER_CONCENTRATION = f"""
WITH {MEASURES}, {cells("measures", ("frequency", "monetary"))},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY v DESC) AS place,
        count(*) OVER (PARTITION BY name) AS n, sum(v) OVER (PARTITION BY name) AS everything,
        unnest([1, 5, 10, 20, 50, 100]) AS top_percent
    FROM cells
)
SELECT name AS measure, top_percent, count(*) AS customers, min(v) AS least_value,
    sum(v)::BIGINT AS total, sum(v) / nullif(any_value(everything), 0) AS share
FROM ranked WHERE place <= (n * top_percent + 99) // 100 GROUP BY ALL
"""
