"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from txnscore.schema import CATEGORY_COLUMNS

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"

# txn: transactions with NaN amounts set to null and valid start times parsed into start_utc.
TRANSACTIONS = rf"""
txn AS (
    SELECT * EXCLUDE (shift) REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount),
        CASE WHEN regexp_full_match(transaction_start_time, '{_TIMESTAMP_PATTERN}') THEN
            TRY_CAST(regexp_replace(transaction_start_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - to_minutes(coalesce(
                TRY_CAST(shift[1:3] AS INT) * 60 + TRY_CAST(shift[1] || shift[5:6] AS INT), 0))
        END AS start_utc
    FROM (
        SELECT *, regexp_extract(transaction_start_time, '[+-]\d\d:\d\d$') AS shift
        FROM raw_transactions
    )
)"""

# measures: all numeric aggregates per customer.
MEASURES = f"""{TRANSACTIONS},
measures AS (
    SELECT customer_id,
        coalesce(sum(amount), 0) AS total_amount,
        avg(amount) AS avg_amount,
        count(transaction_id) AS transaction_count,
        coalesce(stddev_samp(amount), 0) AS std_amount,
        coalesce(sum(txn_value), 0)::BIGINT AS total_value,
        avg(txn_value) AS avg_value,
        transaction_count AS frequency,
        total_value AS monetary,
        ((epoch_us(snapshot_at) - epoch_us(max(start_utc))) // 86400000000)::INT AS recency,
        max(start_utc) AS last_transaction,
        snapshot_at
    FROM (SELECT *, max(start_utc) OVER () + INTERVAL 24 HOUR AS snapshot_at FROM txn)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, snapshot_at
)"""

_MODES = "".join(f"""
    LEFT JOIN (
        SELECT customer_id, {name} AS most_common_{name} FROM txn WHERE {name} IS NOT NULL
        GROUP BY customer_id, {name}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {name}) = 1
    ) USING (customer_id)""" for name in CATEGORY_COLUMNS)

# features: the 16 model features per customer.
FEATURE_ROWS = f"""{MEASURES},
features AS (SELECT * EXCLUDE (last_transaction, snapshot_at) FROM measures {_MODES}
)"""

# labelled: the features and stored label of the labelled customers.
LABELLED = f"""{FEATURE_ROWS},
labelled AS (FROM features JOIN risk_labels USING (customer_id) WHERE is_high_risk IN (0, 1))"""

# usable: deduplicated holdout predictions that have a probability and a label.
VALID_PREDICTIONS = """
usable AS (
    SELECT DISTINCT run_id, customer_id, probability, is_high_risk
    FROM holdout_predictions JOIN risk_labels USING (customer_id)
    WHERE NOT isnan(probability) AND is_high_risk IN (0, 1)
)"""


def cells(
    table: str, columns, value_template: str = "{}", passthrough_columns: str = ""
) -> str:
    """Build the ``cells`` CTE, which unpivots ``columns`` into ``(name, v)`` rows."""
    selects = (
        f"SELECT {passthrough_columns} '{c}' AS name, {value_template.format(c)} AS v FROM {table}"
        for c in columns
    )
    return f"cells AS ({' UNION ALL '.join(selects)})"


def padded_cells(table: str, columns, value_template: str = "{}") -> str:
    """Build ``cells`` with an extra all-null row so an empty table's columns are still listed."""
    return cells(
        f"(FROM {table} UNION ALL BY NAME SELECT NULL AS padding)",
        columns,
        value_template,
    )


def quantile_buckets(bin_counts) -> str:
    """Build the ``cut`` CTE, with equal-frequency buckets of ``cells`` for each bin count."""
    return f"""
sorted AS (
    SELECT name, list(v ORDER BY v) AS vs, unnest({list(bin_counts)}) AS bins
    FROM cells WHERE v IS NOT NULL GROUP BY name
),
edges AS (
    SELECT DISTINCT name, bins,
        vs[p // bins + 1] + (vs[(p + bins - 1) // bins + 1] - vs[p // bins + 1]) * (p % bins) / bins
            AS edge
    FROM (SELECT *, unnest(range(bins + 1)) * (len(vs) - 1) AS p FROM sorted)
    WHERE list_unique(vs) > bins
),
cut AS (
    SELECT name, bins, (row_number() OVER w)::INT AS bucket_no, edge AS lower_edge,
        lead(edge) OVER w AS upper_edge
    FROM edges WINDOW w AS (PARTITION BY name, bins ORDER BY edge)
    QUALIFY upper_edge IS NOT NULL
)"""


# Predicate that matches a value in ``cells`` to its bucket in ``cut``.
IN_BUCKET = "v <= upper_edge AND (v > lower_edge OR bucket_no = 1)"
