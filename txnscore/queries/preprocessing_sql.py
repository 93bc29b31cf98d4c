"""DuckDB reference SQL for the preprocessing queries."""

from txnscore.queries.inputs_sql import LABELLED, TRANSACTIONS
from txnscore.queries.scoring_sql import (
    CUSTOMER_FEATURE_VALUES,
    PARSE_FEATURE_REQUESTS,
    REQUEST_FEATURE_VALUES,
)
from txnscore.schema import FEATURES, NUMERIC_FEATURES, TEXT_CATEGORY_COLUMNS

_FIT_ROWS = (
    f"{TRANSACTIONS}, earlier AS (FROM txn WHERE start_utc < TIMESTAMP '2024-07-01')"
)


def _impute_median_sql(name: str) -> str:
    return f"coalesce({name}::DOUBLE, (SELECT median({name}::DOUBLE) FROM earlier))"


def _impute_mode_sql(name: str) -> str:
    return f"""coalesce({name}, (
        SELECT {name} FROM earlier WHERE {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1))"""


_SCALED_COLUMNS = ", ".join(f"""{_impute_median_sql(name)} AS {name}_filled,
    ({_impute_median_sql(name)} - (SELECT avg({_impute_median_sql(name)}) FROM earlier))
        / (SELECT coalesce(nullif(stddev_pop({_impute_median_sql(name)}), 0), 1) FROM earlier)
        AS {name}_scaled""" for name in ("amount", "txn_value", "country_code"))

IMPUTE_AND_SCALE = f"WITH {_FIT_ROWS} SELECT transaction_id, {_SCALED_COLUMNS} FROM txn"

_IMPUTED_COLUMNS = ", ".join(
    f"{_impute_mode_sql(name)} AS {name}" for name in TEXT_CATEGORY_COLUMNS
)

IMPUTE_MOST_FREQUENT = (
    f"WITH {_FIT_ROWS} SELECT transaction_id, {_IMPUTED_COLUMNS} FROM txn"
)

_ONE_HOT_INDICES = ", ".join(
    f"""list_position(
        (SELECT list_sort(list_distinct(list({name}))) FROM earlier), {_impute_mode_sql(name)}
    ) - 1 AS {prefix}_slot, (SELECT count(DISTINCT {name})::INT FROM earlier) AS {prefix}_width"""
    for name, prefix in (("channel_id", "channel"), ("product_category", "category"))
)

ONE_HOT_ENCODE = f"WITH {_FIT_ROWS} SELECT transaction_id, {_ONE_HOT_INDICES} FROM txn"

_PREPROCESSOR_CTES = f"""{LABELLED}, {CUSTOMER_FEATURE_VALUES},
training AS (FROM given WHERE id IN (SELECT customer_id FROM labelled)),
numbers AS (
    SELECT 'num__' || feature AS output_name, feature, fill_number,
        avg(coalesce(num, fill_number)) AS center,
        coalesce(nullif(stddev_pop(coalesce(num, fill_number)), 0), 1) AS spread
    FROM (SELECT *, median(num) OVER (PARTITION BY feature) AS fill_number FROM training)
    WHERE fill_number IS NOT NULL GROUP BY ALL
),
categories AS (
    SELECT 'cat__' || feature || '_' || txt AS output_name, feature, txt AS category,
        first(txt) OVER (PARTITION BY feature ORDER BY count(*) DESC, txt) AS fill_text
    FROM training WHERE txt IS NOT NULL GROUP BY feature, txt
)"""

PREPROCESSOR_FIT = f"""
WITH {_PREPROCESSOR_CTES}
SELECT (row_number() OVER (
        ORDER BY category IS NOT NULL, list_position({list(FEATURES)}, feature), category
    ) - 1)::INT AS position,
    output_name, feature, category, fill_number, fill_text, center, spread
FROM (FROM numbers UNION ALL BY NAME FROM categories)
"""


def _feature_matrix_sql(source_table: str, key: str) -> str:
    return f"""
SELECT id AS {key}, output_name, (coalesce(num, fill_number) - center) / spread AS feature_value
FROM {source_table} JOIN numbers USING (feature)
UNION ALL
SELECT id, output_name, 1 FROM {source_table} JOIN categories USING (feature)
WHERE coalesce(txt, fill_text) = category"""


FEATURE_MATRIX = (
    f"WITH {_PREPROCESSOR_CTES} {_feature_matrix_sql('given', 'customer_id')}"
)

_NUMERIC_OUTPUT_COLUMNS = ", ".join(
    f"max(feature_value) FILTER (output_name = 'num__{name}') AS num__{name}"
    for name in NUMERIC_FEATURES
)

WIDE_FEATURE_MATRIX = f"""
WITH outputs AS MATERIALIZED ({PREPROCESSOR_FIT})
SELECT customer_id, {_NUMERIC_OUTPUT_COLUMNS}, count(position)::INT AS width,
    coalesce(string_agg(if(feature_value = 1, '1', '0'), '' ORDER BY position)
        FILTER (category IS NOT NULL), '') AS one_hot,
    coalesce(string_agg(output_name, '|' ORDER BY position)
        FILTER (category IS NOT NULL AND feature_value = 1), '') AS hot_names
FROM (SELECT DISTINCT customer_id FROM raw_transactions WHERE customer_id IS NOT NULL)
    LEFT JOIN outputs ON true
    LEFT JOIN ({FEATURE_MATRIX}) USING (customer_id, output_name)
GROUP BY customer_id
"""

REQUEST_FEATURE_MATRIX = f"""
WITH {_PREPROCESSOR_CTES},
complete AS (
    SELECT request_id FROM ({PARSE_FEATURE_REQUESTS}) WHERE absent_count + mistyped_count = 0
),
asked AS (WITH {REQUEST_FEATURE_VALUES} FROM given WHERE id IN (FROM complete))
{_feature_matrix_sql("asked", "request_id")}
"""
