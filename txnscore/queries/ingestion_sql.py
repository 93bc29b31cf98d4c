"""DuckDB reference SQL for the CSV ingestion queries."""

from txnscore.functions.csv_text import MISSING_TOKENS
from txnscore.schema import TRANSACTION_COLUMNS, TRANSACTION_FIELDS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_IS_INTEGER = (
    r"(regexp_full_match({0}, '[+-]?\d+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"
)
_IS_DECIMAL = r"regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"

_LINES = f"""
split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_full_match(line_text || ',', '(({_CSV_FIELD_PATTERN}),)*') AS is_closed,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM export_lines
),
headers AS (
    SELECT file_id, fields AS header,
        [n FOR n IN ['Amount', 'CustomerId', 'TransactionStartTime', 'Value']
            IF NOT list_contains(fields, n)] AS lacking
    FROM split WHERE is_header
),
data_rows AS (
    SELECT file_id, line_no, header, lacking, is_closed AND len(fields) <= len(header) AS readable,
        [if(f IN {MISSING_TOKENS}, NULL, f) FOR f IN fields] AS vals
    FROM split JOIN headers USING (file_id) WHERE NOT is_header AND line_text != ''
)"""

_EXTRACTED_COLUMNS = ", ".join(
    f"vals[list_position(header, '{header}')] AS {name}"
    for header, name, _ in TRANSACTION_FIELDS
)


def typed_lines_sql(value_type: str) -> str:
    """Build SQL for each data line's status and typed columns, with ``Value`` as ``value_type``."""
    column_types = {name: data_type for _, name, data_type in TRANSACTION_FIELDS} | {
        "txn_value": value_type
    }
    check_templates = {"bigint": _IS_INTEGER, "double": _IS_DECIMAL}
    numeric_checks = {
        name: check_templates[data_type].format(name)
        for name, data_type in column_types.items()
        if data_type in check_templates
    }
    invalid_conditions = (
        f"{name} IS NOT NULL AND NOT {is_number}"
        for name, is_number in numeric_checks.items()
    )
    typed_columns = (
        f"if(status = 'ok', TRY_CAST({name} AS {data_type}), NULL) AS {name}"
        for name, data_type in column_types.items()
    )
    return f"""
WITH {_LINES},
judged AS (
    SELECT file_id, line_no, {", ".join(TRANSACTION_COLUMNS)},
        CASE WHEN len(lacking) > 0 THEN 'missing_columns' WHEN NOT readable THEN 'bad_line'
            WHEN {" OR ".join(invalid_conditions)} THEN 'bad_number' ELSE 'ok' END AS status
    FROM (SELECT *, {_EXTRACTED_COLUMNS} FROM data_rows)
)
SELECT file_id, line_no, status, {", ".join(typed_columns)} FROM judged
"""


INGEST_CSV_EXPORTS = typed_lines_sql("bigint")

CSV_HEADER_CHECK = f"""
WITH {_LINES}
SELECT file_id, len(header)::INT AS column_count,
    (SELECT count(*) FROM data_rows WHERE file_id = h.file_id) AS data_lines,
    coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    len(lacking) = 0 AS accepted,
    CASE WHEN len(lacking) > 0 THEN NULL WHEN list_contains(header, 'TransactionId')
        THEN 'TransactionId' ELSE 'Amount' END AS count_source
FROM headers h
"""

CSV_INFERRED_TYPES = f"""
WITH {_LINES},
places AS (
    SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
    FROM headers
),
cells AS (
    SELECT p.*, line_no, vals[place] AS v
    FROM places p LEFT JOIN data_rows d ON p.file_id = d.file_id AND readable
)
SELECT file_id, place::INT AS position, column_name,
    CASE WHEN count(v) = 0 THEN NULL
        WHEN count(v) = count_if({_IS_INTEGER.format("v")}) THEN 'bigint'
        WHEN count(v) = count_if({_IS_DECIMAL.format("v")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(v) AS value_count, count(line_no) - count(v) AS missing_count
FROM cells GROUP BY file_id, place, column_name
"""
