"""DuckDB SQL equivalents of the scoring queries."""

from txnscore.queries.inputs_sql import FEATURE_ROWS
from txnscore.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_LATEST_MODEL_VERSION = "(SELECT max(model_version) FROM model_registry)"

CREDIT_SCORE = "round_even(850 - least(greatest({0}, 0), 1) * 550, 0)::INT"

# CTE `given`: the JSON type and value of each feature key in each distinct, well-formed request.
REQUEST_FEATURE_VALUES = f"""
bodies AS (
    SELECT request_id, if(json_type(found) = 'OBJECT', found, NULL) AS fields
    FROM (
        SELECT DISTINCT request_id,
            json_extract(if(json_valid(body), body, NULL), '$.features') AS found
        FROM scoring_requests
    )
),
given AS (
    SELECT request_id AS id, feature, json_type(fields, '/' || feature) AS kind,
        if(kind IN {_NUMBER_TYPES}, TRY_CAST(fields ->> ('/' || feature) AS DOUBLE), NULL) AS num,
        if(kind = 'VARCHAR', fields ->> ('/' || feature), NULL) AS txt
    FROM (SELECT *, unnest(json_keys(fields)) AS feature FROM bodies)
)"""

# CTE `given`: customer features unpivoted to one row per customer and feature.
CUSTOMER_FEATURE_VALUES = "given AS ({})".format(
    " UNION ALL BY NAME ".join(
        f"SELECT customer_id AS id, '{name}' AS feature, {value_expr} FROM features"
        for name, value_expr in [
            *((name, f"{name}::DOUBLE AS num") for name in NUMERIC_FEATURES),
            *((name, f"{name} AS txt") for name in TEXT_FEATURES),
        ]
    )
)

_RISK_SCORES = f"""
terms AS (
    SELECT id, model_version,
        weight * (coalesce(num, fill_value) - center) / if(spread = 0, 1, spread) AS term
    FROM given JOIN model_numeric_terms USING (feature)
    UNION ALL
    SELECT id, model_version, if(coalesce(txt = category, is_fill), weight, 0)
    FROM given JOIN model_category_terms USING (feature)
),
risks AS (
    SELECT id, model_version,
        1 / (1 + exp(least(-intercept - sum(term), 700))) AS risk_probability,
        (risk_probability >= 0.5)::INT AS is_high_risk,
        {CREDIT_SCORE.format("risk_probability")} AS credit_score
    FROM terms JOIN model_registry USING (model_version) GROUP BY id, model_version, intercept
)"""

# CTE `answers`: one response per model version and distinct request.
# CTE `responses`: the latest version's response for each input row.
REQUEST_RESPONSES = f"""{REQUEST_FEATURE_VALUES}, {_RISK_SCORES},
needed AS (
    SELECT model_version, feature, true AS is_number FROM model_numeric_terms
    UNION SELECT model_version, feature, false FROM model_category_terms
),
asked AS (
    SELECT *, unnest((SELECT list(model_version) FROM model_registry)) AS version FROM bodies
),
faults AS (
    SELECT request_id, version, fields IS NULL AS is_malformed,
        min(n.feature) FILTER (kind IS NULL) AS absent,
        min(n.feature) FILTER (
            kind != 'NULL' AND NOT if(is_number, kind IN {_NUMBER_TYPES}, kind = 'VARCHAR')
        ) AS mistyped
    FROM asked LEFT JOIN needed n ON model_version = version
        LEFT JOIN given g ON id = request_id AND g.feature = n.feature
    GROUP BY ALL
),
verdicts AS (
    SELECT request_id, version, if(is_malformed, NULL, coalesce(absent, mistyped)) AS feature,
        CASE WHEN is_malformed THEN 'malformed' WHEN absent IS NOT NULL THEN 'missing_feature'
            WHEN mistyped IS NOT NULL THEN 'bad_type' ELSE 'scored' END AS status
    FROM faults
),
answers AS (
    FROM verdicts LEFT JOIN risks
        ON id = request_id AND model_version = version AND status = 'scored'
),
responses AS (FROM scoring_requests JOIN answers USING (request_id) WHERE version = {_LATEST_MODEL_VERSION})"""

# CTE `book`: each customer's features and score from the latest model version.
SCORED_CUSTOMERS = f"""{FEATURE_ROWS}, {CUSTOMER_FEATURE_VALUES}, {_RISK_SCORES},
book AS (FROM features JOIN risks ON id = customer_id WHERE model_version = {_LATEST_MODEL_VERSION})"""

CREDIT_SCORES = f"""
SELECT DISTINCT run_id, customer_id,
    if(NOT isnan(probability), (probability >= 0.5)::INT, NULL) AS is_high_risk,
    if(NOT isnan(probability), {CREDIT_SCORE.format("probability")}, NULL) AS credit_score
FROM holdout_predictions
"""

_TYPED_FEATURE_COLUMNS = ", ".join(
    f"max({'txt' if name in TEXT_FEATURES else 'num'}) FILTER (feature = '{name}') AS {name}"
    for name in FEATURES
)

PARSE_FEATURE_REQUESTS = f"""
WITH {REQUEST_FEATURE_VALUES}
SELECT request_id, {_TYPED_FEATURE_COLUMNS},
    (16 - count(*) FILTER (feature IN {FEATURES}))::INT AS absent_count,
    count(*) FILTER (
        kind != 'NULL' AND (feature IN {NUMERIC_FEATURES} AND num IS NULL
            OR feature IN {TEXT_FEATURES} AND txt IS NULL)
    )::INT AS mistyped_count,
    count(*) FILTER (feature NOT IN {FEATURES})::INT AS extra_count
FROM bodies LEFT JOIN given ON id = request_id WHERE fields IS NOT NULL GROUP BY request_id
"""

SCORE_REQUESTS_BATCH = f"""
WITH {REQUEST_RESPONSES}
SELECT request_id, status, risk_probability, is_high_risk, credit_score FROM responses
"""

SCORING_REJECTS = f"""
WITH {REQUEST_RESPONSES} SELECT request_id, status AS reason, feature FROM responses WHERE status != 'scored'
"""

SCORE_CUSTOMER_BOOK = f"""
WITH {SCORED_CUSTOMERS}
SELECT customer_id, model_version, risk_probability, is_high_risk, credit_score FROM book
"""

SCORE_CONTRIBUTIONS = f"""
WITH {FEATURE_ROWS}, {CUSTOMER_FEATURE_VALUES},
parts AS (
    SELECT id, feature, if(num IS NULL, 'filled', 'known') AS value_status,
        weight * (coalesce(num, fill_value) - center) / if(spread = 0, 1, spread) AS contribution
    FROM given JOIN model_numeric_terms USING (feature) WHERE model_version = {_LATEST_MODEL_VERSION}
    UNION ALL
    SELECT id, feature, if(txt IS NULL, 'filled', if(bool_or(txt = category), 'known', 'unseen')),
        sum(if(coalesce(txt = category, is_fill), weight, 0))
    FROM given JOIN model_category_terms USING (feature) WHERE model_version = {_LATEST_MODEL_VERSION}
    GROUP BY id, feature, txt
)
SELECT id AS customer_id, feature, value_status, contribution,
    (row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9) DESC, feature))::INT
        AS reason_rank
FROM parts
"""

_MEASURES = [*FEATURES, "credit_score"]
_UNPIVOTED_MEASURES = " UNION ALL BY NAME ".join(
    f"SELECT is_current, '{name}' AS measure, "
    + (
        f"{name} AS txt"
        if name in TEXT_FEATURES
        else f"round({name}::DOUBLE, 6) AS num"
    )
    + " FROM compared"
    for name in _MEASURES
)

DRIFT_REPORT = f"""
WITH compared AS MATERIALIZED (
    (WITH {SCORED_CUSTOMERS} SELECT *, false AS is_current FROM book)
    UNION ALL BY NAME
    SELECT *, true AS is_current
    FROM ({PARSE_FEATURE_REQUESTS})
        JOIN (SELECT DISTINCT request_id, credit_score FROM ({SCORE_REQUESTS_BATCH}))
        USING (request_id)
    WHERE credit_score IS NOT NULL
),
cells AS ({_UNPIVOTED_MEASURES}),
cuts AS (
    SELECT measure,
        [vs[p // 5 + 1] + (vs[(p + 4) // 5 + 1] - vs[p // 5 + 1]) * (p % 5) / 5
            FOR p IN [k * (len(vs) - 1) FOR k IN range(1, 5)]] AS edges
    FROM (
        SELECT measure, list(num ORDER BY num) AS vs FROM cells
        WHERE NOT is_current AND num IS NOT NULL GROUP BY measure HAVING count(DISTINCT num) > 5
    )
),
counted AS (
    SELECT measure, txt, num IS NULL AND txt IS NULL AS is_missing,
        if(edges IS NULL, num, len([edge FOR edge IN edges IF edge < num])) AS bucket,
        count(*) FILTER (NOT is_current) AS old_rows, count(*) FILTER (is_current) AS new_rows
    FROM cells LEFT JOIN cuts USING (measure) GROUP BY ALL
),
shares AS (
    SELECT *, (old_rows + 0.5) / (greatest(sum(old_rows) OVER w, 1) + count(*) OVER w / 2) AS b,
        (new_rows + 0.5) / (greatest(sum(new_rows) OVER w, 1) + count(*) OVER w / 2) AS c
    FROM counted WINDOW w AS (PARTITION BY measure)
)
SELECT measure, count(b) AS buckets,
    coalesce(sum(old_rows), 0)::BIGINT AS baseline_rows,
    coalesce(sum(new_rows), 0)::BIGINT AS current_rows,
    coalesce(sum(old_rows) FILTER (is_missing), 0)::BIGINT AS baseline_missing,
    coalesce(sum(new_rows) FILTER (is_missing), 0)::BIGINT AS current_missing,
    coalesce(sum((c - b) * ln(c / b)), 0) AS stability_index
FROM (SELECT unnest({_MEASURES}) AS measure) LEFT JOIN shares USING (measure) GROUP BY measure
"""

MODEL_VERSION_COMPARISON = f"""
WITH {REQUEST_RESPONSES},
latest AS (SELECT request_id, is_high_risk AS latest_flag FROM answers WHERE version = {_LATEST_MODEL_VERSION})
SELECT version AS model_version, version = {_LATEST_MODEL_VERSION} AS is_latest,
    count(risk_probability) AS scored, count(status) - count(risk_probability) AS rejected,
    count(*) FILTER (is_high_risk = 1) AS high_risk, avg(risk_probability) AS avg_probability,
    avg(credit_score) AS avg_credit_score,
    count(*) FILTER (is_high_risk != latest_flag) AS flag_changes
FROM answers JOIN latest USING (request_id)
    RIGHT JOIN (SELECT model_version AS version FROM model_registry) USING (version)
GROUP BY version
"""
