"""DuckDB SQL equivalent of the only training query without random sampling or model fitting."""

CLASS_BALANCE_WEIGHTS = """
WITH sizes AS (
    SELECT is_high_risk, count(*) AS class_size FROM risk_labels
    WHERE is_high_risk IN (0, 1) GROUP BY ALL
),
classes AS (
    SELECT *, sum(class_size) OVER () / (count(*) OVER () * class_size) AS weight,
        count(*) FILTER (class_size > 1) OVER () = 2 AS can_stratify
    FROM sizes
)
SELECT customer_id, classes.* FROM risk_labels JOIN classes USING (is_high_risk)
"""
