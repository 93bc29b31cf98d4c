"""DuckDB reference SQL for the evaluation queries."""

from txnscore.queries.inputs_sql import VALID_PREDICTIONS
from txnscore.queries.scoring_sql import CREDIT_SCORE

_METRICS = f"""{VALID_PREDICTIONS},
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM usable WINDOW w AS (PARTITION BY run_id ORDER BY probability)
),
metrics AS (
    SELECT run_id,
        count(*) FILTER (probability > 0.5 AND is_high_risk = 1) AS tp,
        count(*) FILTER (probability > 0.5 AND is_high_risk = 0) AS fp,
        count(*) FILTER (probability <= 0.5 AND is_high_risk = 0) AS tn,
        count(*) FILTER (probability <= 0.5 AND is_high_risk = 1) AS fn,
        tp + fn AS positives, tn + fp AS negatives,
        (tp + tn) / count(*) AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        coalesce((sum(mid_rank * is_high_risk) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0), 0) AS roc_auc,
        if(positives * negatives > 0, roc_auc, accuracy) AS score
    FROM ranked GROUP BY run_id
)"""

CLASSIFICATION_METRICS = f"""
WITH {_METRICS} SELECT run_id, tp, fp, tn, fn, accuracy, "precision", recall, f1 FROM metrics
"""

ROC_AUC = f"WITH {_METRICS} SELECT run_id, positives, negatives, roc_auc FROM metrics"

RUN_RESULTS = f"""
WITH {_METRICS}
SELECT run_id, job_id, experiment, model_family, params,
    coalesce(positives + negatives, 0) AS test_rows,
    accuracy, "precision", recall, f1, roc_auc, score,
    score IS NOT NULL AND row_number() OVER (
        PARTITION BY job_id
        ORDER BY score DESC NULLS LAST,
            list_position(['logistic_regression', 'random_forest', 'gradient_boosting'],
                model_family) NULLS LAST,
            run_id
    ) = 1 AS is_best
FROM training_runs LEFT JOIN metrics USING (run_id)
"""

BEST_MODEL_SUMMARY = f"""
SELECT job_id, run_id, model_family AS name, score, accuracy, "precision", recall, f1, roc_auc,
    params
FROM ({RUN_RESULTS}) WHERE is_best
"""

MODEL_VERSION_LINEAGE = f"""
SELECT row_number() OVER (ORDER BY last_start, job_id) AS model_version,
    job_id, run_id, experiment, model_family, params, test_rows,
    accuracy, "precision", recall, f1, roc_auc, score,
    model_version = count(*) OVER () AS is_latest
FROM ({RUN_RESULTS})
    JOIN (SELECT job_id, max(started_at) AS last_start FROM training_runs GROUP BY 1) USING (job_id)
WHERE is_best
"""

SCORE_CUTOFF_METRICS = f"""
WITH {VALID_PREDICTIONS},
judged AS (
    SELECT *, {CREDIT_SCORE.format("probability")} < cutoff AS is_flagged
    FROM (SELECT *, unnest(range(350, 801, 50))::INT AS cutoff FROM usable)
)
SELECT run_id, cutoff, count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_flagged AND is_high_risk = 1) AS flagged_high_risk,
    coalesce(avg(is_high_risk) FILTER (is_flagged), 0) AS "precision",
    coalesce(avg(is_flagged::INT) FILTER (is_high_risk = 1), 0) AS recall,
    coalesce(avg(is_flagged::INT) FILTER (is_high_risk = 0), 0) AS false_positive_rate
FROM judged GROUP BY ALL
"""
