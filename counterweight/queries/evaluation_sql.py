"""DuckDB SQL reference implementations of the exact (non-approximate) ``evaluation`` queries."""

from counterweight.queries.common_sql import (
    BALANCED_ACCURACY,
    CLASS_COUNTS,
    PREDICTIONS_CTE,
    RECALLS,
    decode_label_sql,
)

OOF_COVERAGE_AUDIT = """
SELECT model, sum(copies)::BIGINT AS n_rows, n_rows - count(*) AS n_repeats,
       count(t.id) AS n_matched, count(*) - n_matched AS n_orphans,
       (SELECT count(*) FROM train_rows) - n_matched AS n_missing,
       count(DISTINCT fold)::INT AS n_folds,
       count(*) FILTER (abs(list_sum(proba::DOUBLE[]) - 1) > 1e-5) AS n_bad_sum,
       n_matched = (SELECT count(*) FROM train_rows) AS covers_all,
       n_repeats + n_orphans + n_bad_sum = 0 AS clean
FROM (SELECT *, count(*) AS copies FROM oof_probs GROUP BY ALL) o
LEFT JOIN train_rows t ON o.id = t.id GROUP BY model"""

FOLD_CLASS_BALANCE = f"""
WITH {PREDICTIONS_CTE} SELECT model, fold, {CLASS_COUNTS} FROM predictions GROUP BY model, fold"""

OOF_PREDICTIONS_ALIGNED = f"""
WITH {PREDICTIONS_CTE}
SELECT model, id, fold, health_condition AS actual, {decode_label_sql("guess")} AS predicted,
       guess AS predicted_code, proba[guess + 1] AS confidence, guess = y AS correct
FROM predictions"""

_OUTCOMES = f"""{PREDICTIONS_CTE}, outcomes AS (
    SELECT model, k, count(*) FILTER (y = k AND guess = k) AS tp,
           count(*) FILTER (y <> k AND guess = k) AS fp,
           count(*) FILTER (y = k AND guess <> k) AS fn,
           count(*) FILTER (y <> k AND guess <> k) AS tn
    FROM predictions, range(3) t(k) GROUP BY model, k)"""

MODEL_METRICS = f"""
WITH {_OUTCOMES}
SELECT model, sum(tp + fn)::BIGINT AS n_rows, sum(tp) / n_rows AS accuracy,
       avg(tp / nullif(tp + fn, 0)) AS balanced_accuracy,
       avg(2 * tp / nullif(2 * tp + fp + fn, 0)) AS macro_f1,
       if(min(tp + fn) > 0, avg((tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2), NULL)
           AS label_auc
FROM outcomes GROUP BY model"""

CONFUSION_MATRICES = f"""
WITH {PREDICTIONS_CTE}
SELECT model, {decode_label_sql("i")} AS actual, {decode_label_sql("j")} AS predicted,
       count(*) FILTER (y = i AND guess = j) AS n_rows
FROM predictions, range(3) a(i), range(3) b(j) GROUP BY model, i, j"""

CLASS_REPORT = f"""
WITH {_OUTCOMES},
per_class AS (
    SELECT model, {decode_label_sql("k")} AS entry, tp / greatest(tp + fp, 1) AS "precision",
           tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           tp + fn AS support
    FROM outcomes)
SELECT * FROM per_class
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM per_class GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM per_class GROUP BY model"""

FOLD_SCORE_SUMMARY = f"""
WITH {PREDICTIONS_CTE},
per_fold AS (SELECT model, fold, {BALANCED_ACCURACY} AS ba FROM predictions GROUP BY model, fold)
SELECT * FROM (
    SELECT model, count(*)::INT AS n_folds, list(ba ORDER BY fold) AS fold_scores,
           avg(ba) AS mean_ba, stddev_pop(ba) AS std_ba
    FROM per_fold GROUP BY model)
JOIN (SELECT model, {BALANCED_ACCURACY} AS oof_ba FROM predictions GROUP BY model) USING (model)"""

RECALL_BY_MISSING_PATTERN = f"""
WITH {PREDICTIONS_CTE}
SELECT model, sleep_duration IS NULL AS sleep_missing, stress_level IS NULL AS stress_missing,
       physical_activity_level IS NULL AS activity_missing, count(*) AS n_rows, {RECALLS},
       {BALANCED_ACCURACY} AS balanced_accuracy
FROM predictions GROUP BY 1, 2, 3, 4"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied scores their average rank.
ROC_AUC_ONE_VS_REST = f"""
WITH {PREDICTIONS_CTE},
ranked AS (
    SELECT model, k, y = k AS positive,
           rank() OVER (PARTITION BY model, k ORDER BY p[k + 1])
               + (count(*) OVER (PARTITION BY model, k, p[k + 1]) - 1) / 2 AS mean_rank
    FROM predictions, range(3) t(k)),
areas AS (
    SELECT model, k, count(*) AS n, count(*) FILTER (positive) AS m,
           (sum(mean_rank) FILTER (positive) - m * (m + 1) / 2) / nullif(m * (n - m), 0) AS auc
    FROM ranked GROUP BY model, k)
SELECT model, max(n) AS n_rows, max(auc) FILTER (k = 0) AS auc_fit,
       max(auc) FILTER (k = 1) AS auc_at_risk, max(auc) FILTER (k = 2) AS auc_unhealthy,
       (auc_fit + auc_at_risk + auc_unhealthy) / 3 AS macro_auc
FROM areas GROUP BY model"""
