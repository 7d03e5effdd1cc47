"""DuckDB SQL equivalents of the ``rules`` jobs."""

from counterweight.queries.common_sql import (
    BALANCED_ACCURACY,
    CLASS_COUNTS,
    PREDICTIONS_CTE,
)

_BAND = """CASE WHEN sleep_duration IS NULL THEN 'NA' WHEN sleep_duration < 6 THEN '<6'
    WHEN sleep_duration < 7 THEN '6-7' ELSE '>=7' END"""
_COMPLETE = """(sleep_duration IS NOT NULL AND stress_level IS NOT NULL
    AND physical_activity_level IS NOT NULL)"""
_RULE = """CASE WHEN sleep_duration IS NULL THEN NULL
    WHEN sleep_duration < 6 AND stress_level = 'high' THEN 'unhealthy'
    WHEN sleep_duration >= 7 AND stress_level = 'low' AND physical_activity_level = 'active'
    THEN 'fit' ELSE 'at-risk' END"""

RULE_LABELS = f"""
SELECT id, {_BAND} AS sleep_band, {_COMPLETE} AS complete, {_RULE} AS rule_label FROM score_rows"""

RULE_ACCURACY = f"""
SELECT dataset, count(*) AS n_rows, count(*) FILTER (checked) AS n_checked,
       n_checked / n_rows AS checked_share, count(*) FILTER (checked AND follows) AS n_correct,
       n_correct / nullif(n_checked, 0) AS accuracy
FROM (SELECT 'train' AS dataset, {_COMPLETE} AS checked, {_RULE} = health_condition AS follows
      FROM train_rows
      UNION ALL SELECT 'source', true, {_RULE} = health_condition FROM source_rows)
GROUP BY dataset"""

RULE_CELL_BEST_CLASS = f"""
WITH signed AS (
    SELECT {_BAND} || '|' || coalesce(stress_level, 'NA') || '|'
               || coalesce(physical_activity_level, 'NA') AS signature,
           health_condition, count(*) OVER (PARTITION BY health_condition) AS class_size
    FROM train_rows),
gains AS (
    SELECT signature, health_condition AS best_class, count(*) / max(class_size) AS recall_gain
    FROM signed GROUP BY signature, health_condition)
SELECT * FROM (SELECT signature, {CLASS_COUNTS} FROM signed GROUP BY signature)
JOIN gains USING (signature)
QUALIFY row_number() OVER (PARTITION BY signature ORDER BY recall_gain DESC, best_class) = 1"""


def _optimal_score_sql(relation: str, name: str) -> str:
    """Build a subquery for the best balanced accuracy the rule's features allow, per model."""
    return f"""(
    WITH sized AS (
        SELECT *, count(*) OVER (PARTITION BY model, health_condition)
                  * count(DISTINCT health_condition) OVER (PARTITION BY model) AS divisor
        FROM {relation}),
    gains AS (
        SELECT model, [{_BAND}, stress_level, physical_activity_level] AS cell, health_condition,
               count(*) / max(divisor) AS gain
        FROM sized GROUP BY ALL)
    SELECT model, sum(gain) AS {name}
    FROM (SELECT model, max(gain) AS gain FROM gains GROUP BY model, cell) GROUP BY model)"""


SCORE_CEILING_REPORT = f"""
WITH records AS (SELECT *, 'all' AS model FROM train_rows)
SELECT n_rows, n_complete, noise_ceiling, naive_floor, 1 - noise_ceiling AS label_noise,
       noise_ceiling - naive_floor AS missing_cost, 0.951e0 - naive_floor AS proxy_recovery,
       0.951e0 - 0.907e0 AS gap_to_ceiling
FROM (SELECT model, count(*) AS n_rows, count(*) FILTER ({_COMPLETE}) AS n_complete
      FROM records GROUP BY model)
JOIN {_optimal_score_sql("records", "naive_floor")} USING (model)
LEFT JOIN {_optimal_score_sql(f"records WHERE {_COMPLETE}", "noise_ceiling")} USING (model)"""

MODEL_HEADROOM = f"""
WITH {PREDICTIONS_CTE}
SELECT *, 0.951e0 - oof_ba AS headroom
FROM (SELECT model, {BALANCED_ACCURACY} AS oof_ba FROM predictions GROUP BY model)
JOIN {_optimal_score_sql("predictions", "naive_floor")} USING (model)
LEFT JOIN {_optimal_score_sql(f"predictions WHERE {_COMPLETE}", "noise_ceiling")} USING (model)"""
