"""DuckDB SQL for the expected final output of the ``streams`` jobs that have exact results."""

from counterweight.queries.common_sql import (
    BALANCED_ACCURACY,
    FOLD_MEANS_CTE,
    PARSED_LINES_CTE,
    PREDICTIONS_CTE,
    RECALLS,
    RECORD_COLUMNS,
    RELEASED_LABEL,
    RELEASED_PROBABILITIES,
    expand_template,
)
from counterweight.queries.preparation_sql import SCORE_FEATURE_MATRIX

STREAM_INTAKE_UPSERT = f"""
WITH {PARSED_LINES_CTE}
SELECT {RECORD_COLUMNS}, exported_at, file_name, n_versions FROM winning_lines"""

STREAM_DAILY_INTAKE_PROFILE = f"""
WITH {PARSED_LINES_CTE}
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_date,
       count(*) FILTER (ok) AS n_valid, count(*) FILTER (NOT ok) AS n_rejected,
       count(*) FILTER (ok AND epoch_us(received_at) - epoch_us(exported_at) > 86400e6) AS n_late,
       count(*) FILTER (ok AND health_condition = 'fit') AS n_fit,
       count(*) FILTER (ok AND health_condition = 'at-risk') AS n_at_risk,
       count(*) FILTER (ok AND health_condition = 'unhealthy') AS n_unhealthy,
       count(*) FILTER (ok AND sleep_duration IS NULL) AS n_sleep_missing,
       count(*) FILTER (ok AND stress_level IS NULL) AS n_stress_missing,
       count(*) FILTER (ok AND physical_activity_level IS NULL) AS n_activity_missing
FROM (SELECT *, status = 'valid' AS ok FROM parsed WHERE status NOT IN ('header', 'blank'))
GROUP BY export_date"""

STREAM_FEATURE_MATRIX = SCORE_FEATURE_MATRIX

STREAM_MODEL_RECALL = f"""
WITH {PREDICTIONS_CTE}
SELECT model, count(*) AS n_rows, count(DISTINCT fold)::INT AS n_folds, {RECALLS},
       {BALANCED_ACCURACY} AS balanced_accuracy
FROM predictions GROUP BY model"""

_ALL_FOLDS = (
    "(SELECT id, p AS @ FROM fold_means WHERE model = 'boost_@' AND n_folds = 5)"
)

STREAM_BLEND_PREDICT = f"""
WITH {FOLD_MEANS_CTE.replace("score_probs", "score_probs WHERE fold BETWEEN 0 AND 4")}
SELECT *, {RELEASED_LABEL} AS health_condition
FROM (SELECT id, {RELEASED_PROBABILITIES} FROM {expand_template(_ALL_FOLDS, "abc", " NATURAL JOIN ")})"""
