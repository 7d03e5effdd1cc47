"""DuckDB SQL equivalents of the ``tracking`` jobs."""

from counterweight.queries.common_sql import (
    BALANCED_ACCURACY,
    FOLD_MEANS_CTE,
    PREDICTIONS_CTE,
    expand_template,
)

_LATEST = """
    latest AS (
        SELECT run_id, file_path, written_at, count(*) OVER same_file AS n_writes,
               CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{')
                    THEN body::JSON END AS doc
        FROM (SELECT DISTINCT * FROM run_files)
        WINDOW same_file AS (PARTITION BY run_id, file_path)
        QUALIFY written_at = max(written_at) OVER same_file),
    scored AS (
        SELECT *, coalesce(doc->>'oof_ba', doc->>'oof_ba_tuned')::DOUBLE AS ba FROM latest)"""

_FOLDER_SCORES = f"""{_LATEST},
    folder_scores AS (
        SELECT r.run_id, f.model, f.position, if(own.run_id IS NULL, nested.ba, own.ba) AS ba
        FROM (SELECT DISTINCT run_id FROM run_files) r
        JOIN (VALUES (1, 'blend', 'ensemble'), (2, 'automl', 'automl'),
                     (3, 'foundation', 'foundation')) f(position, model, folder) ON true
        LEFT JOIN scored own
            ON own.run_id = r.run_id AND own.file_path = f.folder || '/metrics.json'
        LEFT JOIN scored nested
            ON nested.run_id = r.run_id AND nested.file_path = f.folder || '/blend/metrics.json')"""

BASELINE_LEADERBOARD = f"""
WITH {_FOLDER_SCORES},
base_models AS (
    SELECT run_id, unnest(map_entries((doc->'per_model')::MAP(VARCHAR, DOUBLE))) AS entry
    FROM latest WHERE file_path = 'ensemble/metrics.json')
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY position, model)::INT AS place,
       model, ba AS oof_ba
FROM (SELECT * FROM folder_scores
      UNION ALL SELECT run_id, entry.key, 0, entry.value FROM base_models)"""

BASELINE_GATE = f"""
WITH {_FOLDER_SCORES}
SELECT *,
       CASE WHEN blend_ba IS NULL THEN 2 WHEN blend_ba + 1e-12 < automl_ba THEN 1 ELSE 0 END
           AS exit_code,
       if(automl_ba IS NULL, 2, exit_code) AS strict_exit_code, blend_ba < 0.94e0 AS below_floor,
       blend_ba + 1e-12 >= foundation_ba AS meets_foundation
FROM (SELECT run_id,
             {expand_template("max(ba) FILTER (model = '@') AS @_ba", ("blend", "automl", "foundation"))}
      FROM folder_scores GROUP BY run_id)"""

RUN_METRICS_UPSERT = f"""
WITH {_LATEST}
SELECT run_id, file_path, written_at, n_writes, doc IS NOT NULL AS readable, ba AS oof_ba,
       (doc->>'n_folds')::INT AS n_folds, (doc->>'n_features')::INT AS n_features,
       coalesce(doc->>'n_rows', doc->>'sample_size')::BIGINT AS n_rows,
       (doc->'fold_scores')::DOUBLE[] AS fold_scores, (doc->'thresholds')::DOUBLE[] AS thresholds
FROM scored WHERE ends_with(file_path, '/metrics.json')"""

MALFORMED_RUN_FILES = f"""
SELECT run_id, file_path, written_at FROM ({RUN_METRICS_UPSERT}) WHERE NOT readable"""

_SUMS = f"[{expand_template('sum(p[@]::FLOAT::DOUBLE)', (1, 2, 3))}]"

ARTIFACT_STORE_ROUNDTRIP = f"""
WITH {PREDICTIONS_CTE}, {FOLD_MEANS_CTE}
SELECT model, n_oof, coalesce(n_score, 0) AS n_score, oof_sums, score_sums, oof_ba
FROM (SELECT model, count(*) AS n_oof, {_SUMS} AS oof_sums
      FROM (SELECT DISTINCT model, id, proba AS p FROM oof_probs) GROUP BY model)
LEFT JOIN (SELECT model, count(*) AS n_score, {_SUMS} AS score_sums FROM fold_means GROUP BY model)
    USING (model)
LEFT JOIN (SELECT model, {BALANCED_ACCURACY} AS oof_ba FROM predictions GROUP BY model)
    USING (model)"""
