"""DuckDB SQL reference implementations of the exact (non-approximate) ``blends`` queries."""

from counterweight.queries.common_sql import (
    BALANCED_ACCURACY,
    CLASS_COUNTS,
    FOLD_MEANS_CTE,
    ARGMAX_LABEL,
    PREDICTIONS_CTE,
    RECALLS,
    RELEASED_BLEND,
    RELEASED_LABEL,
    RELEASED_PROBABILITIES,
    argmax_sql,
    candidate_scores,
    expand_template,
    held_out,
    decode_label_sql,
    to_label,
)

_GRID = "([0.5, 0.7, 0.85, 1, 1.15, 1.3, 1.5, 1.8, 2.2]::DOUBLE[])"
_COMBINATIONS = expand_template(f"(SELECT unnest({_GRID}) AS t@)", (1, 2, 3))
_GUESS = argmax_sql("p1 / t1", "p2 / t2", "p3 / t3")
_RELEASED = "{} AS p1, {} AS p2, {} AS p3".format(*RELEASED_BLEND)
_WEIGHTED = expand_template("w[1] * a[@] + w[2] * b[@] + w[3] * c[@] AS p@", (1, 2, 3))
_THRESHOLDS = "t1 AS t_fit, t2 AS t_at_risk, t3 AS t_unhealthy"


def _threshold_grid_sql(records_sql: str) -> str:
    """Build SQL for the balanced accuracy ``ba`` of each threshold combination per group ``g``."""
    return f"""
    SELECT g, t1, t2, t3, {BALANCED_ACCURACY} AS ba
    FROM (SELECT g, y, t1, t2, t3, {_GUESS} AS guess FROM ({records_sql}), {_COMBINATIONS})
    GROUP BY g, t1, t2, t3"""


def _threshold_tuning_sql(records_sql: str) -> str:
    """Build SQL that tunes thresholds per group ``g`` by coordinate ascent.

    The query returns the final state after 3 sweeps x 3 classes x 9 values, tried one at a time.
    """
    candidate_condition = expand_template(
        f"x.t@ = if(s.step // 9 % 3 + 1 = @, {_GRID}[s.step % 9 + 1], s.t@)",
        (1, 2, 3),
        " AND ",
    )
    return f"""
    WITH RECURSIVE grid AS MATERIALIZED ({_threshold_grid_sql(records_sql)}),
    states AS (
        SELECT g, 0 AS step, t1, t2, t3, ba, ba AS start_ba FROM grid
        WHERE t1 = 1 AND t2 = 1 AND t3 = 1
        UNION ALL
        SELECT s.g, s.step + 1,
               {expand_template("if(x.ba > s.ba + 1e-12, x.@, s.@)", ("t1", "t2", "t3", "ba"))}, s.start_ba
        FROM states s JOIN grid x ON x.g = s.g AND {candidate_condition} WHERE s.step < 81)
    SELECT * FROM states WHERE step = 81"""


FOLD_MEAN_PROBABILITIES = f"""
WITH {FOLD_MEANS_CTE}
SELECT model, id, n_folds, p[1] AS p_fit, p[2] AS p_at_risk, p[3] AS p_unhealthy FROM fold_means"""

PREDICTED_CLASS_COUNTS = f"""
SELECT model, {CLASS_COUNTS},
       (SELECT count(DISTINCT id) FROM score_rows) - count(health_condition) AS n_unscored
FROM (SELECT model, if(id IN (SELECT id FROM score_rows), {ARGMAX_LABEL}, NULL) AS health_condition
      FROM ({FOLD_MEAN_PROBABILITIES}))
GROUP BY model"""

BLEND_PREDICT_FROZEN = f"""
WITH {to_label("abc")}
SELECT *, {ARGMAX_LABEL} AS plain_label, {RELEASED_LABEL} AS health_condition
FROM (SELECT id, {RELEASED_PROBABILITIES} FROM to_label)"""

BLEND_WEIGHT_SEARCH = f"""
WITH {candidate_scores("abc")}
SELECT candidate, w[1] AS w_a, w[2] AS w_b, w[3] AS w_c, ba AS balanced_accuracy,
       candidate = (SELECT candidate FROM winner) AS is_best
FROM candidate_scores"""

_FITTED = f"""{candidate_scores("abc")},
    tuned AS ({_threshold_tuning_sql(f"SELECT 0 AS g, y, {_WEIGHTED} FROM held_out, winner")})"""

BLEND_FIT_REPORT = f"""
WITH {_FITTED},
single AS (
    SELECT * FROM candidate_scores WHERE candidate BETWEEN 1 AND 3
    ORDER BY round(ba, 12) DESC, candidate LIMIT 1)
SELECT (SELECT count(*) FROM held_out) AS n_rows,
       ['boost_a', 'boost_b', 'boost_c'][single.candidate] AS single_best,
       single.ba AS single_best_ba, winner.w[1] AS w_a, winner.w[2] AS w_b, winner.w[3] AS w_c,
       winner.ba AS blend_ba, winner.ba >= single.ba - 1e-12 AS accepted, {_THRESHOLDS},
       tuned.ba AS tuned_ba
FROM single, winner, tuned"""

BLEND_STORED_SUBMIT = f"""
WITH {_FITTED}, {to_label("abc")},
labelled AS (
    SELECT id, {decode_label_sql(_GUESS)} AS health_condition,
           p1 AS p_fit, p2 AS p_at_risk, p3 AS p_unhealthy
    FROM (SELECT id, {_WEIGHTED} FROM to_label, winner), tuned)
SELECT * FROM (SELECT id FROM score_rows) LEFT JOIN labelled USING (id)"""

THRESHOLD_GRID_SCORES = f"""
WITH {held_out("abc")}
SELECT {_THRESHOLDS}, {RECALLS}, {BALANCED_ACCURACY} AS balanced_accuracy
FROM (SELECT *, {_GUESS} AS guess FROM (SELECT y, {_RELEASED} FROM held_out), {_COMBINATIONS})
GROUP BY t1, t2, t3"""

TUNE_THRESHOLDS_PER_MODEL = f"""
WITH {PREDICTIONS_CTE}
SELECT g AS model, {_THRESHOLDS}, start_ba, ba AS tuned_ba
FROM ({_threshold_tuning_sql("SELECT model AS g, y, p[1] AS p1, p[2] AS p2, p[3] AS p3 FROM predictions")})"""

NESTED_THRESHOLD_CHECK = f"""
WITH {held_out("abc")},
blended AS (SELECT fold, y, {_RELEASED} FROM held_out),
folds AS (SELECT DISTINCT fold AS g FROM blended),
tuned AS (
    SELECT g, {expand_template("coalesce(t@, 1) AS t@", (1, 2, 3))}, ba AS tuning_ba
    FROM folds LEFT JOIN ({_threshold_tuning_sql("SELECT * FROM blended, folds WHERE fold <> g")}) USING (g)),
own AS MATERIALIZED ({_threshold_grid_sql("SELECT fold AS g, * FROM blended")}),
plain AS (SELECT g, ba AS heldout_plain_ba FROM own WHERE t1 = 1 AND t2 = 1 AND t3 = 1)
SELECT g AS fold, {_THRESHOLDS}, tuning_ba, ba AS heldout_ba, heldout_plain_ba
FROM tuned JOIN own USING (g, t1, t2, t3) JOIN plain USING (g)"""
