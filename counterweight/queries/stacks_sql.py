"""DuckDB SQL equivalents of the ``stacks`` jobs that have exact results."""

from counterweight.queries.common_sql import (
    BALANCED_ACCURACY,
    ARGMAX_LABEL,
    argmax_sql,
    candidate_scores,
    held_out,
    to_label,
)

_SUMS = [f"(a[{code}] + b[{code}] + c[{code}] + d[{code}])" for code in (1, 2, 3)]

STACK_META_FEATURES = f"""
WITH {held_out("abcd")}, {to_label("abcd")}
SELECT 'train' AS dataset, id, a || b || c || d AS meta, y AS label_code FROM held_out
UNION ALL SELECT 'score', id, a || b || c || d, NULL FROM to_label"""

STACK_FOLD_SCORES = f"""
WITH {held_out("abcd")}
SELECT fold, count(*) AS n_rows, {BALANCED_ACCURACY} AS balanced_accuracy
FROM (SELECT fold, y, {argmax_sql(*_SUMS)} AS guess FROM held_out) GROUP BY fold"""

META_SIMPLE_AVERAGE = f"""
WITH {to_label("abcd")}
SELECT *, {ARGMAX_LABEL} AS health_condition
FROM (SELECT id, {_SUMS[0]} / 4 AS p_fit, {_SUMS[1]} / 4 AS p_at_risk, {_SUMS[2]} / 4 AS p_unhealthy
      FROM to_label)"""

STACK_MODEL_COMPARISON = f"""
WITH {candidate_scores("abcd")}
SELECT 'boost_' || 'abcd'[s.candidate] AS model, s.ba AS oof_ba, winner.w[s.candidate] AS weight
FROM candidate_scores s, winner WHERE s.candidate BETWEEN 1 AND 4
UNION ALL SELECT 'meta_blend', ba, NULL FROM winner"""
