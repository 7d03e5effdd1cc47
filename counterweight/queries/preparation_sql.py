"""DuckDB SQL reference implementations of the exact (non-approximate) ``preparation`` queries."""

from counterweight.queries.common_sql import (
    CATEGORICAL,
    LABEL_CODE,
    NUMERIC_VALUES_CTE,
    NUMERIC,
    CATEGORICAL_VALUES_CTE,
    expand_template,
)

_FLAGGED = (
    "stress_level",
    "sleep_duration",
    "physical_activity_level",
    "sleep_quality",
)
_FLAGS = expand_template("(t.@ IS NULL)::TINYINT AS @_missing", _FLAGGED)
_DERIVED = """
    bmi * exercise_duration AS bmi_exercise_interaction,
    calorie_expenditure / nullif(step_count + 1, 0) AS efficiency_ratio,
    heart_rate / nullif(bmi + 1e-8, 0) AS heart_bmi_ratio"""
_DERIVED_NAMES = ("bmi_exercise_interaction", "efficiency_ratio", "heart_bmi_ratio")

FORWARD_FILL = f"""
SELECT id, {expand_template("last_value(@ IGNORE NULLS) OVER (ORDER BY id) AS @", NUMERIC)} FROM train_rows"""

MEDIAN_FILL_FEATURES = f"""
SELECT id, {expand_template("coalesce(@, median(@) OVER ()) AS @", NUMERIC)} FROM train_rows"""

_CLIPPED = """CASE WHEN @ < @_range[1] THEN @_range[1] WHEN @ > @_range[2] THEN @_range[2]
    ELSE @ END AS @"""

WINSORIZE_FEATURES = f"""
SELECT id, {expand_template(_CLIPPED, NUMERIC)}
FROM train_rows,
     (SELECT {expand_template("quantile_cont(@, [0.01, 0.99]) AS @_range", NUMERIC)} FROM train_rows)"""


def _imputation_stats_sql(membership_sql: str) -> str:
    """Build SQL for per-fold medians and modes over the ids ``membership_sql`` flags as used."""
    return f"""
    WITH {NUMERIC_VALUES_CTE}, {CATEGORICAL_VALUES_CTE}, members AS ({membership_sql})
    SELECT fold, feature, count(value) FILTER (used) AS n_values,
           median(value) FILTER (used) AS fill_number, NULL AS fill_text
    FROM numbers JOIN members USING (id) GROUP BY fold, feature
    UNION ALL
    SELECT fold, feature, sum(n)::BIGINT, NULL,
           coalesce(first(value ORDER BY n DESC, value) FILTER (n > 0), 'missing')
    FROM (SELECT fold, feature, value, count(value) FILTER (used) AS n
          FROM texts JOIN members USING (id) GROUP BY fold, feature, value)
    GROUP BY fold, feature"""


IMPUTE_STATS_FIT = f"""
SELECT * EXCLUDE (fold) FROM ({_imputation_stats_sql("SELECT id, 0 AS fold, true AS used FROM train_rows")})"""

FOLD_SAFE_IMPUTE_STATS = _imputation_stats_sql("""
    WITH own AS (
        SELECT DISTINCT id, fold FROM oof_probs JOIN train_rows USING (id) WHERE model = 'boost_a')
    SELECT id, folds.fold, folds.fold <> own.fold AS used
    FROM own, (SELECT DISTINCT fold FROM own) folds""")

_FILLED_NUMBER = (
    "coalesce(t.@, (SELECT fill_number FROM fills WHERE feature = '@')) AS @"
)
_FILLED_TEXT = "coalesce(t.@, (SELECT fill_text FROM fills WHERE feature = '@')) AS @"

IMPUTE_WITH_FLAGS = f"""
WITH fills AS MATERIALIZED ({IMPUTE_STATS_FIT})
SELECT id, {expand_template(_FILLED_NUMBER, NUMERIC)}, {expand_template(_FILLED_TEXT, CATEGORICAL)}, {_FLAGS}
FROM score_rows t"""

_SELF_FILLED = f"""id, {expand_template("coalesce(@, median(@) OVER ()) AS @", NUMERIC)},
    {expand_template("coalesce(@, 'missing') AS @", CATEGORICAL)}"""

SELF_FITTED_FEATURES = f"""
SELECT *, {_DERIVED} FROM (
    SELECT 'train' AS dataset, {_SELF_FILLED} FROM train_rows
    UNION ALL SELECT 'score', {_SELF_FILLED} FROM score_rows)"""

CATEGORY_VOCABULARY = f"""
WITH {CATEGORICAL_VALUES_CTE},
entries AS (
    SELECT DISTINCT feature, value AS category FROM texts WHERE value IS NOT NULL
    UNION ALL SELECT feature, 'missing' FROM texts GROUP BY feature HAVING count(value) = 0)
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY category)::INT - 1 AS code
FROM entries"""

_CODE = "(SELECT code FROM codes WHERE feature = '@' AND category = filled.@)"

CATEGORY_ENCODE = f"""
WITH codes AS MATERIALIZED ({CATEGORY_VOCABULARY}), filled AS ({IMPUTE_WITH_FLAGS})
SELECT id, {expand_template(f"coalesce({_CODE}, 0) AS @", CATEGORICAL)},
       {expand_template(f"({_CODE} IS NULL)::INT", CATEGORICAL, " + ")} AS n_unseen
FROM filled"""

INTERACTION_FEATURES = f"SELECT id, {_DERIVED} FROM train_rows"


def _feature_matrix_sql(table: str, key: str) -> str:
    return f"""
    WITH fills AS MATERIALIZED ({IMPUTE_STATS_FIT}), codes AS MATERIALIZED ({CATEGORY_VOCABULARY}),
    filled AS (
        SELECT *, {_DERIVED} FROM (
            SELECT {key}, {expand_template(_FILLED_NUMBER, NUMERIC)}, {expand_template(_FILLED_TEXT, CATEGORICAL)},
                   {_FLAGS}
            FROM {table} t))
    SELECT {key}, {expand_template("@::FLOAT AS @", NUMERIC)},
           {expand_template(f"coalesce({_CODE}, 0) AS @", CATEGORICAL)},
           {expand_template("@_missing", _FLAGGED)}, {expand_template("@::FLOAT AS @", _DERIVED_NAMES)}
    FROM filled"""


TRAIN_FEATURE_MATRIX = f"""
SELECT * FROM ({_feature_matrix_sql("train_rows", "id")})
JOIN (SELECT id, {LABEL_CODE} AS label_code FROM train_rows) USING (id)"""

SCORE_FEATURE_MATRIX = _feature_matrix_sql("score_rows", "id")

FOREIGN_SCHEMA_ALIGN = f"""
SELECT * REPLACE (0 AS smoking_alcohol)
FROM ({_feature_matrix_sql("(SELECT *, '' AS smoking_alcohol FROM source_rows)", "source_id")})"""
