"""DuckDB SQL equivalents of the ``profiling`` jobs that have exact results."""

from counterweight.queries.common_sql import (
    CLASS_COUNTS,
    FEATURES,
    LABEL_CODE,
    NUMERIC_VALUES_CTE,
    NUMERIC,
    CATEGORICAL_VALUES_CTE,
    expand_template,
    union,
)

_GAPS = "'@' AS feature, count(*) - count(@) AS n_missing, count(*) AS n_rows"
_MISSING = f"""missing AS (
    {union(f"SELECT 'train' AS dataset, {_GAPS} FROM train_rows", FEATURES)} UNION ALL
    {union(f"SELECT 'score' AS dataset, {_GAPS} FROM score_rows", FEATURES)})"""

DATASET_STATS = f"""
WITH {_MISSING}, codes AS (SELECT {LABEL_CODE} AS y FROM train_rows)
SELECT * FROM (
    SELECT dataset, max(n_rows) AS n_rows, if(dataset = 'train', 15, 14) AS n_columns,
           sum(n_missing)::BIGINT AS missing_cells,
           count(*) FILTER (n_missing > 0)::INT AS columns_with_missing
    FROM missing GROUP BY dataset)
LEFT JOIN (
    SELECT 'train' AS dataset, sum(y)::BIGINT AS target_sum, avg(y) AS target_mean,
           stddev_samp(y) AS target_std
    FROM codes) USING (dataset)"""

CLASS_DISTRIBUTION = f"""
SELECT *, n_rows / sum(n_rows) OVER () AS share,
       row_number() OVER (ORDER BY n_rows DESC, label_code) = 1 AS is_majority
FROM (SELECT health_condition, {LABEL_CODE} AS label_code, count(*) AS n_rows
      FROM train_rows GROUP BY health_condition)"""

_MAJORITY_CELL = (
    "coalesce(sum(c.n_rows) FILTER (3 * c.label_code + m.label_code = @), 0)::BIGINT"
)

MAJORITY_BASELINE = f"""
WITH classes AS ({CLASS_DISTRIBUTION})
SELECT m.health_condition AS majority_class, sum(c.n_rows)::BIGINT AS n_rows,
       count(*)::INT AS n_classes, m.share AS accuracy, 1 / count(*) AS balanced_accuracy,
       [{expand_template(_MAJORITY_CELL, range(9))}] AS confusion
FROM classes c, classes m WHERE m.is_majority GROUP BY m.health_condition, m.share"""

MISSING_RATES = f"""
WITH {_MISSING}
SELECT dataset, feature, n_missing, 100 * n_missing / n_rows AS missing_pct,
       row_number() OVER (PARTITION BY dataset ORDER BY n_missing DESC, feature)::INT AS place
FROM missing WHERE n_missing > 0"""

MISSING_COOCCURRENCE = f"""
WITH flags AS (
    {union("SELECT id, '@' AS feature, (@ IS NULL)::INT AS flag FROM train_rows", FEATURES)})
SELECT a.feature AS feature_a, b.feature AS feature_b, sum(a.flag * b.flag)::BIGINT AS n_both,
       if(var_pop(a.flag) * var_pop(b.flag) > 0, corr(a.flag, b.flag), NULL) AS correlation
FROM flags a JOIN flags b USING (id)
GROUP BY a.feature, b.feature
HAVING list_position({list(FEATURES)}, a.feature) < list_position({list(FEATURES)}, b.feature)"""

CLASS_MEDIAN_DELTAS = f"""
WITH {NUMERIC_VALUES_CTE}
SELECT *, class_median - overall_median AS delta
FROM (SELECT feature, health_condition, median(value) AS class_median FROM numbers GROUP BY ALL)
JOIN (SELECT feature, median(value) AS overall_median FROM numbers GROUP BY ALL) USING (feature)"""

CLASS_MEAN_STD = f"""
WITH {NUMERIC_VALUES_CTE}
SELECT feature, health_condition, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS std_value
FROM numbers GROUP BY ALL"""

CLASS_BOX_STATS = f"""
WITH {NUMERIC_VALUES_CTE},
quartiles AS (
    SELECT feature, health_condition, quantile_cont(value, 0.25) AS q1, median(value) AS q2,
           quantile_cont(value, 0.75) AS q3
    FROM numbers GROUP BY ALL),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM numbers JOIN quartiles USING (feature, health_condition) WHERE value IS NOT NULL)
SELECT feature, health_condition, count(*) AS n_values, q1, q2, q3,
       least(q1, min(value) FILTER (inside)) AS whisker_low,
       greatest(q3, max(value) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY feature, health_condition, q1, q2, q3"""

FEATURE_PAIR_POINTS = f"""
WITH {NUMERIC_VALUES_CTE}
SELECT a.feature AS x_feature, b.feature AS y_feature, id, a.value AS x, b.value AS y,
       a.health_condition
FROM numbers a JOIN numbers b USING (id)
WHERE a.value IS NOT NULL AND b.value IS NOT NULL AND a.feature || '/' || b.feature IN (
    'bmi/exercise_duration', 'sleep_duration/heart_rate', 'step_count/calorie_expenditure')"""

CATEGORY_CLASS_CROSSTAB = f"""
WITH {CATEGORICAL_VALUES_CTE}
SELECT feature, value AS category, {CLASS_COUNTS},
       {expand_template("n_@ / count(*) AS share_@", ("fit", "at_risk", "unhealthy"))}
FROM texts WHERE value IS NOT NULL GROUP BY feature, value"""

_CHI_SQUARED = f"""{CATEGORICAL_VALUES_CTE},
    cells AS (
        SELECT feature, value, health_condition, count(*) AS n
        FROM texts WHERE value IS NOT NULL GROUP BY ALL),
    expected AS (
        SELECT feature, value, health_condition, r.n * c.n / t.n AS e
        FROM (SELECT feature, value, sum(n) AS n FROM cells GROUP BY ALL) r
        JOIN (SELECT feature, health_condition, sum(n) AS n FROM cells GROUP BY ALL) c
            USING (feature)
        JOIN (SELECT feature, sum(n) AS n FROM cells GROUP BY ALL) t USING (feature)),
    sums AS (
        SELECT feature, count(DISTINCT value) AS r, count(DISTINCT health_condition) AS c,
               sum(pow(coalesce(n, 0) - e, 2) / e) AS x
        FROM (SELECT DISTINCT feature FROM texts) LEFT JOIN expected USING (feature)
        LEFT JOIN cells USING (feature, value, health_condition) GROUP BY feature),
    tests AS (
        SELECT feature, r AS n_categories, if(least(r, c) > 1, x, 0) AS chi2,
               if(least(r, c) > 1, (r - 1) * (c - 1), 0) AS dof,
               CASE WHEN least(r, c) > 1
                    THEN sqrt(x / (SELECT count(*) FROM train_rows) / (least(r, c) - 1))
               END AS cramers_v
        FROM sums)"""

# The chi-squared CDF (lower tail) uses the series expansion of the incomplete gamma function.
CATEGORY_ASSOCIATION = f"""
WITH {_CHI_SQUARED},
tails AS (
    SELECT feature,
           1 - fsum(exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1))) AS tail
    FROM (SELECT *, unnest(range(chi2::BIGINT + 200)) AS k FROM tests WHERE chi2 > 0)
    GROUP BY feature)
SELECT feature, n_categories, chi2, dof, if(tail < 1e-9, 0, coalesce(tail, 1)) AS p_value, cramers_v
FROM tests LEFT JOIN tails USING (feature)"""

CORRELATION_MATRIX = f"""
WITH variables AS (
    {union("SELECT id, '@' AS name, @ AS value FROM train_rows", NUMERIC)}
    UNION ALL SELECT id, 'health_condition', {LABEL_CODE} FROM train_rows)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.value + b.value) AS n_pairs,
       if(regr_sxx(a.value, b.value) * regr_syy(a.value, b.value) > 0, corr(a.value, b.value), NULL)
           AS correlation
FROM variables a JOIN variables b USING (id) GROUP BY a.name, b.name"""

LABEL_CORRELATIONS = f"""
SELECT variable_a AS feature, correlation AS target_correlation,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, variable_a)::INT AS place
FROM ({CORRELATION_MATRIX})
WHERE variable_b = 'health_condition' AND variable_a <> variable_b"""

_MISSING_PCT = (
    "max(100 * n_missing / nullif(n_rows, 0)) FILTER (dataset = '@') AS @_missing_pct"
)

FEATURE_PROFILE_REPORT = f"""
WITH {_MISSING}, {NUMERIC_VALUES_CTE}, {_CHI_SQUARED}
SELECT feature, if(feature IN {NUMERIC}, 'numeric', 'categorical') AS kind, train_missing_pct,
       score_missing_pct, median_value, target_correlation, n_categories, cramers_v
FROM (SELECT feature, {expand_template(_MISSING_PCT, ("train", "score"))} FROM missing GROUP BY feature)
LEFT JOIN (SELECT feature, median(value) AS median_value FROM numbers GROUP BY ALL) USING (feature)
LEFT JOIN ({LABEL_CORRELATIONS}) USING (feature)
LEFT JOIN tests USING (feature)"""
