"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is deliberately naive and imports nothing from the Spark code, so that it serves as an
independent reference implementation. Each input table must be registered as a view of the same
name.
"""

from __future__ import annotations

from collections.abc import Iterable

NUMERIC = (
    "sleep_duration",
    "heart_rate",
    "bmi",
    "calorie_expenditure",
    "step_count",
    "exercise_duration",
    "water_intake",
)
CATEGORICAL = (
    "diet_type",
    "stress_level",
    "sleep_quality",
    "physical_activity_level",
    "smoking_alcohol",
    "gender",
)
FEATURES = NUMERIC + CATEGORICAL
LABELS = "['fit', 'at-risk', 'unhealthy']"
LABEL_CODE = f"(list_position({LABELS}, health_condition) - 1)"


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Render the template once per value, replacing every ``@``, and join the results."""
    return separator.join(template.replace("@", str(value)) for value in values)


def union(template: str, values: Iterable[object]) -> str:
    return expand_template(template, values, " UNION ALL ")


def argmax_sql(a: str, b: str, c: str) -> str:
    """Build SQL for the zero-based argmax of three scores; ties resolve to the lowest index."""
    return f"(CASE WHEN {a} >= {b} AND {a} >= {c} THEN 0 WHEN {b} >= {c} THEN 1 ELSE 2 END)"


def decode_label_sql(code: str) -> str:
    return f"{LABELS}[{code} + 1]"


CLASS_COUNTS = """
    count(*) FILTER (health_condition = 'fit') AS n_fit,
    count(*) FILTER (health_condition = 'at-risk') AS n_at_risk,
    count(*) FILTER (health_condition = 'unhealthy') AS n_unhealthy"""

# These aggregates expect the true label code in `y` and the predicted label code in `guess`.
RECALLS = """
    avg((guess = y)::INT) FILTER (y = 0) AS recall_fit,
    avg((guess = y)::INT) FILTER (y = 1) AS recall_at_risk,
    avg((guess = y)::INT) FILTER (y = 2) AS recall_unhealthy"""
BALANCED_ACCURACY = (
    f"list_avg([{expand_template('avg((guess = y)::INT) FILTER (y = @)', range(3))}])"
)

_FEATURE_VALUES_TEMPLATE = (
    "SELECT id, health_condition, '@' AS feature, @ AS value FROM train_rows"
)
NUMERIC_VALUES_CTE = f"numbers AS ({union(_FEATURE_VALUES_TEMPLATE, NUMERIC)})"
CATEGORICAL_VALUES_CTE = f"texts AS ({union(_FEATURE_VALUES_TEMPLATE, CATEGORICAL)})"

PREDICTIONS_CTE = f"""predictions AS (
    SELECT *, proba::DOUBLE[] AS p, {LABEL_CODE} AS y,
           {argmax_sql("proba[1]", "proba[2]", "proba[3]")} AS guess
    FROM (SELECT DISTINCT * FROM oof_probs) JOIN train_rows USING (id))"""

FOLD_MEANS_CTE = """fold_means AS (
    SELECT model, id, count(*)::INT AS n_folds,
           [avg(proba[1]::DOUBLE), avg(proba[2]::DOUBLE), avg(proba[3]::DOUBLE)] AS p
    FROM (SELECT DISTINCT * FROM score_probs) GROUP BY model, id)"""


def held_out(model_suffixes: str) -> str:
    """Build CTEs with one out-of-fold probability vector column per ``boost_<suffix>`` model.

    Only training ids covered by every model are included.
    """
    join_template = (
        "JOIN (SELECT id, p AS @ FROM predictions WHERE model = 'boost_@') USING (id)"
    )
    return f"""{PREDICTIONS_CTE}, held_out AS (
        SELECT * FROM (SELECT id, fold, y FROM predictions WHERE model = 'boost_a')
        {expand_template(join_template, model_suffixes, " ")})"""


def to_label(model_suffixes: str) -> str:
    """Build CTEs like :func:`held_out` for the scoring ids, averaging each model across folds."""
    join_template = (
        "JOIN (SELECT id, p AS @ FROM fold_means WHERE model = 'boost_@') USING (id)"
    )
    return f"""{FOLD_MEANS_CTE}, to_label AS (
        SELECT * FROM (SELECT id FROM score_rows) {expand_template(join_template, model_suffixes, " ")})"""


def candidate_scores(model_suffixes: str) -> str:
    """Build CTEs that score every candidate blend on :func:`held_out` and select the best.

    Each candidate has weights ``w`` and balanced accuracy ``ba``; ``winner`` holds the best one.
    """
    n_models = len(model_suffixes)
    baseline_weights = [[1] * n_models] + [
        [int(i == j) for j in range(n_models)] for i in range(n_models)
    ]
    weighted_sums = [
        " + ".join(f"w[{i}] * {m}[{c}]" for i, m in enumerate(model_suffixes, 1))
        for c in (1, 2, 3)
    ]
    return f"""{held_out(model_suffixes)},
    drawn AS (
        SELECT i AS candidate, ({baseline_weights})[i + 1]::DOUBLE[] AS raw FROM range({n_models + 1}) t(i)
        UNION ALL
        SELECT {n_models} + row_number() OVER (ORDER BY draw_id), [greatest(x, 0) FOR x IN weights]
        FROM weight_draws WHERE len(weights) = {n_models}),
    candidates AS (
        SELECT candidate::INT AS candidate, [if(s > 0, x / s, 1 / {n_models}) FOR x IN raw] AS w
        FROM (SELECT *, {expand_template("raw[@]", range(1, n_models + 1), " + ")} AS s FROM drawn)),
    candidate_scores AS MATERIALIZED (
        SELECT * FROM candidates JOIN (
            SELECT candidate, {BALANCED_ACCURACY} AS ba
            FROM (SELECT candidate, y, {argmax_sql(*weighted_sums)} AS guess FROM held_out, candidates)
            GROUP BY candidate) USING (candidate)),
    winner AS (
        SELECT * FROM candidate_scores WHERE ba >= (SELECT max(ba) FROM candidate_scores) - 1e-12
        ORDER BY candidate LIMIT 1)"""


RELEASED_BLEND = [
    f"0.011e0 * a[{c}] + 0.617e0 * b[{c}] + 0.372e0 * c[{c}]" for c in (1, 2, 3)
]
RELEASED_PROBABILITIES = "{} AS p_fit, {} AS p_at_risk, {} AS p_unhealthy".format(
    *RELEASED_BLEND
)
RELEASED_LABEL = decode_label_sql(
    argmax_sql("p_fit / 0.7e0", "p_at_risk", "p_unhealthy / 0.7e0")
)
ARGMAX_LABEL = decode_label_sql(argmax_sql("p_fit", "p_at_risk", "p_unhealthy"))

_INVALID_NUMBER_TEMPLATE = r"""(f[@] IS NOT NULL AND NOT (
    regexp_full_match(f[@], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(f[@] AS DOUBLE)), false)))"""

PARSED_LINES_CTE = f"""
    quoted AS (
        SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
        FROM (SELECT DISTINCT * FROM intake_lines)),
    unquoted AS (
        SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN fields] AS texts
        FROM quoted),
    marked AS (
        SELECT *, [if(x IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, x)
                   FOR x IN texts] AS f
        FROM unquoted),
    parsed AS (
        SELECT file_name, line_no, exported_at, received_at, try_cast(f[1] AS BIGINT) AS id,
            {", ".join(f"try_cast(f[{i}] AS DOUBLE) AS {name}" for i, name in enumerate(NUMERIC, 2))},
            {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(CATEGORICAL, 9))},
            f[15] AS health_condition,
            CASE WHEN line_no = 1 THEN 'header'
                 WHEN coalesce(raw_line, '') = '' THEN 'blank'
                 WHEN len(f) <> 15 THEN 'bad_width'
                 WHEN id IS NULL OR NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_id'
                 WHEN {expand_template(_INVALID_NUMBER_TEMPLATE, range(2, 9), " OR ")} THEN 'bad_number'
                 WHEN NOT coalesce(list_contains({LABELS}, f[15]), false) THEN 'bad_label'
                 ELSE 'valid' END AS status
        FROM marked),
    winning_lines AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS n_versions FROM parsed WHERE status = 'valid'
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1)"""

RECORD_COLUMNS = f"id, {', '.join(FEATURES)}, health_condition"
