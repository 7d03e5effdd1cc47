"""DuckDB SQL equivalents of the ``splits`` jobs that involve no randomness."""

from counterweight.queries.common_sql import LABEL_CODE

ORDERED_HOLDOUT_SPLIT = """
SELECT id, row_number() OVER (ORDER BY id) AS place,
       if(5 * place <= 4 * count(*) OVER (), 'train', 'validation') AS side
FROM train_rows"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT id, {LABEL_CODE} AS label_code,
       count(*) OVER () / count(DISTINCT health_condition) OVER ()
           / count(*) OVER (PARTITION BY health_condition) AS weight
FROM train_rows"""
