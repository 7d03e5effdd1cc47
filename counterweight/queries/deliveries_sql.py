"""DuckDB SQL reference implementations of the ``deliveries`` queries."""

from counterweight.queries.common_sql import (
    LABELS,
    PARSED_LINES_CTE,
    RECORD_COLUMNS,
    expand_template,
)

_STATUSES = ("blank", "bad_width", "bad_id", "bad_number", "bad_label", "valid")

CSV_INGEST_VALIDATED = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, {RECORD_COLUMNS} FROM parsed WHERE status = 'valid'"""

QUARANTINED_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, raw_line, status AS reason
FROM parsed JOIN quoted USING (file_name, line_no) WHERE starts_with(status, 'bad_')"""

CSV_REJECT_AUDIT = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) FILTER (line_no > 1) AS n_lines,
       {expand_template("count(*) FILTER (status = '@') AS n_@", _STATUSES)}
FROM parsed GROUP BY file_name"""

UNKNOWN_LABEL_AUDIT = f"""
WITH {PARSED_LINES_CTE}
SELECT coalesce(f[15], 'nan') AS label, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM marked WHERE line_no > 1 AND len(f) = 15 AND NOT list_contains({LABELS}, label)
GROUP BY label"""

INTAKE_UPSERT = f"""
WITH {PARSED_LINES_CTE}
SELECT {RECORD_COLUMNS},
       if(id IN (SELECT id FROM train_rows), 'updated', 'inserted') AS merge_action
FROM winning_lines
UNION ALL
SELECT {RECORD_COLUMNS}, 'kept' FROM train_rows WHERE id NOT IN (SELECT id FROM winning_lines)"""
