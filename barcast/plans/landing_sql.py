"""DuckDB SQL equivalents of the jobs in ``landing``."""

from barcast.plans.shared_sql import (
    FILE_SYMBOL,
    VALID_LINES,
    LANDED_LINES,
    VALUES,
    format_value_columns,
)

LANDED_CSV_INGEST = (
    f"SELECT file_id, line_no, symbol, bar_date, {VALUES} FROM {VALID_LINES}"
)

LANDED_QUARANTINE = f"""
SELECT file_id, line_no, file_name, reason, raw_line FROM {LANDED_LINES} WHERE reason IS NOT NULL
"""

LANDED_FILE_MANIFEST = f"""
SELECT file_id, {FILE_SYMBOL} AS symbol, strlen(file_text) AS byte_count,
    CASE WHEN NOT ends_with(file_name, '.csv') THEN 'skipped' WHEN lines IS NULL THEN 'empty'
         WHEN good = 0 THEN 'rejected' WHEN good < lines THEN 'partial' ELSE 'loaded' END AS status,
    coalesce(lines, 0) AS data_lines, coalesce(good, 0) AS good_lines, first_date, last_date
FROM landed_files LEFT JOIN (
    SELECT file_id, count(*) AS lines, count(*) FILTER (reason IS NULL) AS good,
        min(bar_date) FILTER (reason IS NULL) AS first_date,
        max(bar_date) FILTER (reason IS NULL) AS last_date
    FROM {LANDED_LINES} GROUP BY ALL) USING (file_id)
"""

DATASET_VERSIONS = """
SELECT file_id, file_name, row_number() OVER versions AS version_no, landed_at AS valid_from,
    lead(landed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current,
    CASE WHEN version_no = 1 THEN 'first' WHEN file_text = lag(file_text) OVER versions THEN 'unchanged'
         ELSE 'changed' END AS change_kind
FROM landed_files
WINDOW versions AS (PARTITION BY file_name ORDER BY landed_at, file_id)
"""

DATASET_VERSION_DIFF = f"""
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY landed_at, file_id) AS previous_file_id
    FROM landed_files QUALIFY previous_file_id IS NOT NULL),
bars AS (
    SELECT file_id AS source, bar_date, {VALUES} FROM {VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY file_id, bar_date ORDER BY line_no DESC) = 1)
SELECT file_id, bar_date, previous_file_id,
    CASE WHEN older.source IS NULL THEN 'added' WHEN newer.source IS NULL THEN 'removed'
         WHEN {format_value_columns("older.{0} IS DISTINCT FROM newer.{0}", " OR ")} THEN 'changed' END AS change_kind,
    older.open_price AS old_open, newer.open_price AS new_open
FROM (FROM pairs JOIN bars ON source = file_id) AS newer
FULL JOIN (FROM pairs JOIN bars ON source = previous_file_id) AS older
    USING (file_id, previous_file_id, bar_date)
WHERE change_kind IS NOT NULL
"""
