"""DuckDB SQL reference queries for the jobs in ``validation``."""

from barcast.plans import shared_sql as sql
from barcast.plans.profiles_sql import TRAINING_PROFILE_PUBLISH

SCHEMA_INFERENCE = f"""
WITH lines AS {sql.text_lines("landed_files", "file_id")},
cells AS (
    SELECT file_id, is_data, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name,
        unnest(cells) AS cell
    FROM lines WHERE len(cells) = len(header)),
judged AS (SELECT *, CASE WHEN is_data AND NOT {sql.is_missing("cell")} THEN cell END AS content FROM cells)
SELECT file_id, column_no, column_name,
    CASE count(content) WHEN 0 THEN 'empty' WHEN count({sql.as_integer("content")}) THEN 'bigint'
         WHEN count({sql.as_number("content")}) THEN 'double' WHEN count({sql.as_date("content")}) THEN 'date'
         ELSE 'string' END AS data_type,
    count(content) AS value_count, count(*) FILTER (is_data AND content IS NULL) AS missing_count
FROM judged GROUP BY ALL
"""

SCHEMA_MISMATCHES = f"""
WITH expected(column_name, expected_type) AS (
    VALUES ('Date', 'date'), ('Open', 'double'), ('High', 'double'), ('Low', 'double'), ('Close', 'double'),
        ('Adj Close', 'double'), ('Volume', 'bigint')),
found AS (
    SELECT file_id, column_name, first(data_type ORDER BY column_no) AS found_type
    FROM ({SCHEMA_INFERENCE}) GROUP BY ALL)
SELECT file_id, column_name, CASE WHEN found_type IS NULL THEN 'missing_column' ELSE 'type_mismatch' END AS kind,
    expected_type, found_type
FROM landed_files JOIN expected ON ends_with(file_name, '.csv') LEFT JOIN found USING (file_id, column_name)
WHERE found_type IS NULL OR found_type NOT IN (expected_type, 'empty')
"""

RANGE_EXPECTATIONS = f"""
SELECT file_id, column_name, symbol, expected_min, expected_max, required,
    count(*) FILTER (observed < expected_min) AS below_count,
    count(*) FILTER (observed > expected_max) AS above_count,
    count(*) FILTER (observed IS NULL) AS missing_count,
    below_count = 0 AND above_count = 0 AND (NOT required OR missing_count = 0) AS passed
FROM {sql.unpivot_values(sql.VALID_LINES)} JOIN (
    SELECT symbol, column_name, min(observed) AS expected_min, max(observed) AS expected_max,
        count(observed) = count(*) AS required
    FROM {sql.unpivot_values(sql.BARS)} GROUP BY ALL HAVING count(observed) > 0) USING (symbol, column_name)
GROUP BY file_id, column_name, symbol, expected_min, expected_max, required
"""

LANDED_DRIFT_ALERTS = f"""
SELECT file_id, symbol,
    CASE WHEN file_mean IS NULL THEN 'no_data' WHEN abs(file_mean - base_mean) > 3 * base_std THEN 'drift'
         WHEN base_std IS NULL THEN 'no_baseline' WHEN bad > 0 THEN 'bad_lines'
         WHEN missing > 0 THEN 'missing_values' END AS reason,
    CASE WHEN reason IN ('no_data', 'drift') THEN 'high' WHEN reason = 'missing_values' THEN 'low'
         ELSE 'medium' END AS severity,
    file_mean, base_mean, base_std
FROM (SELECT file_id, {sql.FILE_SYMBOL} AS symbol FROM landed_files WHERE ends_with(file_name, '.csv'))
LEFT JOIN (SELECT file_id, count(reason) AS bad FROM {sql.LANDED_LINES} GROUP BY ALL) USING (file_id)
LEFT JOIN (
    SELECT file_id, {sql.mean("open_price")} AS file_mean, count(*) - count(open_price) AS missing
    FROM {sql.VALID_LINES} GROUP BY ALL) USING (file_id)
LEFT JOIN (
    SELECT symbol, {sql.mean("open_price")} AS base_mean, {sql.std("open_price")} AS base_std
    FROM {sql.BARS} GROUP BY ALL) USING (symbol)
WHERE reason IS NOT NULL
"""

SCALER_RANGE_CHECK = f"""
SELECT symbol, model_id, count(*) AS value_count,
    count(*) FILTER (open_price < scaler_min) AS below_count,
    count(*) FILTER (open_price > scaler_max) AS above_count,
    min((open_price - scaler_min) / {sql.SCALER_RANGE}) AS scaled_min,
    max((open_price - scaler_min) / {sql.SCALER_RANGE}) AS scaled_max
FROM {sql.LATEST_LINES} JOIN {sql.latest_models("production")} USING (symbol)
WHERE open_price IS NOT NULL GROUP BY ALL
"""

PUBLISHED_BASELINE_CHECK = f"""
WITH types AS (
    SELECT file_id, first(data_type ORDER BY column_no) AS data_type
    FROM ({SCHEMA_INFERENCE}) WHERE column_name = 'Open' GROUP BY file_id),
measured AS (
    SELECT file_id, symbol, count(open_price) AS value_count, count(line_no) - count(open_price) AS missing_count,
        avg(open_price) AS file_mean, {sql.std("open_price")} AS file_std,
        mean_value AS base_mean, std_value AS base_std,
        CASE WHEN q1 NOTNULL THEN count(*) FILTER (
            open_price NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6) END AS outlier_count
    FROM (SELECT file_id, {sql.FILE_SYMBOL} AS symbol FROM landed_files WHERE ends_with(file_name, '.csv'))
    LEFT JOIN (SELECT file_id, line_no, open_price FROM {sql.VALID_LINES}) USING (file_id)
    LEFT JOIN ({TRAINING_PROFILE_PUBLISH}) USING (symbol)
    GROUP BY file_id, symbol, mean_value, std_value, q1, q3)
SELECT file_id, symbol,
    CASE WHEN data_type IS NULL THEN 'missing_column'
         WHEN data_type IN ('double', 'empty') THEN 'ok' ELSE 'type_mismatch' END AS schema_status,
    measured.* EXCLUDE (file_id, symbol),
    coalesce(abs(file_mean - base_mean) > 3 * base_std + 1e-6, false) AS mean_drift,
    coalesce(abs(file_std - base_std) > 3 * base_std + 1e-6, false) AS std_drift
FROM measured LEFT JOIN types USING (file_id)
"""
