"""DuckDB SQL equivalents of the jobs in ``serving``."""

from barcast.plans import shared_sql as sql

_DATA_LINES = f"(FROM {sql.text_lines('score_uploads', 'upload_id')} WHERE is_data)"

UPLOAD_FLATTEN = f"""
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no, place) - 1 AS pos, line_no,
    header[place] AS column_name,
    CASE WHEN {sql.is_missing("cell")} THEN 'missing' WHEN {sql.as_number("cell")} IS NULL THEN 'junk'
         ELSE 'number' END AS cell_state,
    {sql.as_number("cell")} AS cell_value
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM {_DATA_LINES})
"""

_BAD_CONTENT = f"""(
    SELECT upload_id FROM {_DATA_LINES} WHERE len(cells) <> len(header)
    UNION SELECT upload_id FROM ({UPLOAD_FLATTEN}) WHERE cell_state = 'junk')"""

UPLOAD_WINDOWS = f"""(
    FROM {sql.windows(f"({UPLOAD_FLATTEN})", "cell_value", "upload_id")}
    JOIN score_uploads USING (upload_id) JOIN {sql.latest_models("production")} USING (symbol)
    WHERE upload_id NOT IN {_BAD_CONTENT})"""

UPLOAD_SCORING = f"SELECT upload_id, pos, model_id, {sql.forecast()} AS forecast FROM {UPLOAD_WINDOWS}"

UPLOAD_RESPONSES = f"""
SELECT upload_id,
    CASE WHEN file_name IS NULL OR file_text IS NULL THEN 'no_file' WHEN file_name = '' THEN 'no_name'
         WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv' WHEN model_id IS NULL THEN 'no_model'
         WHEN upload_id IN {_BAD_CONTENT} THEN 'bad_content' WHEN forecasts IS NULL THEN 'too_short'
         ELSE 'ok' END AS status,
    coalesce(len(forecasts), 0) AS forecast_count, forecasts
FROM score_uploads LEFT JOIN {sql.latest_models("production")} USING (symbol)
LEFT JOIN (
    SELECT upload_id, list(forecast ORDER BY pos) AS forecasts FROM ({UPLOAD_SCORING}) GROUP BY ALL)
    USING (upload_id)
"""
