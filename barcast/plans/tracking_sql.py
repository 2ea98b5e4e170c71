"""DuckDB SQL reference queries for the jobs in ``tracking``."""

RUN_LOG_LATEST = """
SELECT run_id, step_name, entry_key, entry_value, attempt, logged_at,
    count(*) OVER (PARTITION BY run_id, step_name, entry_key) AS entry_count
FROM (SELECT DISTINCT * FROM run_log)
QUALIFY row_number() OVER (
    PARTITION BY run_id, step_name, entry_key ORDER BY attempt DESC, logged_at DESC, entry_id DESC) = 1
"""

STEP_RUNTIME_REPORT = """
WITH attempts AS (
    SELECT run_id, step_name, attempt,
        last(entry_value ORDER BY logged_at, entry_id) FILTER (is_outcome) AS outcome,
        date_diff('microsecond', min(logged_at) FILTER (entry_key = 'status' AND entry_value = 'started'),
            max(logged_at) FILTER (is_outcome)) / 1e6 AS duration,
        max(try_cast(entry_value AS BIGINT))
            FILTER (entry_key = 'memory_mb' AND regexp_full_match(entry_value, '[0-9]{1,18}')) AS memory_mb
    FROM (SELECT *, entry_key = 'status' AND entry_value IN ('succeeded', 'failed') AS is_outcome FROM run_log)
    GROUP BY ALL)
SELECT step_name, count(*) AS attempt_count, count(*) FILTER (outcome = 'succeeded') AS succeeded_count,
    count(*) FILTER (outcome = 'failed') AS failed_count, avg(duration) FILTER (duration >= 0) AS mean_seconds,
    median(duration) FILTER (duration >= 0) AS median_seconds,
    max(duration) FILTER (duration >= 0) AS max_seconds, max(memory_mb) AS peak_memory_mb
FROM attempts GROUP BY ALL
"""

FAILED_STEP_ALERTS = """
SELECT run_id, step_name, attempt, failed_at, string_split(error_text, chr(10))[1] AS error_line, symbol
FROM (
    SELECT run_id, step_name, attempt,
        last(entry_value ORDER BY logged_at, entry_id) FILTER (entry_key = 'status') AS status,
        max(logged_at) FILTER (entry_key = 'status') AS failed_at,
        last(entry_value ORDER BY logged_at, entry_id) FILTER (entry_key = 'error') AS error_text
    FROM (FROM run_log QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, step_name))
    GROUP BY ALL)
LEFT JOIN train_requests USING (run_id)
WHERE status = 'failed'
"""

BEST_TRIAL = """
WITH trials AS (SELECT *, trial_state = 'complete' AND NOT isnan(val_loss) AS usable FROM tuning_trials)
SELECT run_id, trial_id, val_loss, params.units, params.num_layers, params.dropout_rate, params.learning_rate,
    params.batch_size, trial_count, usable_count
FROM trials JOIN (
    SELECT run_id, count(*) AS trial_count, count(*) FILTER (usable) AS usable_count
    FROM trials GROUP BY ALL) USING (run_id)
WHERE usable QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, trial_id) = 1
"""
