"""DuckDB SQL equivalents of the jobs in ``requests``."""

from barcast.plans.shared_sql import BARS, as_date

VALID_REQUESTS = f"""(
    SELECT run_id, symbol, {as_date("start_date")} AS first_day, {as_date("end_date")} AS end_day
    FROM train_requests WHERE symbol <> '' AND first_day < end_day)"""

IN_REQUESTED_RANGE = (
    "bars.symbol = asked.symbol AND bar_time >= first_day AND bar_time < end_day"
)

TRAIN_REQUEST_VALIDATION = f"""
WITH sizes AS (
    SELECT run_id, count(bar_id) AS n, floor(n * 0.7::DOUBLE)::BIGINT AS train_rows,
        floor(n * 0.8::DOUBLE)::BIGINT - train_rows AS eval_rows, n - train_rows - eval_rows AS test_rows
    FROM {VALID_REQUESTS} AS asked LEFT JOIN price_bars AS bars ON {IN_REQUESTED_RANGE}
    WHERE asked.symbol IN (SELECT symbol FROM price_bars) GROUP BY run_id)
SELECT run_id,
    CASE WHEN '' IN (coalesce(symbol, ''), coalesce(start_date, ''), coalesce(end_date, '')) THEN 'missing_field'
         WHEN {as_date("start_date")} IS NULL OR {as_date("end_date")} IS NULL THEN 'bad_date'
         WHEN start_date >= end_date THEN 'bad_range' WHEN n IS NULL THEN 'unknown_symbol'
         WHEN least(train_rows, eval_rows, test_rows) <= 50 THEN 'too_short' ELSE 'ok' END AS status,
    train_rows, eval_rows, test_rows
FROM train_requests LEFT JOIN sizes USING (run_id)
"""

HISTORY_EXPORT = f"""
SELECT asked.symbol || '_stock_data_' || first_day || '_' || end_day || '.csv' AS dataset_name, asked.symbol,
    first_day AS start_date, end_day AS end_date, request_count, count(bar_id) AS bar_count,
    count(open_price) AS open_count, min(bar_time) AS first_time, max(bar_time) AS last_time,
    sum(volume)::BIGINT AS total_volume
FROM (SELECT symbol, first_day, end_day, count(*) AS request_count FROM {VALID_REQUESTS} GROUP BY ALL) AS asked
LEFT JOIN {BARS} AS bars ON {IN_REQUESTED_RANGE}
GROUP BY ALL
"""
