"""DuckDB reference queries for the final output of the streaming jobs in ``serving``."""

from barcast.plans.serving_sql import UPLOAD_WINDOWS
from barcast.plans.shared_sql import BARS, FORECASTS, forecast

STREAM_UPLOAD_SCORING = f"""
SELECT upload_id, pos, received_at, model_id, {forecast()} AS forecast FROM {UPLOAD_WINDOWS}
"""

STREAM_FORECAST_ACCURACY = f"""
SELECT model_id, date_trunc('month', target_time)::DATE AS month_start, count(*) AS pair_count,
    avg((actual - forecast) ** 2) AS mse, avg(abs(actual - forecast)) AS mae
FROM {FORECASTS} JOIN (
    SELECT symbol, bar_time AS target_time, first(open_price ORDER BY received_at, bar_id) AS actual
    FROM {BARS} WHERE open_price IS NOT NULL AND received_at <= bar_time + INTERVAL 7 DAY
    GROUP BY ALL) USING (symbol, target_time)
WHERE forecast IS NOT NULL AND made_at < target_time GROUP BY ALL
"""
