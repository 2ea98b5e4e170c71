"""DuckDB reference queries for the final output of the streaming jobs in ``bars``."""

from barcast.plans.shared_sql import (
    BARS,
    CURRENT_BARS,
    VALUES,
    forecast,
    latest_models,
    windows,
)


def _in_order_bars(bars: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) - 1 AS pos
        FROM (
            FROM {bars} QUALIFY coalesce(bar_time > max(bar_time) OVER (
                PARTITION BY symbol ORDER BY received_at, bar_time, bar_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)))"""


STREAM_BAR_DEDUP = f"""
SELECT symbol, bar_time, bar_id, received_at, {VALUES}
FROM {BARS} WHERE received_at <= bar_time + INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at, bar_id) = 1
"""

STREAM_BAR_UPSERT = (
    f"SELECT symbol, bar_time, bar_id, received_at, {VALUES} FROM {CURRENT_BARS}"
)

STREAM_LAG_WINDOWS = f"""
SELECT bar_id, symbol, bar_time, pos, features, open_price AS label
FROM {windows(_in_order_bars(BARS), "open_price")}
"""

STREAM_BAR_SCORING = f"""
SELECT bar_id, symbol, bar_time, model_id, {forecast()} AS next_forecast
FROM (
    SELECT *, list(open_price) OVER (PARTITION BY symbol ORDER BY pos ROWS 49 PRECEDING) AS features
    FROM {_in_order_bars(f"(FROM {BARS} WHERE open_price IS NOT NULL)")})
JOIN {latest_models("production")} USING (symbol)
WHERE pos >= 49
"""
