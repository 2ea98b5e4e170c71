"""DuckDB reference queries for the final output of the streaming jobs in ``ticks``."""

from barcast.plans.shared_sql import SPLIT_BARS, OHLCV_AGGREGATES, TICKS, mean, std

STREAM_TICK_BARS = f"""
SELECT symbol, date_trunc('hour', traded_at) AS hour_start, {OHLCV_AGGREGATES}
FROM {TICKS} WHERE price IS NOT NULL AND received_at <= traded_at + INTERVAL 10 MINUTE GROUP BY ALL
"""

STREAM_DRIFT_MONITOR = f"""
SELECT symbol, traded_at::DATE AS trade_date, count(*) AS tick_count,
    count(*) - count(price) AS missing_count, {mean("price")} AS mean_price,
    CASE WHEN deviation IS NOT NULL THEN count(*) FILTER (abs(price - centre) > 3 * deviation) END AS far_count,
    abs(mean_price - centre) > 3 * deviation AS drifted
FROM {TICKS} LEFT JOIN (
    SELECT symbol, {mean("open_price")} AS centre, {std("open_price")} AS deviation
    FROM {SPLIT_BARS} WHERE split_name = 'train' GROUP BY ALL) USING (symbol)
GROUP BY symbol, trade_date, centre, deviation
"""
