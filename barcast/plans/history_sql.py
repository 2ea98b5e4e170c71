"""DuckDB reference queries for the jobs in ``history``."""

from barcast.plans.shared_sql import (
    BARS,
    CURRENT_BARS,
    MERGED_BARS,
    OHLCV_AGGREGATES,
    TICKS,
    VALUES,
)

LATEST_BARS = f"""
SELECT symbol, bar_time, bar_id, {VALUES}, deliveries, corrected
FROM {CURRENT_BARS} JOIN (
    SELECT symbol, bar_time, count(*) AS deliveries, count(DISTINCT ({VALUES})) > 1 AS corrected
    FROM {BARS} GROUP BY ALL) USING (symbol, bar_time)
"""

BARS_AS_OF = f"""
SELECT symbol, bar_time, bar_id, {VALUES}, superseded_at
FROM {BARS} LEFT JOIN (
    SELECT symbol, bar_time, min(received_at) AS superseded_at
    FROM price_bars WHERE received_at >= '2022-12-31' GROUP BY ALL) USING (symbol, bar_time)
WHERE received_at < '2022-12-31'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC, bar_id DESC) = 1
"""

BAR_STORE_UPSERT = f"SELECT * FROM {MERGED_BARS}"

OHLCV_FROM_TICKS = f"""
SELECT symbol, traded_at::DATE AS bar_date, {OHLCV_AGGREGATES} FROM {TICKS} WHERE price IS NOT NULL GROUP BY ALL
"""

WEEKLY_BAR_ROLLUP = f"""
SELECT symbol, date_trunc('week', bar_time)::DATE AS week_start,
    first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS close_price,
    last(adj_close ORDER BY bar_time) FILTER (adj_close IS NOT NULL) AS adj_close,
    sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM {CURRENT_BARS} GROUP BY ALL
"""

CALENDAR_GAP_FILL = f"""
WITH own AS (
    SELECT symbol, trade_date, true AS has_bar,
        first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS own_open
    FROM {CURRENT_BARS} JOIN trading_days ON trade_date = bar_time::DATE GROUP BY ALL),
spans AS (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM own GROUP BY ALL)
SELECT symbol, trade_date, coalesce(has_bar, false) AS has_bar,
    last_value(own_open IGNORE NULLS) OVER so_far AS open_price,
    max(CASE WHEN own_open IS NOT NULL THEN trade_date END) OVER so_far AS source_date
FROM spans JOIN trading_days ON trade_date BETWEEN first_day AND last_day
LEFT JOIN own USING (symbol, trade_date)
WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date)
"""
