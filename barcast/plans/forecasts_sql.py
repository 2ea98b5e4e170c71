"""DuckDB reference queries for the jobs in ``forecasts``."""

from barcast.plans import shared_sql as sql

TEST_SPLIT_FORECAST = f"""
SELECT bar_id, symbol, bar_time, model_id, open_price AS actual, {sql.forecast()} AS forecast
FROM {sql.TEST_WINDOWS} JOIN {sql.latest_models("trained")} USING (symbol)
"""

NEXT_STEP_FORECAST = f"""
SELECT symbol, model_id, last_time, features[50] AS last_open, {sql.forecast()} AS forecast
FROM (
    SELECT symbol, max(bar_time) AS last_time, list(price ORDER BY bar_time)[-50:] AS features
    FROM {sql.filled(f"(SELECT *, open_price AS price FROM {sql.MERGED_BARS})", order="bar_time")}
    GROUP BY ALL)
JOIN {sql.latest_models("production")} USING (symbol)
WHERE list_count(features) = 50
"""

MULTI_STEP_FORECAST = f"""
WITH RECURSIVE models AS {sql.latest_models("production")},
steps AS (
    SELECT symbol, 0 AS step_no, max(bar_time) AS origin_time,
        list(open_price ORDER BY bar_time)[-50:] AS features
    FROM {sql.CURRENT_BARS} WHERE open_price IS NOT NULL GROUP BY symbol HAVING count(*) >= 50
    UNION ALL
    SELECT symbol, step_no + 1, origin_time, list_append(features[2:], {sql.forecast()})
    FROM steps JOIN models USING (symbol) WHERE step_no < 10)
SELECT symbol, step_no, model_id, origin_time, features[50] AS forecast
FROM steps JOIN models USING (symbol) WHERE step_no > 0
"""

PERSISTENCE_BASELINE = f"""
SELECT symbol, split_name, count(*) AS scored_count, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (
    SELECT *, open_price - lag(open_price) OVER part AS miss, row_number() OVER part AS place
    FROM {sql.SPLIT_BARS} WINDOW part AS (PARTITION BY symbol, split_name ORDER BY pos))
WHERE place > 50 AND miss IS NOT NULL GROUP BY ALL
"""
