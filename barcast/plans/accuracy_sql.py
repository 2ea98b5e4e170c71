"""DuckDB SQL equivalents of the jobs in ``accuracy``."""

from barcast.plans.shared_sql import CURRENT_BARS, FORECASTS, latest_models

_ACTUALS = f"(SELECT symbol, bar_time AS target_time, bar_id, open_price AS actual FROM {CURRENT_BARS})"

ACTUAL_VS_FORECAST = f"""
SELECT forecast_id, model_id, symbol, target_time, forecast, bar_id IS NOT NULL AS has_bar, actual,
    actual - forecast AS residual
FROM {FORECASTS} LEFT JOIN {_ACTUALS} USING (symbol, target_time)
"""

EFFICACY_REPORT = f"""
SELECT model_id, symbol, count(*) AS pair_count, avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(residual)) AS mae, CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2
FROM ({ACTUAL_VS_FORECAST}) WHERE residual IS NOT NULL GROUP BY model_id, symbol
"""

SLICE_METRICS = f"""
SELECT slice_level::INT AS slice_level,
    CASE WHEN slice_level >= 1 THEN coalesce(model_store.stage, 'unknown') ELSE '*' END AS stage,
    CASE WHEN slice_level >= 2 THEN year(target_time)::VARCHAR ELSE '*' END AS target_year,
    CASE WHEN slice_level >= 3 THEN pairs.symbol ELSE '*' END AS symbol,
    count(*) AS pair_count, avg(residual ** 2) AS mse, avg(abs(residual)) AS mae
FROM (SELECT *, unnest(range(4)) AS slice_level FROM ({ACTUAL_VS_FORECAST})) AS pairs
LEFT JOIN model_store USING (model_id)
WHERE residual IS NOT NULL GROUP BY ALL
"""

SHADOW_MODEL_COMPARISON = f"""
WITH firsts AS (
    SELECT model_id, symbol, target_time, first(forecast ORDER BY made_at, forecast_id) AS forecast
    FROM {FORECASTS} WHERE forecast IS NOT NULL GROUP BY ALL)
SELECT symbol, challenger.model_id AS challenger_id, champion.model_id AS champion_id,
    count(*) AS target_count, avg((actual - challenger.forecast) ** 2) AS challenger_mse,
    avg((actual - champion.forecast) ** 2) AS champion_mse, champion_mse > challenger_mse AS challenger_wins
FROM (FROM firsts JOIN {latest_models("staging")} USING (model_id, symbol)) AS challenger
JOIN (FROM firsts JOIN {latest_models("production")} USING (model_id, symbol)) AS champion
    USING (symbol, target_time)
JOIN {_ACTUALS} USING (symbol, target_time)
WHERE actual IS NOT NULL GROUP BY symbol, challenger_id, champion_id
"""
