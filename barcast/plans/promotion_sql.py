"""DuckDB SQL equivalents of the jobs in ``promotion``."""

from barcast.plans.shared_sql import TEST_WINDOWS, forecast, latest_models

EVALUATE_AND_PROMOTE = f"""
SELECT symbol, model_id AS challenger_id, champion_id, count(bar_id) AS window_count,
    avg((open_price - {forecast()}) ** 2) AS challenger_mse,
    avg((open_price - {forecast("champion_intercept", "champion_weights")}) ** 2) AS champion_mse,
    window_count > 0 AND (champion_id IS NULL OR champion_mse > challenger_mse) AS staged
FROM {latest_models("trained")}
LEFT JOIN (
    SELECT symbol, model_id AS champion_id, intercept AS champion_intercept, weights AS champion_weights
    FROM {latest_models("production")}) USING (symbol)
LEFT JOIN (FROM {TEST_WINDOWS} WHERE list_count(features) = 50 AND open_price IS NOT NULL) USING (symbol)
GROUP BY symbol, model_id, champion_id
"""

MODEL_RELEASE = """
SELECT model_id, symbol, stage AS old_stage,
    CASE WHEN stage NOT IN ('staging', 'production') THEN stage
         WHEN row_number() OVER newest_first = 1 THEN 'production' ELSE 'archived' END AS new_stage
FROM model_store
WINDOW newest_first AS (
    PARTITION BY symbol, stage IN ('staging', 'production') ORDER BY stored_at DESC, model_id DESC)
"""
