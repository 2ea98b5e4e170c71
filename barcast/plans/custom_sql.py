"""DuckDB reference query for the job in ``custom``."""

from barcast.plans.shared_sql import (
    SCALER_RANGE,
    history_splits,
    latest_models,
    prepared_splits,
    windows,
)

_WINDOWS = windows(
    prepared_splits(history_splits("CASE WHEN open_price > 0 THEN open_price END")),
    "scaled",
    "symbol, split_name",
)

CUSTOM_MODEL_RUN = f"""
WITH examples AS MATERIALIZED (
    SELECT symbol, split_name, features, scaled, {SCALER_RANGE} AS span FROM {_WINDOWS}
    WHERE list_count(features) = 50 AND scaled NOTNULL),
shortfalls AS MATERIALIZED (
    SELECT symbol, split_name, span, alpha,
        scaled - list_reduce(features, lambda level, feature: alpha * feature + (1 - alpha) * level) AS shortfall
    FROM examples, (SELECT unnest([0.25, 0.5, 0.75, 1])::DOUBLE AS alpha)),
fits AS (SELECT symbol, alpha, avg(shortfall) AS bias FROM shortfalls WHERE split_name = 'train' GROUP BY ALL),
trials AS (
    SELECT symbol, count(*) FILTER (split_name = 'train') AS train_windows,
        count(*) FILTER (split_name = 'eval') AS eval_windows, count(*) FILTER (split_name = 'test') AS test_windows,
        alpha, avg(((shortfall - bias) * span) ** 2) FILTER (split_name = 'test') AS new_mse,
        coalesce(avg((shortfall - bias) ** 2) FILTER (split_name = 'eval'), 0) AS eval_mse
    FROM shortfalls JOIN fits USING (symbol, alpha) GROUP BY symbol, alpha),
best AS (
    FROM (FROM trials QUALIFY eval_mse <= min(eval_mse) OVER (PARTITION BY symbol) + 1e-12)
    QUALIFY alpha = max(alpha) OVER (PARTITION BY symbol)),
production AS (
    SELECT symbol,
        avg(((scaled - intercept - list_sum([weights[i] * features[i] FOR i IN range(1, 51)])) * span) ** 2) AS mse
    FROM examples JOIN {latest_models("production")} USING (symbol) WHERE split_name = 'test' GROUP BY symbol)
SELECT best.* EXCLUDE (eval_mse), mse AS production_mse, coalesce(mse > new_mse, true) AS staged
FROM best LEFT JOIN production USING (symbol) WHERE test_windows > 0
"""
