"""DuckDB reference queries for the jobs in ``drift``."""

from barcast.plans.shared_sql import (
    PREPARED,
    SPLIT_BARS,
    unpivot_values,
    mean,
    quartiles,
    std,
)

ANOMALY_REPORT = f"""
WITH splits AS {PREPARED},
figures AS (
    SELECT symbol, split_name, count(*) - count(price) AS missing, {mean("price")} AS centre,
        {std("price")} AS deviation, {quartiles("price")}
    FROM splits GROUP BY symbol, split_name),
train AS (FROM figures WHERE split_name = 'train'),
held AS (FROM figures WHERE split_name = 'eval')
SELECT symbol, 'outlier' AS kind, pos, price AS observed,
    CASE WHEN price < low THEN low ELSE high END AS expected
FROM splits JOIN held USING (symbol, split_name) WHERE price NOT BETWEEN low AND high
UNION ALL SELECT symbol, 'missing_values', -1, missing, 0 FROM held WHERE missing > 0
UNION ALL SELECT symbol, 'mean_drift', -1, held.centre, train.centre
FROM held JOIN train USING (symbol) WHERE abs(held.centre - train.centre) > 3 * train.deviation
UNION ALL SELECT symbol, 'std_drift', -1, held.deviation, train.deviation
FROM held JOIN train USING (symbol) WHERE abs(held.deviation - train.deviation) > 3 * train.deviation
"""

OUTLIER_LISTING = f"""
WITH cells AS {unpivot_values(SPLIT_BARS)},
fences AS (
    SELECT symbol, split_name, column_name, {quartiles("observed")}
    FROM cells GROUP BY symbol, split_name, column_name)
SELECT bar_id, column_name, symbol, split_name, observed,
    observed NOT BETWEEN own.low AND own.high AS outside_own,
    coalesce(observed NOT BETWEEN train.low AND train.high, false) AS outside_train
FROM cells JOIN fences AS own USING (symbol, split_name, column_name)
LEFT JOIN (SELECT * EXCLUDE (split_name) FROM fences WHERE split_name = 'train') AS train
    USING (symbol, column_name)
WHERE split_name <> 'train' AND (outside_own OR outside_train)
"""

DRIFT_FLAGS = f"""
WITH figures AS (
    SELECT symbol, split_name, column_name, {mean("observed")} AS split_mean, {std("observed")} AS split_std
    FROM {unpivot_values(SPLIT_BARS)} GROUP BY ALL)
SELECT symbol, split_name, column_name, train_mean, train_std, split_mean, split_std,
    coalesce(abs(split_mean - train_mean) > 3 * train_std, false) AS mean_drift,
    coalesce(abs(split_std - train_std) > 3 * train_std, false) AS std_drift
FROM figures LEFT JOIN (
    SELECT symbol, column_name, split_mean AS train_mean, split_std AS train_std
    FROM figures WHERE split_name = 'train') USING (symbol, column_name)
WHERE split_name <> 'train'
"""

DISTRIBUTION_DRIFT = f"""
WITH counts AS (
    SELECT symbol, split_name, count(*) AS value_count,
        count(*) FILTER (price NOT BETWEEN scaler_min AND scaler_max) AS outside_count,
        histogram(CASE WHEN price < scaler_min THEN -1 WHEN price > scaler_max THEN 30
            ELSE least(floor(30 * (price - scaler_min) / (scaler_max - scaler_min)), 29)::BIGINT END) AS bins
    FROM {PREPARED} WHERE price IS NOT NULL AND scaler_min < scaler_max GROUP BY ALL),
shares AS (SELECT *, [coalesce(bins[i], 0) / value_count FOR i IN range(-1, 31)] AS parts FROM counts)
SELECT symbol, held.split_name, held.value_count, held.outside_count,
    list_max([abs(held.parts[i] - train.parts[i]) FOR i IN range(1, 33)]) AS distance
FROM shares AS held JOIN shares AS train USING (symbol)
WHERE held.split_name <> 'train' AND train.split_name = 'train'
"""
