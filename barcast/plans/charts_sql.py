"""DuckDB reference queries for the jobs in ``charts``."""

from barcast.plans.promotion_sql import EVALUATE_AND_PROMOTE
from barcast.plans.retraining_sql import SCALED_LANDED
from barcast.plans.shared_sql import (
    PREPARED,
    SCALER_RANGE,
    SPLIT_BARS,
    TEST_WINDOWS,
    forecast,
    latest_models,
    quartiles,
)

_CHART_POINT_COLUMNS = """
    symbol, (pos * least(n, 200) // n)::INT AS bucket_no, count(*) AS bar_count, min(bar_time) AS first_time,
    max(bar_time) AS last_time"""

_TRAIN_PRICES = f"(FROM {PREPARED} WHERE split_name = 'train' AND price IS NOT NULL)"

CHART_DOWNSAMPLE = f"""
SELECT {_CHART_POINT_COLUMNS},
    min(open_price) AS open_min, max(open_price) AS open_max, avg(open_price) AS open_mean,
    min(close_price) AS close_min, max(close_price) AS close_max, avg(close_price) AS close_mean,
    min(volume) AS volume_min, max(volume) AS volume_max, avg(volume) AS volume_mean
FROM {SPLIT_BARS} GROUP BY ALL
"""

REFINED_LINE_CHART = f"""
SELECT {_CHART_POINT_COLUMNS}, min(scaled) AS scaled_min, max(scaled) AS scaled_max, avg(scaled) AS scaled_mean
FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM {PREPARED} WHERE split_name = 'train')
GROUP BY ALL
"""

REFINED_HISTOGRAM = f"""
WITH binned AS (
    SELECT symbol, price, least(floor(30 * (price - scaler_min) / {SCALER_RANGE}), 29)::INT AS bin_no
    FROM {_TRAIN_PRICES})
SELECT symbol, bin_no, bin_no / 30 AS lower_edge, (bin_no + 1) / 30 AS upper_edge, count(price) AS value_count
FROM (SELECT symbol, unnest(range(30))::INT AS bin_no FROM (SELECT DISTINCT symbol FROM binned))
LEFT JOIN binned USING (symbol, bin_no) GROUP BY ALL
"""

REFINED_BOXPLOT = f"""
WITH prices AS {_TRAIN_PRICES}
SELECT symbol, count(*) AS value_count,
    (least(min(price) FILTER (price >= low), box.q1) - scaler_min) / {SCALER_RANGE} AS whisker_low,
    (box.q1 - scaler_min) / {SCALER_RANGE} AS q1, (box.q2 - scaler_min) / {SCALER_RANGE} AS q2,
    (box.q3 - scaler_min) / {SCALER_RANGE} AS q3,
    (greatest(max(price) FILTER (price <= high), box.q3) - scaler_min) / {SCALER_RANGE} AS whisker_high,
    count(*) FILTER (price NOT BETWEEN low AND high) AS flier_count
FROM prices JOIN (SELECT symbol, {quartiles("price")} FROM prices GROUP BY symbol) AS box USING (symbol)
GROUP BY symbol, scaler_min, scaler_max, box.q1, box.q2, box.q3
"""

RETRAIN_DATA_CHARTS = f"""
WITH landed AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM {SCALED_LANDED}),
points AS (
    SELECT symbol, pos * least(n, 200) // n AS bucket, min(label) AS low, max(label) AS high, avg(label) AS mean
    FROM landed GROUP BY ALL),
lines AS (
    SELECT symbol, list(low ORDER BY bucket) AS line_min, list(high ORDER BY bucket) AS line_max,
        list(mean ORDER BY bucket) AS line_mean
    FROM points GROUP BY symbol),
boxes AS (
    SELECT symbol, count(*) AS row_count, count(price) AS value_count,
        list(least(floor(30 * (price - scaler_min) / {SCALER_RANGE}), 29)) FILTER (price NOTNULL) AS bins,
        (least(min(price) FILTER (price >= low - 1e-9), box.q1) - scaler_min) / {SCALER_RANGE} AS whisker_low,
        (box.q1 - scaler_min) / {SCALER_RANGE} AS q1, (box.q2 - scaler_min) / {SCALER_RANGE} AS q2,
        (box.q3 - scaler_min) / {SCALER_RANGE} AS q3,
        (greatest(max(price) FILTER (price <= high + 1e-9), box.q3) - scaler_min) / {SCALER_RANGE} AS whisker_high,
        count(*) FILTER (price NOT BETWEEN low - 1e-9 AND high + 1e-9) AS flier_count
    FROM landed JOIN (SELECT symbol, {quartiles("price")} FROM landed GROUP BY symbol) AS box USING (symbol)
    GROUP BY symbol, scaler_min, scaler_max, box.q1, box.q2, box.q3)
SELECT symbol, row_count, value_count, line_min, line_max, line_mean,
    [len([1 FOR bin IN bins IF bin = wanted]) FOR wanted IN range(30)] AS bin_counts,
    whisker_low, q1, q2, q3, whisker_high, flier_count
FROM lines JOIN boxes USING (symbol) WHERE value_count > 0
"""

STAGED_FORECAST_CHART = f"""
WITH tested AS (
    SELECT symbol, model_id, bar_time, open_price AS actual, {forecast()} AS forecast,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_time, bar_id) - 1 AS place,
        count(*) OVER (PARTITION BY symbol) AS total
    FROM {TEST_WINDOWS} JOIN {latest_models("trained")} USING (symbol)
    WHERE list_count(features) = 50 AND open_price IS NOT NULL
        AND symbol IN (SELECT symbol FROM ({EVALUATE_AND_PROMOTE}) WHERE staged))
SELECT symbol, (place * least(total, 200) // total)::INT AS bucket_no, model_id, count(*) AS window_count,
    min(bar_time) AS first_time, max(bar_time) AS last_time,
    min(actual) AS actual_min, max(actual) AS actual_max, avg(actual) AS actual_mean,
    min(forecast) AS forecast_min, max(forecast) AS forecast_max, avg(forecast) AS forecast_mean
FROM tested GROUP BY ALL
"""
