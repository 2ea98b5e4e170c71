"""DuckDB reference queries for the jobs in ``datasets``."""

from barcast.constants import VALUE_COLUMNS
from barcast.plans import shared_sql as sql

DATA_PREPARATION_RUN = f"SELECT * EXCLUDE (scaler_min, scaler_max) FROM {sql.PREPARED}"

SUPERVISED_DATASET_BUILD = f"""
SELECT bar_id, symbol, split_name, pos, features, scaled AS label FROM {sql.PREPARED_WINDOWS}
"""

_SCALED_COLUMNS = ", ".join(
    f"({name} - {name}_min) / coalesce(nullif({name}_max - {name}_min, 0), 1)"
    f" AS {name.removesuffix('_price')}_scaled"
    for name in VALUE_COLUMNS
)

MINMAX_SCALE = f"""
WITH splits AS {sql.SPLIT_BARS}
SELECT bar_id, symbol, split_name, {_SCALED_COLUMNS}
FROM splits LEFT JOIN (
    SELECT symbol, {sql.format_value_columns("min({0}) AS {0}_min, max({0}) AS {0}_max")}
    FROM splits WHERE split_name = 'train' GROUP BY ALL) USING (symbol)
"""

_WITH_NEXT_STEP = f"""(
    SELECT symbol, pos, bar_time, open_price, false AS is_next FROM {sql.SPLIT_BARS}
    UNION ALL SELECT symbol, count(*), NULL, NULL, true FROM price_bars GROUP BY symbol)"""

LAG_WINDOWS = f"""
SELECT symbol, pos, bar_time, features, open_price AS label, is_next
FROM {sql.windows(_WITH_NEXT_STEP, "open_price")}
"""

_FILLED_HOURS = sql.filled("(FROM dense WHERE split_name = 'train')", "event_type")

EVENT_SERIES_PREPARATION = f"""
WITH opens AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, first(value ORDER BY ts, event_id, value) AS price
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND isfinite(value) GROUP BY ALL),
grid AS (
    SELECT event_type, unnest(generate_series(
        (SELECT min(hour_start) FROM opens), (SELECT max(hour_start) FROM opens), INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT event_type FROM opens)),
dense AS {sql.split("grid LEFT JOIN opens USING (event_type, hour_start)", "event_type", "hour_start")}
SELECT event_type, hour_start, price AS open_value, (price - scaler_min) / {sql.SCALER_RANGE} AS scaled
FROM (
    SELECT *, min(price) OVER whole AS scaler_min, max(price) OVER whole AS scaler_max
    FROM {sql.fenced(_FILLED_HOURS, key="event_type", tolerance=1e-9)}
    WINDOW whole AS (PARTITION BY event_type))
"""

_SHIPPED_LINES = sql.split(
    f"(SELECT *, {sql.nan_as_null('l_extendedprice')} AS price, 0 AS series FROM lineitem WHERE l_shipdate NOTNULL)",
    "series",
    "l_shipdate, l_orderkey, l_linenumber, l_partkey, l_suppkey, price",
)

SINGLE_SERIES_WINDOWS = f"""
WITH splits AS MATERIALIZED {_SHIPPED_LINES}
SELECT pos, split_name,
    list(price) OVER (PARTITION BY split_name ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS features,
    price AS label
FROM (
    FROM {sql.filled("(FROM splits WHERE split_name = 'train')", "series")}
    UNION ALL FROM splits WHERE split_name <> 'train')
QUALIFY len(features) = 50
"""
