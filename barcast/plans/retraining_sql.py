"""DuckDB SQL equivalents of the jobs in ``retraining``."""

from barcast.plans.shared_sql import LATEST_LINES, SCALER_RANGE, fenced, filled, windows

_FILLED = filled(
    f"(SELECT symbol, bar_date, open_price AS price FROM {LATEST_LINES})",
    order="bar_date",
)

SCALED_LANDED = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS pos,
        min(price) OVER (PARTITION BY symbol) AS scaler_min,
        max(price) OVER (PARTITION BY symbol) AS scaler_max,
        (price - scaler_min) / {SCALER_RANGE} AS label
    FROM {fenced(_FILLED, tolerance=1e-9)})"""

RETRAIN_DATASET_BUILD = f"""
SELECT symbol, bar_date, pos, scaler_min, scaler_max, features, label FROM {windows(SCALED_LANDED, "label")}
"""
