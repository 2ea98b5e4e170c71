"""DuckDB SQL reference queries for the jobs in ``splits``."""

from barcast.plans.shared_sql import SPLIT_BARS

CHRONOLOGICAL_SPLIT = (
    f"SELECT bar_id, symbol, bar_time, pos, split_name, open_price FROM {SPLIT_BARS}"
)
