"""DuckDB reference queries for the final output of the streaming jobs in ``landing``."""

from barcast.plans.shared_sql import VALID_LINES, VALUES

STREAM_LANDING_INGEST = (
    f"SELECT file_id, line_no, symbol, bar_date, {VALUES}, landed_at FROM {VALID_LINES}"
)
