"""DuckDB SQL equivalents of the jobs in ``profiles``."""

from barcast.plans.shared_sql import PREPARED, SPLIT_BARS, unpivot_values, std

_STATISTICS = f"""
    count(observed) AS value_count, avg(observed) AS mean_value, {std("observed")} AS std_value,
    min(observed) AS min_value, quantile_cont(observed, 0.25) AS q1, quantile_cont(observed, 0.5) AS q2,
    quantile_cont(observed, 0.75) AS q3, max(observed) AS max_value"""

TRAINING_PROFILE_PUBLISH = f"""
SELECT symbol, count(*) AS row_count, {_STATISTICS}
FROM (SELECT symbol, price AS observed FROM {PREPARED} WHERE split_name = 'train') GROUP BY ALL
"""

NUMERIC_PROFILE = f"""
SELECT symbol, split_name, column_name, {_STATISTICS} FROM {unpivot_values(SPLIT_BARS)} GROUP BY ALL
"""

MISSING_VALUE_COUNTS = f"""
SELECT symbol, split_name, column_name, count(*) - count(observed) AS missing_count, count(*) AS row_count,
    missing_count / row_count AS missing_share
FROM {unpivot_values(SPLIT_BARS)} GROUP BY symbol, split_name, column_name HAVING missing_count > 0
"""

CATEGORICAL_PROFILE = """
WITH tally AS (
    SELECT traded_at::DATE AS trade_date, column_name, content, count(content) AS copies
    FROM trade_ticks, LATERAL (
        VALUES ('symbol', symbol), ('venue', venue), ('trade_flags', trade_flags)) AS cases(column_name, content)
    GROUP BY ALL)
SELECT trade_date, column_name, sum(copies)::BIGINT AS value_count, count(content) AS distinct_count,
    first(content ORDER BY copies DESC, content) AS top_value, nullif(max(copies), 0) AS top_count
FROM tally GROUP BY ALL
"""
