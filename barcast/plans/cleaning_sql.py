"""DuckDB reference queries for the jobs in ``cleaning``."""

from functools import reduce

from barcast.constants import VALUE_COLUMNS
from barcast.plans.shared_sql import (
    BARS,
    SPLIT_BARS,
    VALUES,
    fenced,
    filled,
    format_value_columns,
    quartiles,
)

FORWARD_FILL = f"""
SELECT bar_id, symbol, bar_time, {format_value_columns("filled_{0} AS {0}")},
    {format_value_columns("({0} IS NULL AND filled_{0} IS NOT NULL)::INT", " + ")} AS filled_count
FROM (
    SELECT *, {format_value_columns("last_value({0} IGNORE NULLS) OVER so_far AS filled_{0}")}
    FROM {BARS} WINDOW so_far AS (PARTITION BY symbol ORDER BY bar_time, bar_id))
"""

IQR_FILTER_SEQUENTIAL = f"SELECT bar_id, symbol, bar_time, {VALUES} FROM {reduce(fenced, VALUE_COLUMNS, BARS)}"

_QUARTILES = "quantile_cont({0}::DOUBLE, 0.25) AS {0}_q1, quantile_cont({0}::DOUBLE, 0.75) AS {0}_q3"
_IS_OUTLIER = "{0} NOT BETWEEN {0}_q1 - 1.5 * ({0}_q3 - {0}_q1) AND {0}_q3 + 1.5 * ({0}_q3 - {0}_q1)"

IQR_FILTER_JOINT = f"""
SELECT bar_id, symbol, outlier_columns = '' AS kept, outlier_columns
FROM (
    SELECT *, concat_ws(',', {format_value_columns("CASE WHEN " + _IS_OUTLIER + " THEN '{0}' END")}) AS outlier_columns
    FROM {BARS} JOIN (SELECT symbol, {format_value_columns(_QUARTILES)} FROM {BARS} GROUP BY ALL) USING (symbol))
"""

ZSCORE_OUTLIERS = f"""
SELECT bar_id, symbol, bar_time, open_price, (open_price - centre) / deviation AS z_score
FROM {BARS} JOIN (
    SELECT symbol, avg(open_price) AS centre, stddev_samp(open_price) AS deviation
    FROM {BARS} GROUP BY ALL HAVING min(open_price) < max(open_price)) USING (symbol)
WHERE abs(z_score) > 3
"""

SPARSE_DATA_DROP = f"""
SELECT bar_id, symbol, {format_value_columns("CASE WHEN keeps_{0} THEN {0} END AS {0}")},
    concat_ws(',', {format_value_columns("CASE WHEN NOT keeps_{0} THEN '{0}' END")}) AS dropped_columns
FROM {BARS} AS bars JOIN (
    SELECT symbol, {format_value_columns("2 * count({0}) >= count(*) AS keeps_{0}")}
    FROM {BARS} GROUP BY ALL) USING (symbol)
WHERE ({format_value_columns("keeps_{0}", " OR ")})
    AND 2 * ({format_value_columns("(keeps_{0} AND bars.{0} IS NULL)::INT", " + ")})
        <= {format_value_columns("keeps_{0}::INT", " + ")}
"""

CLEANING_AUDIT = f"""
WITH train AS {filled(f"(SELECT *, open_price AS price FROM {SPLIT_BARS} WHERE split_name = 'train')")}
SELECT symbol, count(bar_id) AS train_rows, count(price) - count(open_price) AS filled_rows,
    count(bar_id) - count(price) AS unfilled_rows, min(low) AS lower_fence, min(high) AS upper_fence,
    count(*) FILTER (price NOT BETWEEN low AND high) AS dropped_rows,
    greatest(train_rows - unfilled_rows - dropped_rows - 50, 0) AS usable_windows
FROM (SELECT DISTINCT symbol FROM price_bars) LEFT JOIN train USING (symbol)
LEFT JOIN (SELECT symbol, {quartiles("price")} FROM train GROUP BY symbol) USING (symbol)
GROUP BY symbol
"""
