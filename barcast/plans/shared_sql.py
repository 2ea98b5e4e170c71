"""Subqueries for the ``*_sql`` modules, which state in plain DuckDB SQL what the jobs beside them return.

The statements are written for clarity and not for scale. Only the tests run them, over views that have the
names of the input tables.
"""

from barcast.constants import VALUE_COLUMNS

VALUES = ", ".join(VALUE_COLUMNS)


def format_value_columns(template: str, separator: str = ", ") -> str:
    """``template`` for each value column, which it calls ``{0}``."""
    return separator.join(template.format(column) for column in VALUE_COLUMNS)


def nan_as_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def std(value: str) -> str:
    return f"CASE WHEN count({value}) > 1 AND min({value}) = max({value}) THEN 0 ELSE stddev_samp({value}) END"


def mean(value: str) -> str:
    return (
        f"CASE WHEN min({value}) = max({value}) THEN min({value}) ELSE avg({value}) END"
    )


def quartiles(value: str) -> str:
    """The columns q1, q2 and q3 with the fences low and high."""
    return f"""
        quantile_cont({value}::DOUBLE, 0.25) AS q1, quantile_cont({value}::DOUBLE, 0.5) AS q2,
        quantile_cont({value}::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high"""


def split(rows: str, key: str = "symbol", order: str = "bar_time, bar_id") -> str:
    return f"""(
        SELECT *,
            row_number() OVER (PARTITION BY {key} ORDER BY {order}) - 1 AS pos,
            count(*) OVER (PARTITION BY {key}) AS n,
            CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                 WHEN pos < floor(n * 0.8::DOUBLE) THEN 'eval' ELSE 'test' END AS split_name
        FROM {rows})"""


def filled(rows: str, key: str = "symbol", order: str = "pos") -> str:
    return f"""(
        SELECT * REPLACE (last_value(price IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY {order}) AS price)
        FROM {rows})"""


def fenced(
    rows: str, value: str = "price", key: str = "symbol", tolerance: float = 0.0
) -> str:
    return f"""(
        WITH candidates AS MATERIALIZED {rows}
        SELECT candidates.*
        FROM candidates JOIN (SELECT {key}, {quartiles(value)} FROM candidates GROUP BY {key}) USING ({key})
        WHERE {value} IS NULL OR {value} BETWEEN low - {tolerance}::DOUBLE AND high + {tolerance}::DOUBLE)"""


def windows(rows: str, value: str, key: str = "symbol") -> str:
    """The rows from position 50 on, each with the 50 values before it."""
    return f"""(
        SELECT *, list({value}) OVER (
            PARTITION BY {key} ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS features
        FROM {rows} QUALIFY pos >= 50)"""


def latest_models(stage: str) -> str:
    return f"""(
        SELECT * FROM model_store WHERE stage = '{stage}'
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY stored_at DESC, model_id DESC) = 1)"""


SCALER_RANGE = (
    "(CASE WHEN scaler_max = scaler_min THEN 1 ELSE scaler_max - scaler_min END)"
)


def forecast(intercept: str = "intercept", weights: str = "weights") -> str:
    """A stored model's forecast from the prices in ``features``."""
    terms = f"[{weights}[i] * (features[i] - scaler_min) / {SCALER_RANGE} FOR i IN range(1, 51)]"
    return f"CASE WHEN list_count(features) = 50 THEN scaler_min + {SCALER_RANGE} * ({intercept} + list_sum({terms})) END"


def unpivot_values(rows: str) -> str:
    """One row per value column, with ``column_name`` and ``observed``."""
    cases = format_value_columns("('{0}', {0}::DOUBLE)")
    return f"(SELECT * FROM {rows}, LATERAL (VALUES {cases}) AS cases(column_name, observed))"


def is_missing(cell: str) -> str:
    return f"coalesce({cell} IN ('', 'null', 'NaN'), true)"


def as_integer(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, '-?[0-9]{{1,18}}') THEN try_cast({cell} AS BIGINT) END"


def as_number(cell: str) -> str:
    pattern = r"-?[0-9]{1,18}(\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({cell} AS DOUBLE) END"


def as_date(cell: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') AND {cell} > '0001' THEN try_cast({cell} AS DATE) END"


def text_lines(table: str, file_id: str) -> str:
    """The non-empty lines of a table's CSV files, each with its file's header."""
    return rf"""(
        SELECT *,
            string_split(raw_line, ',') AS cells,
            string_split(first_value(raw_line) OVER file, ',') AS header,
            row_number() OVER file > 1 AS is_data
        FROM (
            SELECT * EXCLUDE (lines), unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT * EXCLUDE (file_text),
                    string_split_regex(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                FROM {table} WHERE ends_with(file_name, '.csv')))
        WHERE raw_line <> ''
        WINDOW file AS (PARTITION BY {file_id} ORDER BY line_no))"""


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _is_unparseable(name: str, column: str) -> str:
    return f"({column} IS NULL AND NOT {is_missing(_cell(name))})"


BARS = f"""(
    SELECT * REPLACE ({", ".join(f"{nan_as_null(column)} AS {column}" for column in VALUE_COLUMNS[:-1])})
    FROM price_bars)"""

CURRENT_BARS = f"""(
    SELECT * FROM {BARS}
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC, bar_id DESC) = 1)"""

SPLIT_BARS = split(BARS)


def history_splits(price: str = "open_price") -> str:
    """The split bars of the training years, with the expression ``price`` under that name."""
    return split(f"""(
        SELECT bar_id, symbol, bar_time, {price} AS price FROM {BARS}
        WHERE bar_time >= '2002-01-01' AND bar_time < '2022-12-31')""")


def prepared_splits(splits: str) -> str:
    """Rows of :func:`split` with a ``price``, with train cleaned and all splits scaled and numbered anew."""
    return f"""(
        WITH splits AS MATERIALIZED {splits},
        kept AS (
            FROM {fenced(filled("(FROM splits WHERE split_name = 'train')"))}
            UNION ALL FROM splits WHERE split_name <> 'train')
        SELECT bar_id, symbol, split_name,
            row_number() OVER (PARTITION BY symbol, split_name ORDER BY kept.pos) - 1 AS pos,
            bar_time, price, (price - scaler_min) / {SCALER_RANGE} AS scaled, scaler_min, scaler_max
        FROM kept LEFT JOIN (
            SELECT symbol, min(price) AS scaler_min, max(price) AS scaler_max
            FROM kept WHERE split_name = 'train' GROUP BY symbol) USING (symbol))"""


PREPARED = prepared_splits(history_splits())

PREPARED_WINDOWS = windows(PREPARED, "scaled", "symbol, split_name")

TEST_WINDOWS = windows(
    f"(SELECT * REPLACE (pos - floor(n * 0.8::DOUBLE) AS pos) FROM {SPLIT_BARS} WHERE split_name = 'test')",
    "open_price",
)

FILE_SYMBOL = "regexp_extract(file_name, '^[^_.]*')"

LANDED_LINES = f"""(
    SELECT file_id, line_no, file_name, landed_at, raw_line, {FILE_SYMBOL} AS symbol,
        {as_date(_cell("Date"))} AS bar_date,
        {as_number(_cell("Open"))} AS open_price,
        {as_number(_cell("High"))} AS high_price,
        {as_number(_cell("Low"))} AS low_price,
        {as_number(_cell("Close"))} AS close_price,
        {as_number(_cell("Adj Close"))} AS adj_close,
        {as_integer(_cell("Volume"))} AS volume,
        CASE WHEN len(cells) <> len(header) THEN 'cell_count'
             WHEN bar_date IS NULL THEN 'bad_date'
             WHEN {_is_unparseable("Open", "open_price")} OR {_is_unparseable("High", "high_price")}
               OR {_is_unparseable("Low", "low_price")} OR {_is_unparseable("Close", "close_price")}
               OR {_is_unparseable("Adj Close", "adj_close")} THEN 'bad_price'
             WHEN {_is_unparseable("Volume", "volume")} THEN 'bad_volume' END AS reason
    FROM {text_lines("landed_files", "file_id")} WHERE is_data)"""

VALID_LINES = f"(FROM {LANDED_LINES} WHERE reason IS NULL)"

LATEST_LINES = f"""(
    FROM {VALID_LINES} QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)"""

MERGED_BARS = f"""(
    SELECT symbol, bar_time,
        {format_value_columns("CASE WHEN file_id IS NULL THEN held.{0} ELSE landed.{0} END AS {0}")},
        CASE WHEN file_id IS NULL THEN 'kept' WHEN bar_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
        file_id
    FROM {CURRENT_BARS} AS held
    FULL JOIN (SELECT *, bar_date::TIMESTAMP AS bar_time FROM {LATEST_LINES}) AS landed USING (symbol, bar_time))"""

TICKS = (
    f"(SELECT DISTINCT * REPLACE ({nan_as_null('price')} AS price) FROM trade_ticks)"
)

OHLCV_AGGREGATES = """
    first(price ORDER BY traded_at, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY traded_at, tick_id) AS close_price, sum(coalesce(shares, 0))::BIGINT AS volume,
    count(*) AS tick_count"""

FORECASTS = f"(SELECT DISTINCT * REPLACE ({nan_as_null('forecast')} AS forecast) FROM forecast_log)"
