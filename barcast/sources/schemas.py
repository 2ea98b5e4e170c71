"""Required schemas of the input tables. Extra columns are ignored."""

SCHEMAS = {
    "price_bars": (
        "bar_id bigint, symbol string, bar_time timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, adj_close double, volume bigint, received_at timestamp_ntz"
    ),
    "trade_ticks": (
        "tick_id bigint, symbol string, traded_at timestamp_ntz, price double, shares bigint, venue string, "
        "trade_flags string, received_at timestamp_ntz"
    ),
    "trading_days": "trade_date date",
    "landed_files": "file_id bigint, file_name string, landed_at timestamp_ntz, file_text string",
    "score_uploads": (
        "upload_id bigint, received_at timestamp_ntz, symbol string, file_name string, file_text string"
    ),
    "model_store": (
        "model_id bigint, symbol string, stage string, stored_at timestamp_ntz, scaler_min double, "
        "scaler_max double, intercept double, weights array<double>"
    ),
    "network_layers": (
        "layer_name string, layer_no bigint, input_size int, units int, kernel array<double>, "
        "recurrent_kernel array<double>, bias array<double>"
    ),
    "forecast_log": (
        "forecast_id bigint, model_id bigint, symbol string, target_time timestamp_ntz, "
        "made_at timestamp_ntz, forecast double"
    ),
    "train_requests": (
        "run_id bigint, requested_at timestamp_ntz, symbol string, start_date string, end_date string"
    ),
    "tuning_trials": (
        "trial_id bigint, run_id bigint, started_at timestamp_ntz, trial_state string, val_loss double, "
        "params struct<units: int, num_layers: int, dropout_rate: double, learning_rate: double, "
        "batch_size: int>"
    ),
    "run_log": (
        "entry_id bigint, run_id bigint, step_name string, attempt int, entry_key string, "
        "entry_value string, logged_at timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_extendedprice double, "
        "l_shipdate timestamp_ntz"
    ),
}
