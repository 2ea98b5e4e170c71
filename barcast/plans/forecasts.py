"""Price forecasting jobs that use registered models, plus a persistence baseline for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import WINDOW_LENGTH
from barcast.functions.linear import recursive_forecast, price_forecast
from barcast.functions.scaling import SCALER_COLUMNS, scale, unscale
from barcast.functions.statistics import mean_absolute_error, mean_squared_error
from barcast.models.registry import ModelRegistry
from barcast.operators.bars import BAR_KEY, current_bars, merged_opens, price_series
from barcast.operators.forecasting import (
    last_filled_window,
    last_window,
    build_test_windows,
    join_models,
)
from barcast.operators.splitting import separate_splits
from barcast.operators.windows import with_lag_and_lead
from barcast.sinks.workspace import Workspace
from barcast.sources.landing import landed_bars, read_landed
from barcast.sources.tables import read_table


def test_split_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each symbol's test split with its newly trained model, and archive the scalers used."""
    workspace = Workspace(spark, out_dir)
    windows = build_test_windows(
        price_series(read_table(spark, data_dir, "price_bars"))
    )
    with_models = join_models(
        windows, ModelRegistry(workspace, data_dir).latest("trained")
    )
    forecasts = with_models.withColumns(
        {"actual": F.col("price"), "forecast": price_forecast()}
    )
    stored = workspace.table("test_forecasts").write(
        forecasts.select(
            "bar_id", *BAR_KEY, "model_id", "actual", "forecast", *SCALER_COLUMNS
        )
    )
    scalers = stored.select("symbol", "model_id", *SCALER_COLUMNS).distinct()
    workspace.ledger("archived_scalers").append_new(scalers, ["symbol", "model_id"])
    return stored.drop(*SCALER_COLUMNS)


def next_step_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Forecast each symbol's next open price from the history merged with the landed bars.

    Forecasts are upserted on ``(symbol, last_time)``, so a new forecast from the same bar replaces the old one.
    """
    workspace = Workspace(spark, out_dir)
    landed = landed_bars(read_landed(spark, data_dir, landing_dir))
    windows = last_filled_window(
        merged_opens(read_table(spark, data_dir, "price_bars"), landed)
    )
    with_models = windows.join(
        ModelRegistry(workspace, data_dir).latest("production"), "symbol"
    )
    last_open = F.element_at("features", -1).alias("last_open")
    forecasts = with_models.select(
        "symbol", "model_id", "last_time", last_open, price_forecast().alias("forecast")
    )
    return workspace.keyed("next_step_forecasts", ["symbol", "last_time"]).upsert(
        forecasts
    )


def multi_step_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 10
) -> DataFrame:
    """Recursively forecast each symbol's next ``steps`` open prices, feeding each forecast back into the window."""
    open_prices = current_bars(
        read_table(spark, data_dir, "price_bars"), ["open_price"]
    )
    windows = last_window(
        open_prices.withColumnRenamed("open_price", "price").where(
            F.col("price").isNotNull()
        )
    )
    models = ModelRegistry(Workspace(spark, out_dir), data_dir).latest("production")
    scaled_features = F.transform("features", lambda price: scale(price))
    outputs = F.posexplode(recursive_forecast(scaled_features, steps)).alias(
        "index", "output"
    )
    return (
        windows.join(models, "symbol")
        .select("*", outputs)
        .select(
            "symbol",
            (F.col("index") + 1).alias("step_no"),
            "model_id",
            F.col("last_time").alias("origin_time"),
            unscale(F.col("output")).alias("forecast"),
        )
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive forecast (the previous open price) on the rows a windowed model would score."""
    splits = separate_splits(price_series(read_table(spark, data_dir, "price_bars")))
    actual = F.col("price")
    forecast = F.col("previous_price")
    return (
        splits.transform(
            lambda df: with_lag_and_lead(df, ["symbol", "split_name"], ["price"])
        )
        .rows.where(
            (F.col("pos") >= WINDOW_LENGTH) & actual.isNotNull() & forecast.isNotNull()
        )
        .groupBy("symbol", "split_name")
        .agg(
            F.count("*").alias("scored_count"),
            mean_squared_error(actual, forecast).alias("mse"),
            mean_absolute_error(actual, forecast).alias("mae"),
        )
    )
