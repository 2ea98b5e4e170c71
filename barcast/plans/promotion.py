"""Model promotion jobs: staging is gated by evaluation, and release to production is manual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.linear import price_forecast
from barcast.functions.statistics import mean_squared_error
from barcast.models.registry import ModelRegistry, outperforms_production
from barcast.operators.bars import BAR_KEY, price_series
from barcast.operators.forecasting import build_test_windows, join_models
from barcast.operators.groups import Groups
from barcast.operators.windows import is_complete
from barcast.session import run_concurrently
from barcast.sinks.scratch import materialize
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table

_CHAMPION_COLUMNS = ("champion_intercept", "champion_weights")


def evaluate_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each symbol's newly trained model against its production model, and stage it if strictly better.

    Both models are scored on the same test windows using the challenger's scaler. The staged models' forecasts
    are stored with the actual prices.
    """
    workspace = Workspace(spark, out_dir)
    registry = ModelRegistry(workspace, data_dir)
    challengers = registry.latest("trained").withColumnRenamed(
        "model_id", "challenger_id"
    )
    champions = registry.latest("production", "model_id", "intercept", "weights")
    model_pairs = challengers.join(
        champions.toDF("symbol", "champion_id", *_CHAMPION_COLUMNS), "symbol", "left"
    )

    windows = build_test_windows(
        price_series(read_table(spark, data_dir, "price_bars"))
    )
    windows_with_models = join_models(windows.where(is_complete("price")), model_pairs)
    forecasts = materialize(
        windows_with_models.select(
            "bar_id",
            *BAR_KEY,
            "challenger_id",
            F.col("price").alias("actual"),
            price_forecast().alias("forecast"),
            price_forecast(*_CHAMPION_COLUMNS).alias("champion_forecast"),
        )
    )
    metrics = forecasts.groupBy("symbol").agg(
        F.count("*").alias("window_count"),
        mean_squared_error(F.col("actual"), F.col("forecast")).alias("challenger_mse"),
        mean_squared_error(F.col("actual"), F.col("champion_forecast")).alias(
            "champion_mse"
        ),
    )
    evaluations = workspace.table("promotion_verdicts").write(
        model_pairs.drop(*_CHAMPION_COLUMNS)
        .join(metrics, "symbol", "left")
        .fillna({"window_count": 0})
        .withColumn(
            "staged",
            outperforms_production(F.col("challenger_mse"), F.col("champion_mse")),
        )
    )

    staged_models = evaluations.where("staged")
    by_symbol = Groups.divided(forecasts, ["symbol"], windows.large_keys)
    run_concurrently(
        spark,
        lambda: registry.add(staged_models, "staging", origin=F.col("challenger_id")),
        lambda: workspace.table("staged_forecasts").write(
            by_symbol.join(staged_models.select("symbol")).rows
        ),
    )
    return evaluations.select(
        "symbol",
        "challenger_id",
        "champion_id",
        "window_count",
        "challenger_mse",
        "champion_mse",
        "staged",
    )


def model_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote staged models to production and archive those they replace, unless the production model is newer."""
    released = ModelRegistry(Workspace(spark, out_dir), data_dir).release()
    return released.select(
        "model_id", "symbol", "old_stage", F.col("stage").alias("new_stage")
    )
