"""Accuracy metrics for served forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.statistics import (
    mean_absolute_error,
    mean_squared_error,
    r_squared,
)
from barcast.models.registry import ModelRegistry
from barcast.operators.bars import TARGET_KEY, current_bars
from barcast.operators.groups import lookup
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table


def _read_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the open price of each current bar, with columns renamed to match the forecast target."""
    bars_df = current_bars(read_table(spark, data_dir, "price_bars"), ["open_price"])
    return bars_df.select(
        "symbol",
        F.col("bar_time").alias("target_time"),
        F.lit(True).alias("has_bar"),
        F.col("open_price").alias("actual"),
    )


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged forecast to the actual open price, deduplicating repeated log rows."""
    forecasts_df = read_table(spark, data_dir, "forecast_log").drop("made_at")
    return (
        forecasts_df.join(_read_actuals(spark, data_dir), list(TARGET_KEY), "left")
        .distinct()
        .select(
            *forecasts_df.columns,
            F.col("has_bar").isNotNull().alias("has_bar"),
            "actual",
            (F.col("actual") - F.col("forecast")).alias("residual"),
        )
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return actual_vs_forecast(spark, data_dir).where(F.col("residual").isNotNull())


def efficacy_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Report MSE, RMSE, MAE and R squared for each served model."""
    actual = F.col("actual")
    forecast = F.col("forecast")

    def build_report() -> DataFrame:
        return (
            _pairs(spark, data_dir)
            .groupBy("model_id", "symbol")
            .agg(
                F.count("*").alias("pair_count"),
                mean_squared_error(actual, forecast).alias("mse"),
                F.sqrt(mean_squared_error(actual, forecast)).alias("rmse"),
                mean_absolute_error(actual, forecast).alias("mae"),
                r_squared(actual, forecast).alias("r2"),
            )
        )

    return (
        Workspace(spark, out_dir)
        .run("efficacy_report", run_id)
        .step("report", build_report)
    )


def slice_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up forecast error by model stage, year and symbol, with subtotals marked by an asterisk."""
    dimensions = ("stage", "target_year", "symbol")
    residual = F.col("residual")
    error_sums_df = (
        _pairs(spark, data_dir)
        .groupBy(
            "model_id",
            F.year("target_time").cast("string").alias("target_year"),
            "symbol",
        )
        .agg(
            F.count("*").alias("pairs"),
            F.sum(residual * residual).alias("squares"),
            F.sum(F.abs(residual)).alias("distances"),
        )
    )
    stages_df = (
        ModelRegistry(Workspace(spark, out_dir), data_dir)
        .models()
        .select("model_id", "stage")
    )
    return (
        error_sums_df.join(stages_df, "model_id", "left")
        .fillna({"stage": "unknown"})
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("slice_level"),
            F.sum("pairs").alias("pair_count"),
            (F.sum("squares") / F.sum("pairs")).alias("mse"),
            (F.sum("distances") / F.sum("pairs")).alias("mae"),
        )
        .fillna("*", list(dimensions))
        .select("slice_level", *dimensions, "pair_count", "mse", "mae")
    )


def shadow_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each symbol's staging and production models on the targets that both have forecast.

    Only a model's earliest forecast per target is used, since later ones may have had more information.
    """
    registry = ModelRegistry(Workspace(spark, out_dir), data_dir)
    challengers_df = registry.latest("staging", "model_id").toDF(
        "symbol", "challenger_id"
    )
    champions_df = registry.latest("production", "model_id").toDF(
        "symbol", "champion_id"
    )
    forecasts_df = read_table(spark, data_dir, "forecast_log").where(
        F.col("forecast").isNotNull()
    )

    def get_first_forecast(role: str) -> Column:
        record = F.struct("made_at", "forecast_id", "forecast")
        return F.min(F.when(F.col("model_id") == F.col(f"{role}_id"), record))[
            "forecast"
        ].alias(role)

    return (
        lookup(
            forecasts_df,
            challengers_df.join(champions_df, "symbol"),
            ["symbol"],
            "inner",
        )
        .where(F.col("model_id").isin(F.col("challenger_id"), F.col("champion_id")))
        .groupBy(*TARGET_KEY, "challenger_id", "champion_id")
        .agg(get_first_forecast("challenger"), get_first_forecast("champion"))
        .join(_read_actuals(spark, data_dir), list(TARGET_KEY))
        .where(
            F.col("challenger").isNotNull()
            & F.col("champion").isNotNull()
            & F.col("actual").isNotNull()
        )
        .groupBy("symbol", "challenger_id", "champion_id")
        .agg(
            F.count("*").alias("target_count"),
            mean_squared_error(F.col("actual"), F.col("challenger")).alias(
                "challenger_mse"
            ),
            mean_squared_error(F.col("actual"), F.col("champion")).alias(
                "champion_mse"
            ),
        )
        .withColumn("challenger_wins", F.col("champion_mse") > F.col("challenger_mse"))
    )
