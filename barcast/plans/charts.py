"""Chart data for raw price history, cleaned training and retraining data, and staged models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import (
    OUTLIER_TOLERANCE,
    HISTOGRAM_BINS,
    HISTORY_END,
    HISTORY_START,
)
from barcast.operators.charts import (
    CHART_POINTS,
    collect_chart_points,
    box_plot,
    histogram,
    history_chart,
    line_chart,
)
from barcast.operators.preparation import clean_train, prepare_landed, with_scaler
from barcast.operators.series import Series
from barcast.plans.promotion import evaluate_and_promote
from barcast.plans.steps import history_series
from barcast.sinks.workspace import Workspace
from barcast.sources.landing import landed_bars, read_landed
from barcast.sources.tables import read_table


def chart_downsample(
    spark: SparkSession, data_dir: str, points: int = CHART_POINTS
) -> DataFrame:
    """Downsample each symbol's raw open, close and volume history to ``points`` points, preserving spikes."""
    return history_chart(read_table(spark, data_dir, "price_bars"), points)


def refined_line_chart(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    points: int = CHART_POINTS,
) -> DataFrame:
    """Downsample each symbol's cleaned, scaled training open prices to ``points`` points."""
    train_series = with_scaler(clean_train(history_series(spark, data_dir, start, end)))
    return line_chart(train_series, "bar_time", {"scaled": "scaled"}, points)


def refined_histogram(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute the histogram of each symbol's cleaned, scaled training open prices."""
    return histogram(
        clean_train(history_series(spark, data_dir, start, end)), "price", bins
    )


def refined_boxplot(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Compute the box plot of each symbol's cleaned, scaled training open prices."""
    return box_plot(clean_train(history_series(spark, data_dir, start, end)), "price")


def retrain_data_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write the line chart, histogram and box plot of the cleaned, scaled landed open prices, one row per symbol."""
    keys = ["symbol"]
    bars_df = landed_bars(read_landed(spark, data_dir, landing_dir))
    with prepare_landed(bars_df).cached() as daily_series:
        fields = {
            name: name for name in ("bar_count", "line_min", "line_max", "line_mean")
        }
        line_df = collect_chart_points(
            line_chart(daily_series, "bar_date", {"line": "scaled"}),
            keys,
            "bucket_no",
            fields,
        )
        bins_df = collect_chart_points(
            histogram(daily_series, "price"),
            keys,
            "bin_no",
            {"bin_counts": "value_count"},
        )
        charts_df = line_df.join(bins_df, keys).join(
            box_plot(daily_series, "price", OUTLIER_TOLERANCE), keys
        )
        row_count = F.aggregate(
            "bar_count", F.lit(0).cast("long"), lambda total, count: total + count
        )
        other_columns = charts_df.drop("symbol", "bar_count", "value_count").columns
        output_df = charts_df.select(
            "symbol", row_count.alias("row_count"), "value_count", *other_columns
        )
        return Workspace(spark, out_dir).table("retrain_charts").write(output_df)


def staged_forecast_chart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    points: int = CHART_POINTS,
) -> DataFrame:
    """Stage the trained models that outperform production, and chart their test forecasts against actual prices.

    Each symbol gets at most ``points`` points, stored with the id of the evaluated model.
    """
    workspace = Workspace(spark, out_dir)
    evaluate_and_promote(spark, data_dir, workspace.folder)
    forecasts_df = (
        workspace.table("staged_forecasts")
        .read()
        .withColumnRenamed("challenger_id", "model_id")
    )
    series = Series.ordered(
        forecasts_df, ["symbol", "model_id"], ["bar_time", "bar_id"]
    )
    chart_df = line_chart(
        series, "bar_time", {"actual": "actual", "forecast": "forecast"}, points
    )
    key_columns = ("symbol", "bucket_no", "model_id")
    output_df = chart_df.select(
        *key_columns, *chart_df.drop(*key_columns).columns
    ).withColumnRenamed("bar_count", "window_count")
    return workspace.table("staged_forecast_chart").write(output_df)
