"""Streaming jobs for model serving: request scoring and forecast accuracy monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.times import add_interval, truncate_to_month
from barcast.models.registry import ModelRegistry
from barcast.operators.bars import DELIVERY_ORDER, TARGET_KEY
from barcast.operators.broadcast import filter_by_batch_keys
from barcast.operators.reshape import first_per_key
from barcast.operators.uploads import validate_uploads, forecast_rows, refusals
from barcast.session import cached
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import stream_table
from barcast.sources.uploads import as_uploads
from barcast.streaming.batches import run_stream, watch_folder

_FORECAST_COLUMNS = (*TARGET_KEY, "forecast_id", "model_id", "forecast")
_ACTUAL_COLUMNS = (*TARGET_KEY, *DELIVERY_ORDER, "actual")
_MONTH_KEY = ("model_id", "month_start")


def stream_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Score each incoming request using models snapshotted on the first run, or record why it was rejected."""
    root_workspace = Workspace(spark, out_dir)
    workspace = root_workspace.within("stream_upload_scoring")
    models = workspace.table("models").write(
        ModelRegistry(root_workspace, data_dir).latest("production"), label="frozen"
    )
    forecasts_table = workspace.ledger("forecasts")

    def apply_batch(batch: DataFrame, label: str) -> None:
        with cached(validate_uploads(batch, models)) as validated:
            workspace.ledger("refusals").append(refusals(validated), label)
            forecasts_table.append(forecast_rows(validated), label)

    def apply_file_batch(files: DataFrame, label: str) -> None:
        apply_batch(as_uploads(files), label)

    if upload_dir:
        watch_folder(
            upload_dir, workspace, apply_file_batch, continuous, files_per_batch
        )
    else:
        run_stream(
            stream_table(spark, data_dir, "score_uploads", files_per_batch),
            workspace,
            apply_batch,
            continuous,
        )
    return forecasts_table.read()


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
    max_delay_days: int = 7,
) -> DataFrame:
    """Join forecasts made in advance to their target's first on-time open price, and maintain monthly error metrics.

    Either side may arrive first, with unbounded delay, which rules out a watermarked stream-stream join. Both are
    stored in a state table instead. Each batch looks up its target keys there and appends deltas to the monthly sums.
    """
    workspace = Workspace(spark, out_dir).within("stream_forecast_accuracy")
    state_table = workspace.ledger("arrivals", time="target_time")
    sums_table = workspace.merged("accuracy", _aggregate_error_sums)

    def apply_batch(batch: DataFrame, label: str) -> None:
        if state_table.exists():
            with cached(
                filter_by_batch_keys(
                    state_table.appended_around(batch), batch, TARGET_KEY
                )
            ) as previous:
                # A pair superseded by an earlier delivery is retracted with weight -1.
                weighted = _pairs(previous.unionByName(batch), 1).union(
                    _pairs(previous, -1)
                )
                deltas = weighted.groupBy(*weighted.drop("weight").columns).agg(
                    F.sum("weight").alias("weight")
                )
                sums_table.append(
                    _to_error_sums(deltas.where(F.col("weight") != 0)), label
                )
        else:
            sums_table.append(_to_error_sums(_pairs(batch, 1)), label)
        state_table.append(batch, label)

    forecasts = (
        stream_table(spark, data_dir, "forecast_log", files_per_batch)
        .where(
            F.col("forecast").isNotNull() & (F.col("made_at") < F.col("target_time"))
        )
        .select(*_FORECAST_COLUMNS)
    )
    is_on_time = F.col("received_at") <= add_interval("bar_time", days=max_delay_days)
    actuals = (
        stream_table(spark, data_dir, "price_bars", files_per_batch)
        .where(F.col("open_price").isNotNull() & is_on_time)
        .withColumnsRenamed({"bar_time": "target_time", "open_price": "actual"})
        .select(*_ACTUAL_COLUMNS)
    )
    run_stream(
        forecasts.unionByName(actuals, allowMissingColumns=True),
        workspace,
        apply_batch,
        continuous,
    )
    metrics = {"mse": "squared_errors", "mae": "absolute_errors"}
    return sums_table.read().select(
        *_MONTH_KEY,
        "pair_count",
        *(
            (F.col(sum_col) / F.col("pair_count")).alias(name)
            for name, sum_col in metrics.items()
        ),
    )


def _pairs(arrivals: DataFrame, weight: int) -> DataFrame:
    """Join forecasts to actuals and return the error of each distinct matched forecast."""
    actual = F.col("actual")
    forecast = F.col("forecast")
    deliveries = arrivals.where(actual.isNotNull()).select(*_ACTUAL_COLUMNS)
    actuals = first_per_key(deliveries, TARGET_KEY, DELIVERY_ORDER)
    matched = (
        arrivals.where(forecast.isNotNull())
        .select(*_FORECAST_COLUMNS)
        .join(actuals, list(TARGET_KEY))
    )
    month = truncate_to_month("target_time").alias("month_start")
    error = (actual - forecast).alias("error")
    return (
        matched.select("forecast_id", "model_id", month, error)
        .distinct()
        .withColumn("weight", F.lit(weight))
    )


def _to_error_sums(pairs: DataFrame) -> DataFrame:
    weight, error = F.col("weight"), F.col("error")
    return pairs.select(
        *_MONTH_KEY,
        weight.alias("pair_count"),
        (weight * error * error).alias("squared_errors"),
        (weight * F.abs(error)).alias("absolute_errors"),
    )


def _aggregate_error_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*_MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in sums.drop(*_MONTH_KEY).columns)
    )
