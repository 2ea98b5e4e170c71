"""Jobs that retrain models on the bar files that have landed since they were trained."""

from __future__ import annotations

import logging
import math
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import filesystem
from barcast.constants import EVAL_END, POLL_SECONDS, RETRAIN_BATCH_SIZE
from barcast.functions.linear import price_forecast, price_intercept
from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.splits import in_split
from barcast.models.moments import compute_series_moments
from barcast.models.per_series import (
    fit_per_series,
    retrain_and_evaluate_per_series,
    retrain_per_series,
)
from barcast.models.registry import (
    PARAMETER_COLUMNS,
    ModelRegistry,
    compare_with_production,
)
from barcast.models.regressors import SmoothingRidge
from barcast.operators.bars import merged_opens
from barcast.operators.forecasting import last_window
from barcast.operators.groups import Groups, LargeKeys
from barcast.operators.preparation import prepare_landed, extract_scalers, with_scaler
from barcast.operators.series import Series
from barcast.operators.splitting import content_digest, separate_splits
from barcast.operators.windows import with_features
from barcast.plans.steps import ingest_new_files
from barcast.sinks.workspace import Workspace
from barcast.sources.folders import read_folder
from barcast.sources.landing import filter_csv_files, read_landed
from barcast.sources.tables import read_table

_logger = logging.getLogger(__name__)


def wait_for_files(
    spark: SparkSession, landing_dir: str, wait_seconds: float | None = None
) -> None:
    """Poll ``landing_dir`` until it contains a CSV file, or raise TimeoutError after ``wait_seconds``."""

    def has_csv_files() -> bool:
        return (
            bool(filesystem.glob(spark, landing_dir))
            and not filter_csv_files(read_folder(spark, landing_dir)).isEmpty()
        )

    deadline = time.monotonic() + (math.inf if wait_seconds is None else wait_seconds)
    while not has_csv_files():
        if (remaining := deadline - time.monotonic()) <= 0:
            raise TimeoutError(
                f"no CSV file has landed in {landing_dir} within {wait_seconds} seconds"
            )
        _logger.info("No CSV file has landed yet")
        time.sleep(min(POLL_SECONDS, remaining))


def retrain_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Merge landed files per symbol, fill missing prices, drop outliers, fit a new scaler and build windows."""
    workspace = Workspace(spark, out_dir)
    daily_prices = prepare_landed(
        ingest_new_files(read_landed(spark, data_dir, landing_dir), workspace)
    )
    windows = with_features(daily_prices.rows, ["symbol"], "scaled").select(
        "symbol",
        "bar_date",
        "pos",
        *SCALER_COLUMNS,
        "features",
        F.col("scaled").alias("label"),
    )
    stored_windows = workspace.table("retrain_windows").write(windows)
    workspace.table("retrain_scalers").write(extract_scalers(stored_windows))
    return stored_windows


def retrain_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    landing_dir: str | None = None,
    wait_seconds: float | None = None,
    batch_size: int = RETRAIN_BATCH_SIZE,
    keep_scalers: bool = False,
) -> DataFrame:
    """Wait for landed files, preprocess them, and fine-tune each symbol's trained model on them for one epoch.

    The models are registered with their new scalers in the ``retrained`` stage. They are never used as base
    models, so rerunning the job cannot apply the same update twice. With ``keep_scalers``, each model reuses
    the scaler it was trained with. Use :func:`retrain_and_release` to also evaluate and release the models.

    If ``landing_dir`` is set, poll it for a CSV file and raise TimeoutError after ``wait_seconds`` (no timeout by
    default). Otherwise, return an empty DataFrame immediately if the landed files table has no CSV file. After a
    timeout or such an early return, the run stays incomplete and retrains when resumed.
    """
    workspace = Workspace(spark, out_dir)
    registry = ModelRegistry(workspace, data_dir)
    run = workspace.run("retraining", run_id)
    run.fix_parameters(
        landing_dir=landing_dir, batch_size=batch_size, keep_scalers=keep_scalers
    )

    def retrain_models() -> DataFrame:
        if landing_dir:
            wait_for_files(spark, landing_dir, wait_seconds)
        lines = ingest_new_files(read_landed(spark, data_dir, landing_dir), workspace)
        base_models = registry.latest("trained")
        return retrain_per_series(
            prepare_landed(lines, base_models if keep_scalers else None).rows,
            base_models,
            batch_size,
        )

    if not landing_dir and filter_csv_files(read_landed(spark, data_dir)).isEmpty():
        return retrain_models().limit(0).drop(*SCALER_COLUMNS)
    models = run.step("models", retrain_models)
    registry.add(models, "retrained", origin=_lineage())
    return models.drop(*SCALER_COLUMNS)


def _lineage() -> Column:
    """Return a retrained model's deduplication key, so that retraining on the same data is idempotent."""
    return F.struct("base_model_id", *PARAMETER_COLUMNS)


def retrain_and_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    landing_dir: str | None = None,
    batch_size: int = RETRAIN_BATCH_SIZE,
) -> DataFrame:
    """Retrain each symbol's model on landed data, release it if it outperforms production, and forecast the next open.

    The first 80 percent of a symbol's windows are used for retraining, and the rest are held out for the comparison.
    The default run id is a hash of the landed file ids, base model ids and batch size, so reruns skip completed
    steps until one of these changes.
    """
    workspace = Workspace(spark, out_dir)
    registry = ModelRegistry(workspace, data_dir)
    lines = ingest_new_files(read_landed(spark, data_dir, landing_dir), workspace)
    base_models = registry.latest("trained")
    run = workspace.run(
        "retrain_and_release",
        _fingerprint(lines, base_models, batch_size) if run_id is None else run_id,
    )
    run.fix_parameters(batch_size=batch_size)

    def retrain_and_evaluate() -> DataFrame:
        champions = registry.latest("production")
        return compare_with_production(
            retrain_and_evaluate_per_series(
                daily_prices, base_models, champions, batch_size, fit_share=EVAL_END
            )
        )

    def stage_models() -> DataFrame:
        registry.add_tested(evaluations, origin=_lineage(), stage="retrained")
        return evaluations.where("staged").select("symbol")

    daily_prices = run.step("landed", lambda: prepare_landed(lines).rows)
    evaluations = run.step("models", retrain_and_evaluate)
    run.step("staged", stage_models)
    run.step(
        "released",
        lambda: registry.release().where(F.col("stage") != F.col("old_stage")),
    )

    windows = last_window(
        daily_prices.select("symbol", F.col("bar_date").alias("bar_time"), "price")
    )
    windows_with_models = windows.join(registry.latest("production"), "symbol")
    forecasts = windows_with_models.select(
        "symbol", price_forecast().alias("next_forecast")
    )
    return evaluations.drop("base_model_id", *SCALER_COLUMNS).join(
        forecasts, "symbol", "left"
    )


def _fingerprint(lines: DataFrame, base_models: DataFrame, batch_size: int) -> int:
    """Derive a deterministic run id by hashing the file ids, base model ids and batch size."""
    files = lines.select(
        F.lit("file").alias("kind"), F.col("file_id").alias("id")
    ).distinct()
    inputs = files.union(base_models.select(F.lit("model"), "model_id")).withColumn(
        "batch_size", F.lit(batch_size)
    )
    return int(inputs.agg(content_digest(*inputs.columns)).first()[0][:15], 16)


def history_refit_and_compare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Refit a model on the merged history of each symbol with landed bars, and stage it if it outperforms production.

    The first 80 percent of each series is used for fitting, and the rest is held out for the comparison. The
    production model is evaluated with its own scaler.
    """
    workspace = Workspace(spark, out_dir)
    registry = ModelRegistry(workspace, data_dir)
    run = workspace.run("history_refit", run_id)

    def refit_and_evaluate() -> DataFrame:
        lines = ingest_new_files(read_landed(spark, data_dir, landing_dir), workspace)
        merged = _merged_series(read_table(spark, data_dir, "price_bars"), lines)
        splits = with_scaler(
            separate_splits(merged, EVAL_END, EVAL_END), only=in_split("train")
        )
        # The regressor is scale-invariant, so fit it on the unscaled prices used to evaluate the production model.
        champions = registry.latest("production").withColumn(
            "intercept", price_intercept()
        )
        moments = compute_series_moments(
            splits.by("split_name"), "price", carry=SCALER_COLUMNS
        )
        return compare_with_production(
            fit_per_series(moments, ["symbol"], [SmoothingRidge()], champions)
        )

    evaluations = run.step("models", refit_and_evaluate)
    registry.add_tested(evaluations, origin=f"refit run {run.run_id}")
    return evaluations.select(
        "symbol", "test_windows", "new_mse", "production_mse", "staged"
    )


def _merged_series(bars: DataFrame, lines: DataFrame) -> Series:
    """Merge historical and landed open prices for the symbols present in ``lines``."""
    symbols = lines.select("symbol")
    key_sizes = LargeKeys.find(bars.select("symbol").unionByName(symbols), ["symbol"])
    history = Groups.divided(bars, ["symbol"], *key_sizes).join(
        symbols.distinct(), "left_semi"
    )
    return Series.divided(
        merged_opens(history.rows, lines), ["symbol"], *key_sizes
    ).in_order("bar_time")
