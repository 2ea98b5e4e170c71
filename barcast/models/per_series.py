"""Fit, tune and evaluate one linear model per series, in parallel across series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.splits import SPLITS
from barcast.models.batches import complete_windows, apply_per_key
from barcast.models.moments import LinearModel, Moments, sum_moments_by
from barcast.models.regressors import (
    Regressor,
    continue_training,
    params_to_json,
    window_mean_baseline,
)
from barcast.operators.windows import pack_segments

_FIT_SCHEMA = (
    "train_windows bigint, eval_windows bigint, test_windows bigint, params string, intercept double, "
    "weights array<double>, train_mse double, eval_mse double, test_mse double, rival_mse double"
)
_BACKTEST_SCHEMA = (
    "train_windows bigint, test_windows bigint, model_mse double, baseline_mse double"
)
_RETRAIN_SCHEMA = "window_count bigint, mse_before double, mse_after double, intercept double, weights array<double>"
_EVALUATION_SCHEMA = (
    "fit_windows bigint, check_windows bigint, intercept double, weights array<double>, test_mse double, "
    "rival_mse double"
)


def fit_per_series(
    moments: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[Regressor],
    benchmarks: DataFrame | None = None,
) -> DataFrame:
    """For each key with windows, fit the ``candidates`` on train, select the best on eval, and score it on test.

    ``moments`` must be grouped by ``split_name`` and include the key's scaler. Keys without eval windows use the
    first candidate; keys without train windows get window counts but no model. ``benchmarks`` holds an
    ``intercept`` and ``weights`` per symbol, whose MSE on the same test windows is returned as ``rival_mse``.
    Errors are on the scale of the input windows.
    """
    if benchmarks is not None:
        moments = moments.join(
            benchmarks.select("symbol", "intercept", "weights"), "symbol", "left"
        )

    def fit_series(partials: list[dict]) -> Iterator[dict]:
        by_split = sum_moments_by(partials, "split_name")
        train, validation, test = map(by_split.get, SPLITS)
        result = {
            f"{split}_windows": by_split[split].count if split in by_split else 0
            for split in SPLITS
        }
        if train:
            regressor, model = _select_best_model(candidates, train, validation)
            result |= {"params": params_to_json(regressor), **model._asdict()}
            result |= {
                f"{split}_mse": split_moments.mse(model)
                for split, split_moments in by_split.items()
            }
        if test and partials[0].get("weights"):
            result["rival_mse"] = test.mse(LinearModel.of(partials[0]))
        yield result

    return apply_per_key(moments, keys, fit_series, _FIT_SCHEMA, carry=SCALER_COLUMNS)


def _select_best_model(
    candidates: Sequence[Regressor], train: Moments, validation: Moments | None
) -> tuple[Regressor, LinearModel]:
    if validation is None:
        return candidates[0], candidates[0].fit(train)
    return min(
        ((regressor, regressor.fit(train)) for regressor in candidates),
        key=lambda fit: validation.mse(fit[1]),
    )


def backtest_per_series(
    moments: DataFrame, keys: Sequence[str], period_col: str, regressor: Regressor
) -> DataFrame:
    """Run an expanding-window backtest per key, testing each period with a model fitted on all earlier periods.

    ``period_col`` must be an integer column. ``baseline_mse`` is the MSE of predicting each window's mean.
    """

    def backtest_series(partials: list[dict]) -> Iterator[dict]:
        (_, train), *test_periods = sum_moments_by(partials, period_col).items()
        for period, test in test_periods:
            yield {
                period_col: period,
                "train_windows": train.count,
                "test_windows": test.count,
                "model_mse": test.mse(regressor.fit(train)),
                "baseline_mse": test.mse(window_mean_baseline(test.length)),
            }
            train += test

    return apply_per_key(
        moments, keys, backtest_series, f"{period_col} int, {_BACKTEST_SCHEMA}"
    )


def retrain_per_series(
    daily_df: DataFrame, base_models: DataFrame, batch_size: int
) -> DataFrame:
    """Incrementally train each symbol's base model for one epoch over its ``scaled`` windows, in date order.

    An epoch is sequential, so each symbol runs in a single task. This is safe because ``daily_df`` has at most
    one value per symbol and calendar day.
    """

    def retrain_series(segments: list[dict]) -> Iterator[dict]:
        windows = _stack_ordered_windows(segments)
        if len(windows):
            base_model = LinearModel.of(segments[0])
            moments = Moments.of(windows)
            model = _retrain_in_batches(base_model, windows, batch_size)
            metrics = {
                "mse_before": moments.mse(base_model),
                "mse_after": moments.mse(model),
            }
            yield {"window_count": len(windows), **metrics, **model._asdict()}

    return apply_per_key(
        _join_base_models(daily_df, base_models),
        ["symbol"],
        retrain_series,
        _RETRAIN_SCHEMA,
        carry=("base_model_id", *SCALER_COLUMNS),
    )


def retrain_and_evaluate_per_series(
    daily_df: DataFrame,
    base_models: DataFrame,
    benchmarks: DataFrame,
    batch_size: int,
    fit_share: float,
) -> DataFrame:
    """Retrain on the first ``fit_share`` of each symbol's windows and evaluate on the rest.

    Symbols are skipped if either split is empty. See :func:`retrain_per_series` for the training procedure and
    :func:`fit_per_series` for ``benchmarks``.
    """

    def retrain_series(segments: list[dict]) -> Iterator[dict]:
        windows = _stack_ordered_windows(segments)
        train, test = np.split(windows, [int(len(windows) * fit_share)])
        if len(train) and len(test):
            model = _retrain_in_batches(LinearModel.of(segments[0]), train, batch_size)
            moments = Moments.of(test)
            benchmark = segments[0]["rival"]
            metrics = {
                "test_mse": moments.mse(model),
                "rival_mse": benchmark and moments.mse(LinearModel.of(benchmark)),
            }
            yield {
                "fit_windows": len(train),
                "check_windows": len(test),
                **model._asdict(),
                **metrics,
            }

    benchmark_params = benchmarks.select(
        "symbol", F.struct("intercept", "weights").alias("rival")
    )
    joined_df = _join_base_models(daily_df, base_models).join(
        benchmark_params, "symbol", "left"
    )
    return apply_per_key(
        joined_df,
        ["symbol"],
        retrain_series,
        _EVALUATION_SCHEMA,
        carry=("base_model_id", *SCALER_COLUMNS),
    )


def _join_base_models(daily_df: DataFrame, base_models: DataFrame) -> DataFrame:
    base_params = base_models.select(
        "symbol", F.col("model_id").alias("base_model_id"), "intercept", "weights"
    )
    return pack_segments(daily_df, ["symbol", *SCALER_COLUMNS], "scaled").join(
        base_params, "symbol"
    )


def _stack_ordered_windows(segments: list[dict]) -> np.ndarray:
    sorted_segments = sorted(segments, key=itemgetter("block_no"))
    return np.vstack(
        [
            complete_windows(np.array(segment["values"], float))
            for segment in sorted_segments
        ]
    )


def _retrain_in_batches(
    base_model: LinearModel, windows: np.ndarray, batch_size: int
) -> LinearModel:
    return continue_training(
        base_model, np.split(windows, range(batch_size, len(windows), batch_size))
    )
