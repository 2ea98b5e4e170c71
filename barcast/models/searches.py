"""Hyperparameter searches for the main job: built-in linear models, or custom per-series or pooled models."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.linear import scaled_forecast
from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.splits import in_split
from barcast.functions.statistics import mean_squared_error
from barcast.models.forecasters import EstimatorForecaster
from barcast.models.moments import compute_series_moments
from barcast.models.per_series import fit_per_series
from barcast.models.regressors import SERIES_SEARCH_SPACE, params_to_json
from barcast.operators.forecasting import join_models
from barcast.operators.groups import Groups
from barcast.operators.windows import is_complete, series_windows
from barcast.session import create_small_dataframe
from barcast.sinks.scratch import materialize
from barcast.sinks.workspace import Run

Hyperparameters = Mapping[str, object]

POOLED_TRIAL_SCHEMA = "trial_no int, params string, train_windows bigint, eval_windows bigint, val_mse double, is_best boolean"

# Eval MSEs within this tolerance are treated as tied, and the earliest trial is selected.
_TIE_TOLERANCE = 1e-12


class SeriesModel(Protocol):
    """A custom model fitted per symbol on each window's scaled ``features`` and ``label``."""

    def fit(self, features: Column, label: Column, params: Hyperparameters) -> Column:
        """Return an aggregate expression that computes the model state from a symbol's train windows.

        Built-in aggregates use partial aggregation and scale to series of any length. A pandas aggregate UDF can
        fit any model, but loads all of a symbol's windows at once.
        """

    def output(
        self, features: Column, state: Column, params: Hyperparameters
    ) -> Column:
        """Return the scaled forecast for one window."""


@runtime_checkable
class LinearSeriesModel(SeriesModel, Protocol):
    """A series model that exposes linear coefficients, so it can be released and served like the built-in ones."""

    def coefficients(self, state: Column, params: Hyperparameters) -> Column:
        """Return a struct of ``intercept`` and ``weights``, with weights ordered from oldest to newest value."""


class HyperparameterSearch(Protocol):
    def trials(self) -> list[str]:
        """Return each trial's hyperparameters as JSON."""

    def fit(self, run: Run, splits: Groups) -> DataFrame:
        """Return each symbol's selected model with its scaler, ``params``, window counts and ``eval_mse``."""

    def forecast(self, run: Run, windows: DataFrame) -> DataFrame:
        """Add the ``output`` column to windows already joined with their symbol's stored model."""


def create_search(
    model: SeriesModel | Estimator | None, param_grid: Sequence[Hyperparameters] | None
) -> HyperparameterSearch:
    if model is None:
        return LinearSearch()
    return (PooledSearch if isinstance(model, Estimator) else SeriesSearch)(
        model, param_grid or [{}]
    )


def _serialize_params(param_grid: Sequence[Hyperparameters]) -> list[str]:
    return [json.dumps(dict(params), default=str) for params in param_grid]


def _group_complete_windows(splits: Groups, *split_names: str) -> Groups:
    """Return the complete windows of the given splits, grouped by symbol."""
    # Keep symbol as the leading key so the output is already ordered for the model join, avoiding another sort.
    keys = [*splits.keys, "split_name"] if len(split_names) > 1 else splits.keys
    series = splits.where(in_split(*split_names)).together().regrouped(keys)
    windows = series_windows(series, "scaled")
    return windows.where(is_complete("scaled")).regrouped(splits.keys)


def _window_counts() -> list[Column]:
    return [
        F.count_if(in_split(name)).alias(f"{name}_windows")
        for name in ("train", "eval")
    ]


class LinearSearch:
    """Fits and evaluates a small grid of linear regressors per symbol in a single pass over its windows."""

    def trials(self) -> list[str]:
        return [params_to_json(regressor) for regressor in SERIES_SEARCH_SPACE]

    def fit(self, run: Run, splits: Groups) -> DataFrame:
        moments = compute_series_moments(
            splits.where(in_split("train", "eval")).by("split_name"),
            "scaled",
            carry=SCALER_COLUMNS,
        )
        fitted_models = fit_per_series(moments, ["symbol"], SERIES_SEARCH_SPACE)
        return fitted_models.where(F.col("train_windows") > 0).drop(
            "test_windows", "test_mse", "rival_mse"
        )

    def forecast(self, run: Run, windows: DataFrame) -> DataFrame:
        return windows.withColumn("output", scaled_forecast())


@dataclass(frozen=True)
class SeriesSearch:
    """Fits all parameter sets in one pass over train, scores them in one pass over eval, and stores them as ``trials``.

    Symbols without eval windows default to the first parameter set.
    """

    model: SeriesModel
    settings: Sequence[Hyperparameters]

    def trials(self) -> list[str]:
        return _serialize_params(self.settings)

    def fit(self, run: Run, splits: Groups) -> DataFrame:
        trials = run.step("trials", lambda: self._try_all(splits))
        symbol_window = Window.partitionBy("symbol")
        loss = F.col("eval_mse")
        is_worse = F.coalesce(
            loss > F.min(loss).over(symbol_window) + _TIE_TOLERANCE, F.lit(True)
        )
        rank = F.row_number().over(symbol_window.orderBy("is_worse", "trial_no"))
        best_trials = (
            trials.withColumn("is_worse", is_worse)
            .withColumn("rank", rank)
            .where("rank = 1")
            .select(trials.columns)
        )
        if not isinstance(self.model, LinearSeriesModel):
            return best_trials
        coefficients = self._of_own_trial(
            [
                self.model.coefficients(F.col("state"), params)
                for params in self.settings
            ]
        )
        return best_trials.withColumn("linear", coefficients).select(
            *best_trials.columns, "linear.intercept", "linear.weights"
        )

    def forecast(self, run: Run, windows: DataFrame) -> DataFrame:
        predictions = [
            self.model.output(F.col("features"), F.col("state"), params)
            for params in self.settings
        ]
        return windows.withColumn("output", self._of_own_trial(predictions))

    def _fit_all(self, windows: DataFrame) -> DataFrame:
        """Return each symbol's scaler, train window count and fitted state for every parameter set."""
        features = F.col("features")
        label = F.col("scaled")
        fit_aggs = [
            self.model.fit(features, label, params).alias(f"state_{i}")
            for i, params in enumerate(self.settings)
        ]
        summary_aggs = [
            *(F.first(column).alias(column) for column in SCALER_COLUMNS),
            F.count("*").alias("train_windows"),
        ]
        by_symbol = windows.where(F.col("symbol").isNotNull()).groupBy("symbol")
        try:
            return materialize(by_symbol.agg(*summary_aggs, *fit_aggs))
        except AnalysisException as error:
            if error.getCondition() != "INVALID_PANDAS_UDF_PLACEMENT":
                raise
        # Spark cannot mix pandas aggregate UDFs with built-in aggregates, so compute them in a separate pass.
        return materialize(
            by_symbol.agg(*summary_aggs).join(by_symbol.agg(*fit_aggs), "symbol")
        )

    def _try_all(self, splits: Groups) -> DataFrame:
        fitted_models = self._fit_all(_group_complete_windows(splits, "train").rows)

        def compute_mse(trial_no: int, params: Hyperparameters) -> Column:
            prediction = self.model.output(
                F.col("features"), F.col(f"state_{trial_no}"), params
            )
            return F.avg((F.col("scaled") - prediction) ** 2)

        losses = F.array(
            *(compute_mse(i, params) for i, params in enumerate(self.settings))
        ).alias("losses")
        eval_df = join_models(
            _group_complete_windows(splits, "eval"), fitted_models.drop(*SCALER_COLUMNS)
        )
        metrics_df = eval_df.groupBy("symbol").agg(
            F.count("*").alias("eval_windows"), losses
        )
        results_df = fitted_models.join(metrics_df, "symbol", "left").fillna(
            {"eval_windows": 0}
        )
        trials = (
            F.struct(
                F.lit(trial_no).alias("trial_no"),
                F.lit(params).alias("params"),
                F.col(f"state_{trial_no}").alias("state"),
                F.col("losses")[trial_no].alias("eval_mse"),
            )
            for trial_no, params in enumerate(self.trials())
        )
        return results_df.select(
            "symbol",
            *SCALER_COLUMNS,
            "train_windows",
            "eval_windows",
            F.inline(F.array(*trials)),
        )

    @staticmethod
    def _of_own_trial(values: Sequence[Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("trial_no") == trial_no, value)
                for trial_no, value in enumerate(values)
            )
        )


@dataclass(frozen=True)
class PooledSearch:
    """Tunes one MLlib regressor across all symbols. Each trial overrides estimator parameters and saves its model.

    Defaults to the first parameter set if there are no eval windows.
    """

    estimator: Estimator
    settings: Sequence[Hyperparameters]

    def trials(self) -> list[str]:
        return _serialize_params(self.settings)

    def try_all(self, run: Run, splits: Groups) -> DataFrame:
        """Run all trials and return one ``POOLED_TRIAL_SCHEMA`` row each, or no rows if there are no train windows."""
        windows = _group_complete_windows(splits, "train", "eval").rows
        train_count, eval_count = windows.agg(*_window_counts()).first()
        losses = []
        for trial_no in range(len(self.settings) if train_count else 0):
            forecaster = self._forecaster(trial_no)
            model_table = run.table(f"model_{trial_no}")
            if not model_table.exists():
                forecaster.fit(splits.rows.where(in_split("train")), model_table)
            predictions = forecaster.forecast(
                windows.where(in_split("eval")), model_table
            )
            losses.append(
                predictions.agg(
                    mean_squared_error(F.col("scaled"), F.col("output"))
                ).first()[0]
            )
        best_trial_no = losses.index(min(losses)) if losses and eval_count else 0
        rows = [
            (trial_no, params, train_count, eval_count, loss, trial_no == best_trial_no)
            for trial_no, (params, loss) in enumerate(zip(self.trials(), losses))
        ]
        return create_small_dataframe(run.spark, rows, POOLED_TRIAL_SCHEMA)

    def fit(self, run: Run, splits: Groups) -> DataFrame:
        best_trial = (
            run.step("trials", lambda: self.try_all(run, splits))
            .where("is_best")
            .first()
        )
        model_columns = {
            "params": F.lit(best_trial and best_trial.params).cast("string"),
            "state": F.lit(
                best_trial and run.table(f"model_{best_trial.trial_no}").folders()[0]
            ).cast("string"),
            "eval_mse": F.lit(best_trial and best_trial.val_mse).cast("double"),
        }
        counts = (
            _group_complete_windows(splits, "train", "eval")
            .rows.groupBy("symbol", *SCALER_COLUMNS)
            .agg(*_window_counts())
        )
        return counts.where(F.col("train_windows") > 0).withColumns(model_columns)

    def forecast(self, run: Run, windows: DataFrame) -> DataFrame:
        best_trial = run.table("trials").read().where("is_best").first()
        if best_trial is None:
            return windows.withColumn("output", F.lit(None).cast("double"))
        return self._forecaster(best_trial.trial_no).forecast(
            windows, run.table(f"model_{best_trial.trial_no}")
        )

    def _forecaster(self, trial_no: int) -> EstimatorForecaster:
        param_map = {
            self.estimator.getParam(name): value
            for name, value in self.settings[trial_no].items()
        }
        return EstimatorForecaster(self.estimator.copy(param_map))
