"""Pluggable forecasters trained on windows pooled across all symbols."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.linear import scaled_forecast
from barcast.models.moments import LinearModel, compute_pooled_moments
from barcast.models.network_fitting import (
    Learner,
    Schedule,
    Settings,
    WindowStore,
    train_by_epoch,
)
from barcast.models.network_tables import (
    network_from_table,
    network_output,
    network_to_table,
)
from barcast.models.regressors import Regressor, SmoothingRidge
from barcast.operators.groups import Groups
from barcast.operators.windows import complete_examples
from barcast.session import create_small_dataframe
from barcast.sinks.tables import VersionedTable


class Forecaster(Protocol):
    def parameters(self) -> dict[str, object]:
        """Return the model parameters to log for a run."""

    def fit(self, train_df: DataFrame, model_table: VersionedTable) -> None:
        """Fit and save the model. The preprocessed training split must contain at least one window."""

    def forecast(self, windows_df: DataFrame, model_table: VersionedTable) -> DataFrame:
        """Load the saved model and add an ``output`` column of predictions from the scaled ``features``."""


def linear_model_to_df(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Convert a pooled linear model to a single-row DataFrame."""
    return create_small_dataframe(
        spark, [model], "intercept double, weights array<double>"
    )


@dataclass(frozen=True)
class MomentForecaster:
    """Linear forecaster fitted from second moments in a single pass."""

    regressor: Regressor = SmoothingRidge()

    def parameters(self) -> dict[str, object]:
        return {"model": type(self.regressor).__name__, **vars(self.regressor)}

    def fit(self, train_df: DataFrame, model_table: VersionedTable) -> None:
        moments = compute_pooled_moments(Groups(("split_name", "symbol"), train_df))
        model_table.write(
            linear_model_to_df(model_table.spark, self.regressor.fit(moments["train"]))
        )

    def forecast(self, windows_df: DataFrame, model_table: VersionedTable) -> DataFrame:
        model_cols = {
            name: F.lit(value)
            for name, value in model_table.read().first().asDict().items()
        }
        return (
            windows_df.withColumns(model_cols)
            .withColumn("output", scaled_forecast())
            .drop(*model_cols)
        )


@dataclass(frozen=True)
class NetworkForecaster:
    """LSTM forecaster trained for one epoch."""

    settings: Settings = Settings()
    schedule: Schedule = Schedule()

    def parameters(self) -> dict[str, object]:
        return {"model": "LSTM", **vars(self.settings), **vars(self.schedule)}

    def fit(self, train_df: DataFrame, model_table: VersionedTable) -> None:
        windows = WindowStore.by_split(train_df, self.schedule)["train"]
        learner = next(train_by_epoch(Learner.start(self.settings), windows))
        model_table.write(network_to_table(model_table.spark, learner.network))

    def forecast(self, windows_df: DataFrame, model_table: VersionedTable) -> DataFrame:
        network = network_from_table(model_table.read())
        return windows_df.withColumn(
            "output", network_output(network, F.col("features"))
        )


@dataclass(frozen=True)
class EstimatorForecaster:
    """Adapter for any MLlib regressor that reads the ``features`` and ``label`` columns and writes ``prediction``."""

    estimator: Estimator

    def parameters(self) -> dict[str, object]:
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return {"model": type(self.estimator).__name__, **params}

    def fit(self, train_df: DataFrame, model_table: VersionedTable) -> None:
        examples_df = complete_examples(train_df, ["symbol"], "scaled").select(
            array_to_vector("features").alias("features"),
            F.col("scaled").alias("label"),
        )
        model = Pipeline(stages=[self.estimator]).fit(examples_df)
        with model_table.new_version(examples_df.schema, "mllib") as model_dir:
            model.save(model_dir)

    def forecast(self, windows_df: DataFrame, model_table: VersionedTable) -> DataFrame:
        model = PipelineModel.load(model_table.folders()[-1])
        predictions_df = model.transform(
            windows_df.withColumn("features", array_to_vector("features"))
        )
        return predictions_df.withColumnRenamed("prediction", "output")


def _build_tuned_ridge(best_params_table: VersionedTable) -> Forecaster:
    best_trial = (
        best_params_table.read().first() if best_params_table.exists() else None
    )
    return (
        MomentForecaster(SmoothingRidge(**json.loads(best_trial.params)))
        if best_trial
        else MomentForecaster()
    )


def resolve_forecaster(
    model: str | Estimator | Forecaster, best_params_table: VersionedTable
) -> Forecaster:
    """Build a forecaster from a built-in model name or an MLlib estimator. Return a forecaster unchanged.

    The ``ridge`` model uses tuned hyperparameters from ``best_params_table`` if available.
    """
    if isinstance(model, Estimator):
        return EstimatorForecaster(model)
    if not isinstance(model, str):
        return model
    factories = {
        "ridge": lambda: _build_tuned_ridge(best_params_table),
        "network": NetworkForecaster,
        "linear": lambda: EstimatorForecaster(
            LinearRegression(regParam=1e-6, solver="normal")
        ),
        "gbt": lambda: EstimatorForecaster(GBTRegressor(seed=0)),
        "forest": lambda: EstimatorForecaster(RandomForestRegressor(seed=0)),
    }
    if model not in factories:
        raise ValueError(
            f"unknown kind of model {model!r}; choose from {', '.join(factories)}"
        )
    return factories[model]()
