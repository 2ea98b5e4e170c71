"""Jobs that train, tune and backtest linear and pluggable forecasters on the price history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import HISTORY_END, HISTORY_START
from barcast.functions.scaling import SCALER_COLUMNS, span, unscale
from barcast.functions.splits import in_split
from barcast.models.early_stopping import PATIENCE, train_until_stale
from barcast.models.forecasters import (
    Forecaster,
    resolve_forecaster,
    linear_model_to_df,
)
from barcast.models.moments import (
    Moments,
    compute_pooled_moments,
    compute_series_moments,
)
from barcast.models.per_series import backtest_per_series, fit_per_series
from barcast.models.registry import ModelRegistry
from barcast.models.regressors import (
    SEARCH_SPACE,
    Ridge,
    SmoothingRidge,
    gradient_descent,
    params_to_json,
)
from barcast.models.searches import POOLED_TRIAL_SCHEMA, PooledSearch, Hyperparameters
from barcast.operators.bars import BAR_KEY, price_series
from barcast.operators.preparation import prepare_splits, scalers_with_windows
from barcast.operators.series import Series
from barcast.operators.windows import complete_examples
from barcast.plans.steps import (
    history_series,
    read_history,
    store_scalers,
    store_grouped_splits,
    store_splits,
)
from barcast.session import create_small_dataframe
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table

_EPOCH_COLUMNS = "epoch int, train_mse double, eval_mse double, is_best boolean"


def _pooled_train_eval_moments(
    history: Series,
) -> tuple[Moments | None, Moments | None]:
    moments = compute_pooled_moments(
        prepare_splits(history).where(in_split("train", "eval"))
    )
    return moments.get("train"), moments.get("eval")


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    estimator: Estimator | None = None,
    settings: Sequence[Hyperparameters] | None = None,
) -> DataFrame:
    """Fit a pooled forecaster on the train split with 30 hyperparameter sets and flag the lowest eval error.

    All trials share one pass over the data. ``pooled_forecaster`` in the same ``out_dir`` uses the best parameters.

    If an MLlib ``estimator`` is given, search ``settings`` instead, where each entry sets a subset of its parameters.
    The run then saves every trial's model and writes the best trial to the ``best_estimator_parameters`` table.
    """
    workspace = Workspace(spark, out_dir)
    run = workspace.run("hyperparameter_search", run_id)
    if estimator is not None:
        search = PooledSearch(estimator, settings or [{}])
        run.fix_parameters(
            start_date=start,
            end_date=end,
            model=type(estimator).__name__,
            trials=search.trials(),
        )
        splits = store_grouped_splits(run, read_history(spark, data_dir, start, end))
        trials = run.step(
            "trials",
            lambda: search.try_all(run, splits).where(F.col("eval_windows") > 0),
        )
        workspace.table("best_estimator_parameters").write(
            trials.where("is_best"), label=f"run-{run.run_id}"
        )
        return trials

    run.fix_parameters(start_date=start, end_date=end, trials=len(SEARCH_SPACE))

    def run_trials() -> DataFrame:
        train_moments, eval_moments = _pooled_train_eval_moments(
            history_series(spark, data_dir, start, end)
        )
        if not (train_moments and eval_moments):
            return create_small_dataframe(spark, [], POOLED_TRIAL_SCHEMA)
        losses = [
            eval_moments.mse(regressor.fit(train_moments)) for regressor in SEARCH_SPACE
        ]
        best_index = losses.index(min(losses))
        rows = [
            (
                i,
                params_to_json(regressor),
                train_moments.count,
                eval_moments.count,
                losses[i],
                i == best_index,
            )
            for i, regressor in enumerate(SEARCH_SPACE)
        ]
        return create_small_dataframe(spark, rows, POOLED_TRIAL_SCHEMA)

    trials = run.step("trials", run_trials)
    workspace.table("best_parameters").write(
        trials.where("is_best"), label=f"run-{run.run_id}"
    )
    return trials


def epoch_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    learning_rate: float = 0.01,
    max_epochs: int = 45,
    patience: int = PATIENCE,
) -> DataFrame:
    """Train a pooled linear forecaster by gradient descent with early stopping; return its learning curve.

    The exact full-batch gradient is computed from the windows' moments, so the data is read once, not per epoch.
    """
    run = Workspace(spark, out_dir).run("epoch_training", run_id)
    run.fix_parameters(
        start_date=start,
        end_date=end,
        learning_rate=learning_rate,
        max_epochs=max_epochs,
        patience=patience,
    )

    def train_model() -> DataFrame:
        train_moments, eval_moments = _pooled_train_eval_moments(
            history_series(spark, data_dir, start, end)
        )
        if not (train_moments and eval_moments):
            return create_small_dataframe(spark, [], _EPOCH_COLUMNS)
        models = gradient_descent(train_moments, learning_rate)
        epochs, best_epoch = train_until_stale(
            models, eval_moments.mse, max_epochs, patience
        )
        run.table("model").write(linear_model_to_df(spark, best_epoch.model))
        rows = [
            (
                epoch.number,
                train_moments.mse(epoch.model),
                epoch.eval_mse,
                epoch is best_epoch,
            )
            for epoch in epochs
        ]
        run.log(
            "epochs", **{f"train_mse_{epoch_no}": loss for epoch_no, loss, _, _ in rows}
        )
        run.log(
            "epochs", **{f"eval_mse_{epoch_no}": loss for epoch_no, _, loss, _ in rows}
        )
        return create_small_dataframe(spark, rows, _EPOCH_COLUMNS)

    return run.step("epochs", train_model)


def pooled_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    kind: str | Estimator | Forecaster = "ridge",
) -> DataFrame:
    """Train one model on the train windows of all symbols, save and reload it, and forecast every test price.

    ``kind`` is ridge, network, linear, gbt or forest, any MLlib regressor, or a custom ``Forecaster``.
    """
    workspace = Workspace(spark, out_dir)
    forecaster = resolve_forecaster(kind, workspace.table("best_parameters"))
    run = workspace.run("pooled_forecaster", run_id)
    run.fix_parameters(start_date=start, end_date=end, **forecaster.parameters())
    splits = store_splits(run, read_history(spark, data_dir, start, end))
    store_scalers(run, splits)

    model_table = run.table("model")
    train_split = splits.where(in_split("train"))
    if not model_table.exists() and not scalers_with_windows(train_split).isEmpty():
        with run.attempt("model"):
            forecaster.fit(train_split, model_table)

    def forecast_test_split() -> DataFrame:
        windows = complete_examples(
            splits.where(in_split("test")), ["symbol"], "scaled", balanced=True
        )
        if model_table.exists():
            predictions = forecaster.forecast(windows, model_table)
        else:
            predictions = windows.where(F.lit(False)).withColumn(
                "output", F.lit(None).cast("double")
            )
        return predictions.select(
            "bar_id",
            *BAR_KEY,
            F.col("price").alias("actual"),
            unscale(F.col("output")).alias("forecast"),
        )

    return run.step("forecasts", forecast_test_split)


def per_symbol_ridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a ridge regression per symbol, register it as ``trained``, and evaluate it on its test split."""
    workspace = Workspace(spark, out_dir)
    run = workspace.run("per_symbol_ridge", run_id)
    run.fix_parameters(start_date=start, end_date=end, penalty=penalty)

    def fit_models() -> DataFrame:
        splits = prepare_splits(history_series(spark, data_dir, start, end)).where(
            in_split("train", "test")
        )
        fits = fit_per_series(
            compute_series_moments(splits, "scaled", carry=SCALER_COLUMNS),
            ["symbol"],
            [Ridge(penalty)],
        )
        return fits.where(F.col("train_windows") > 0)

    models = run.step("models", fit_models)
    ModelRegistry(workspace, data_dir).add(
        models, "trained", origin=f"ridge run {run.run_id}"
    )
    unscaled_mse = F.col("test_mse") * span() * span()
    return models.select(
        "symbol", "train_windows", "test_windows", unscaled_mse.alias("test_mse")
    )


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of yearly retraining: forecast each year with a model fitted on earlier years."""
    series = price_series(read_table(spark, data_dir, "price_bars")).numbered()
    moments = compute_series_moments(
        series.with_columns(test_year=F.year("bar_time")), "price", tag="test_year"
    )
    return backtest_per_series(moments, ["symbol"], "test_year", SmoothingRidge())
