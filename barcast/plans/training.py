"""Main training pipeline: train models on the price history, evaluate them and promote them to staging."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import HISTORY_END, HISTORY_START
from barcast.functions.linear import scaled_forecast
from barcast.functions.scaling import SCALER_COLUMNS, unscale
from barcast.functions.splits import in_split
from barcast.functions.statistics import mean_squared_error
from barcast.models.registry import ModelRegistry, outperforms_production
from barcast.models.searches import (
    HyperparameterSearch,
    SeriesModel,
    Hyperparameters,
    create_search,
)
from barcast.operators.bars import BAR_KEY
from barcast.operators.charts import box_plot, histogram, history_chart, line_chart
from barcast.operators.forecasting import join_models
from barcast.operators.groups import Groups
from barcast.operators.series import Series
from barcast.operators.uploads import validate_uploads, refusals, upload_windows
from barcast.operators.windows import is_complete, series_windows
from barcast.plans import steps
from barcast.session import cached, run_concurrently
from barcast.sinks.workspace import Run, Workspace
from barcast.sources.uploads import read_uploads

_PRODUCTION_COLUMNS = ("production_intercept", "production_weights")


def training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    symbols: list[str] | None = None,
    charts: bool = False,
    step: Callable[[DataFrame], DataFrame] | None = None,
    model: SeriesModel | Estimator | None = None,
    settings: Sequence[Hyperparameters] | None = None,
) -> DataFrame:
    """Prepare the history, tune and train a forecaster per symbol, and stage those that outperform production.

    Each step writes a table in the run: ``bars``, ``splits``, ``profile``, ``anomalies``, ``models``,
    ``forecasts``, ``verdicts`` and ``staged``. Passing an existing ``run_id`` resumes that run and skips its
    completed steps. ``symbols`` restricts the run to the given symbols. ``charts`` adds the tables ``raw_chart``,
    ``train_chart``, ``train_histogram`` and ``train_boxplot``.

    A custom ``step`` transforms the bars before splitting. A custom ``model`` is either a ``SeriesModel``, fitted per
    symbol, or an MLlib regressor, fitted across all symbols. Each hyperparameter set in ``settings`` becomes a row in
    the ``trials`` table. Promoted linear models are staged in the model registry, and all others in ``staged_models``.
    :func:`score_with_run` supports both.
    """
    workspace = Workspace(spark, out_dir)
    search = create_search(model, settings)
    registry = ModelRegistry(workspace, data_dir)
    run = workspace.run("training", run_id)
    plugin_params = {
        "preparation": _plugin_name(step),
        "model": _plugin_name(model),
        "trials": search.trials(),
    }
    run.fix_parameters(start_date=start, end_date=end, symbols=symbols, **plugin_params)

    def read_bars() -> DataFrame:
        history = steps.read_history(spark, data_dir, start, end)
        return (
            history if symbols is None else history.where(F.col("symbol").isin(symbols))
        )

    def build_profile() -> DataFrame:
        return steps.training_profile(splits.where(in_split("train")), run.run_id)

    def detect_anomalies(baselines: DataFrame) -> DataFrame:
        mismatches = steps.schema_findings(spark, data_dir, steps.TRAINING_SCHEMA)
        return steps.anomaly_findings(
            splits, mismatches, run.run_id, baselines=baselines
        )

    def profile_and_validate() -> None:
        baselines = run.step("profile", build_profile, "json").select(
            "symbol", "statistics.*"
        )
        run.step("anomalies", lambda: detect_anomalies(baselines), "json")

    bars = run.step(
        "bars", read_bars, parameters={"start_date": start, "end_date": end}
    )
    splits = steps.store_grouped_splits(run, step(bars) if step else bars)
    results, _ = run_concurrently(
        spark,
        lambda: _train_and_test(run, splits, search, registry),
        profile_and_validate,
    )
    if charts:
        _store_charts(run, bars, splits.where(in_split("train")))
    run.step("staged", lambda: _stage_models(results, workspace, registry, run.run_id))
    return results.select(
        "symbol",
        "train_windows",
        "eval_windows",
        "test_windows",
        "new_mse",
        "production_mse",
        "staged",
    )


def score_with_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_id: int,
    model: SeriesModel | Estimator | None = None,
    settings: Sequence[Hyperparameters] | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Score every upload with the staged models, linear or not, of a completed :func:`training_run`.

    ``model`` and ``settings`` must match that run. Results are written to the run's ``upload_forecasts`` and
    ``upload_refusals`` tables. Uploads for symbols without a staged model are rejected, and windows with a missing
    value get a null forecast.
    """
    run = Workspace(spark, out_dir).run("training", run_id)
    search = create_search(model, settings)
    run.require_parameters(model=_plugin_name(model), trials=search.trials())
    staged_models = run.table("verdicts").read().where("staged")
    with cached(
        validate_uploads(read_uploads(spark, data_dir, upload_dir), staged_models)
    ) as validated_uploads:
        run.table("upload_refusals").write(refusals(validated_uploads))
        windows = upload_windows(validated_uploads, balanced=True)
        has_all_features = F.forall("features", lambda value: value.isNotNull())
        forecast = unscale(F.col("output")).alias("forecast")
        forecasts = search.forecast(run, windows.where(has_all_features)).select(
            "upload_id", "pos", forecast
        )
        incomplete_windows = windows.where(~has_all_features).select("upload_id", "pos")
        return run.table("upload_forecasts").write(
            forecasts.unionByName(incomplete_windows, allowMissingColumns=True)
        )


def _store_charts(run: Run, bars: DataFrame, train: Groups) -> None:
    scaled = Series.divided(
        train.rows, train.keys, train.large_keys, train.small_rows
    ).in_order("pos")
    run.step("raw_chart", lambda: history_chart(bars))
    run.step(
        "train_chart", lambda: line_chart(scaled, "bar_time", {"scaled": "scaled"})
    )
    run.step("train_histogram", lambda: histogram(train, "price"))
    run.step("train_boxplot", lambda: box_plot(train, "price"))


def _plugin_name(plugin: object) -> str | None:
    return (
        None if plugin is None else getattr(plugin, "__name__", type(plugin).__name__)
    )


def _train_and_test(
    run: Run, splits: Groups, search: HyperparameterSearch, registry: ModelRegistry
) -> DataFrame:
    models = run.step(
        "models",
        lambda: search.fit(run, splits),
        metrics={"mean_eval_mse": F.avg("eval_mse")},
    )
    forecasts = run.step(
        "forecasts", lambda: _test_forecasts(run, splits, search, models, registry)
    )
    return run.step(
        "verdicts",
        lambda: _compare_with_production(models, forecasts),
        metrics={
            "mean_new_mse": F.avg("new_mse"),
            "mean_production_mse": F.avg("production_mse"),
        },
    )


def _test_forecasts(
    run: Run,
    splits: Groups,
    search: HyperparameterSearch,
    models: DataFrame,
    registry: ModelRegistry,
) -> DataFrame:
    """Return the actual test prices with the new and production models' forecasts, both using this run's scaler."""
    champions = registry.latest("production", "intercept", "weights").toDF(
        "symbol", *_PRODUCTION_COLUMNS
    )
    model_pairs = models.drop(*SCALER_COLUMNS).join(champions, "symbol", "left")
    windows = series_windows(splits.where(in_split("test")).together(), "scaled").where(
        is_complete("scaled")
    )
    scoring_df = join_models(windows, model_pairs).withColumn(
        "production_forecast", unscale(scaled_forecast(*_PRODUCTION_COLUMNS))
    )
    actual = F.col("price").alias("actual")
    forecast = unscale(F.col("output")).alias("forecast")
    return search.forecast(run, scoring_df).select(
        "bar_id", *BAR_KEY, actual, forecast, "production_forecast"
    )


def _compare_with_production(models: DataFrame, forecasts: DataFrame) -> DataFrame:
    metrics = forecasts.groupBy("symbol").agg(
        F.count("*").alias("test_windows"),
        mean_squared_error(F.col("actual"), F.col("forecast")).alias("new_mse"),
        mean_squared_error(F.col("actual"), F.col("production_forecast")).alias(
            "production_mse"
        ),
    )
    return models.join(metrics, "symbol").withColumn(
        "staged", outperforms_production(F.col("new_mse"), F.col("production_mse"))
    )


def _stage_models(
    results: DataFrame, workspace: Workspace, registry: ModelRegistry, run_id: int
) -> DataFrame:
    staged_models = results.where("staged")
    if "weights" in results.columns:
        registry.add_tested(results, origin=f"training run {run_id}")
    else:
        metadata = F.lit(run_id).cast("long").alias("run_id"), F.lit("staging").alias(
            "stage"
        )
        records = staged_models.select(
            "symbol",
            *metadata,
            *SCALER_COLUMNS,
            "params",
            F.to_json(F.struct("state")).alias("model"),
        )
        workspace.ledger("staged_models").append(records, label=f"run-{run_id}")
    return staged_models.select("symbol")
