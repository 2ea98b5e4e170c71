"""Run the training job with a custom preprocessing step and model. Also serves as a template for extensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import WINDOW_LENGTH
from barcast.models.searches import Hyperparameters
from barcast.plans.training import training_run
from barcast.sinks.workspace import Workspace

# Ties go to the first candidate, so descending order favors the largest alpha.
ALPHAS = (1.0, 0.75, 0.5, 0.25)


def blank_impossible_opens(bars: DataFrame) -> DataFrame:
    """Replace non-positive open prices with null."""
    return bars.withColumn(
        "open_price", F.when(F.col("open_price") > 0, F.col("open_price"))
    )


class ExponentialSmoothing:
    """Forecasts a window's exponentially smoothed level plus a bias term, the mean training residual."""

    def fit(self, features: Column, label: Column, params: Hyperparameters) -> Column:
        return F.avg(label - self._level(features, params["alpha"]))

    def output(
        self, features: Column, state: Column, params: Hyperparameters
    ) -> Column:
        return self._level(features, params["alpha"]) + state

    def coefficients(self, state: Column, params: Hyperparameters) -> Column:
        alpha = params["alpha"]
        max_lag = WINDOW_LENGTH - 1
        weights = [
            (1 if lag == max_lag else alpha) * (1.0 - alpha) ** lag
            for lag in range(max_lag, -1, -1)
        ]
        return F.struct(state.alias("intercept"), F.lit(weights).alias("weights"))

    @staticmethod
    def _level(features: Column, alpha: float) -> Column:
        # Unroll the recurrence so Spark can use codegen; an ``aggregate`` lambda would be interpreted.
        level = F.get(features, 0)
        for i in range(1, WINDOW_LENGTH):
            level = (1 - alpha) * level + alpha * F.get(features, i)
        return level


def custom_model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Run the training job on positive open prices with exponential smoothing, tuning ``alpha`` per symbol."""
    workspace = Workspace(spark, out_dir)
    run = workspace.run("training", run_id)
    training_run(
        spark,
        data_dir,
        workspace.folder,
        run.run_id,
        step=blank_impossible_opens,
        model=ExponentialSmoothing(),
        settings=[{"alpha": alpha} for alpha in ALPHAS],
    )
    alpha = F.get_json_object("params", "$.alpha").cast("double").alias("alpha")
    count_columns = ("train_windows", "eval_windows", "test_windows")
    return (
        run.table("verdicts")
        .read()
        .select("symbol", *count_columns, alpha, "new_mse", "production_mse", "staged")
    )
