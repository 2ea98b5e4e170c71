"""Model registry for linear models and their scalers, with promotion from trained to staging to production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.times import to_utc_ntz
from barcast.operators.groups import Groups
from barcast.operators.reshape import last_per_key
from barcast.sinks.scratch import materialize
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table

PARAMETER_COLUMNS = (*SCALER_COLUMNS, "intercept", "weights")

_KEY_COLUMNS = ("symbol", "model_id")
_RECENCY_COLUMNS = ("stored_at", "model_id")


def outperforms_production(new_mse: Column, production_mse: Column) -> Column:
    """Return whether a tested model qualifies for staging: the production MSE is strictly greater or null."""
    return new_mse.isNotNull() & F.coalesce(production_mse > new_mse, F.lit(True))


def compare_with_production(fitted_models: DataFrame) -> DataFrame:
    """Return the models that have a test MSE, flagging as ``staged`` those that outperform production."""
    evaluated_df = fitted_models.withColumnsRenamed(
        {"test_mse": "new_mse", "rival_mse": "production_mse"}
    )
    should_stage = outperforms_production(F.col("new_mse"), F.col("production_mse"))
    return evaluated_df.where(F.col("new_mse").isNotNull()).withColumn(
        "staged", should_stage
    )


class ModelRegistry:
    """The ``model_store`` input table, merged with the models and stage transitions recorded in a workspace.

    The input table is read-only. Changes go to an append-only log in the workspace, where each model's latest
    revision takes precedence. Multiple jobs may add and release models concurrently.
    """

    def __init__(self, workspace: Workspace, data_dir: str) -> None:
        self._spark = workspace.spark
        self._data_dir = data_dir
        self._log = workspace.ledger("model_registry")

    def models(self) -> DataFrame:
        """Return the latest revision of every model, using the ``model_store`` schema."""
        revisions = self._revisions()
        return (
            last_per_key(revisions, _KEY_COLUMNS, ["revision"])
            if self._log.exists()
            else revisions
        ).drop("revision")

    def latest(self, stage: str, *columns: str) -> DataFrame:
        """Return each symbol's latest model in ``stage``. ``columns`` defaults to the model ID and all parameters."""
        columns = columns or ("model_id", *PARAMETER_COLUMNS)
        required_columns = dict.fromkeys(["symbol", *_RECENCY_COLUMNS, *columns])
        candidates = (
            self.models().where(F.col("stage") == stage).select(*required_columns)
        )
        return last_per_key(candidates, ["symbol"], _RECENCY_COLUMNS).select(
            "symbol", *columns
        )

    def add(self, models: DataFrame, stage: str | Column, origin: str | Column) -> None:
        """Register rows with ``symbol`` and ``PARAMETER_COLUMNS`` as new models, leaving existing ones unchanged.

        ``origin`` identifies their source, such as a run. Model IDs derive from it, so the call is idempotent.
        New models always get the latest timestamp, even if clock skew dated an earlier model in the future.
        """
        next_timestamp = F.timestamp_add("MICROSECOND", F.lit(1), F.max("stored_at"))
        stored_at = F.greatest(
            to_utc_ntz(F.current_timestamp()),
            self._revisions().select(next_timestamp).scalar(),
        )
        new_models = models.withColumn("stage", F.lit(stage)).select(
            F.shiftrightunsigned(F.xxhash64("symbol", "stage", F.lit(origin)), 1).alias(
                "model_id"
            ),
            "symbol",
            "stage",
            stored_at.alias("stored_at"),
            *PARAMETER_COLUMNS,
        )
        self._append(self._log.unseen(new_models, _KEY_COLUMNS))

    def add_tested(
        self, models: DataFrame, origin: str | Column, stage: str = "trained"
    ) -> None:
        """Register ``models`` under ``stage``, and also copy to staging those whose ``staged`` column is true."""
        stages = F.when(F.col("staged"), F.lit([stage, "staging"])).otherwise(
            F.lit([stage])
        )
        self.add(models, F.explode(stages), origin)

    def release(self) -> DataFrame:
        """Promote the latest of each symbol's staging and production models to production, and archive the others.

        Returns all models with their ``old_stage``. The changes are committed atomically as one version, so an
        interrupted job leaves either the old or the new production models in place.
        """
        is_active = F.col("stage").isin("staging", "production")
        recency = F.struct(*_RECENCY_COLUMNS)
        with_latest = (
            Groups.of(self.models(), ["symbol"])
            .with_aggregates(newest=F.max(F.when(is_active, recency)))
            .rows
        )
        new_stage = F.when(recency == F.col("newest"), "production").otherwise(
            "archived"
        )
        updates = {
            "stage": F.when(is_active, new_stage).otherwise(F.col("stage")),
            "old_stage": F.col("stage"),
        }
        models = materialize(with_latest.withColumns(updates).drop("newest"))
        self._append(
            models.where(F.col("stage") != F.col("old_stage")).drop("old_stage")
        )
        return models

    def _revisions(self) -> DataFrame:
        input_models = read_table(
            self._spark, self._data_dir, "model_store"
        ).withColumn("revision", F.lit(0))
        return (
            input_models.unionByName(self._log.read())
            if self._log.exists()
            else input_models
        )

    def _append(self, models: DataFrame) -> None:
        self._log.append(
            models.withColumn("revision", F.lit(self._log.new_revision()).cast("long"))
        )
