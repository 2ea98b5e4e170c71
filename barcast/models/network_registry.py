"""Model registry for recurrent networks and their scalers, with promotion from staging to production."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.scaling import SCALER_COLUMNS
from barcast.models.registry import ModelRegistry
from barcast.session import create_small_dataframe
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table

# Reserved ID for the initial network from the input table, which is served until another is promoted.
GIVEN_NETWORK_ID = 0

_REGISTRY_SCHEMA = "network_id bigint, stage string, staged_no bigint, layers_path string, scalers_path string"


class StoredNetwork(NamedTuple):
    network_id: int
    layers: DataFrame
    scalers: DataFrame


class NetworkRegistry:
    """Track each network's stage in one row. Layers and scalers are stored alongside as immutable artifacts."""

    def __init__(self, workspace: Workspace, data_dir: str) -> None:
        self._workspace = workspace
        self._data_dir = data_dir
        self._stages = workspace.keyed("network_registry", ["network_id"])

    def exists(self) -> bool:
        """Return whether any network has ever been staged."""
        return self._stages.exists()

    def stages(self) -> DataFrame:
        return self._stages.read()

    def production(self) -> StoredNetwork:
        """Return the production network, defaulting to ``network_layers`` with the production models' scalers."""
        if not self.exists():
            layers_df = read_table(
                self._workspace.spark, self._data_dir, "network_layers"
            )
            scalers_df = ModelRegistry(self._workspace, self._data_dir).latest(
                "production", *SCALER_COLUMNS
            )
            return StoredNetwork(GIVEN_NETWORK_ID, layers_df, scalers_df)
        entry = (
            self.stages()
            .where(F.col("stage") == "production")
            .orderBy(F.desc("staged_no"))
            .first()
        )
        read_parquet = self._workspace.spark.read.parquet
        return StoredNetwork(
            entry.network_id,
            read_parquet(entry.layers_path),
            read_parquet(entry.scalers_path),
        )

    def stage(self, network: StoredNetwork) -> None:
        """Idempotently register a network in staging. Symbols without a scaler inherit their production scaler."""
        if network.network_id == GIVEN_NETWORK_ID:
            raise ValueError(
                f"the id {GIVEN_NETWORK_ID} belongs to the network of the input table"
            )
        production_network = self.production()
        inherited_scalers_df = production_network.scalers.join(
            network.scalers, "symbol", "left_anti"
        )
        rows = (
            []
            if self.exists()
            else [self._store(production_network, "production", staged_no=0)]
        )
        staged_network = network._replace(
            scalers=network.scalers.unionByName(inherited_scalers_df)
        )
        rows.append(self._store(staged_network, "staging", self._stages.new_revision()))
        self._stages.upsert(
            create_small_dataframe(self._workspace.spark, rows, _REGISTRY_SCHEMA),
            f"network-{network.network_id}",
        )

    def release(self) -> None:
        """Promote the latest staged network to production and archive all other staging and production networks.

        Changes are committed atomically as one version, so an interruption leaves exactly one network in production.
        """
        if not self.exists():
            return
        active_df = self.stages().where(F.col("stage").isin("staging", "production"))
        latest_staged = (
            active_df.where(F.col("stage") == "staging")
            .orderBy(F.desc("staged_no"))
            .first()
        )
        if latest_staged is not None:
            new_stage = F.when(
                F.col("network_id") == latest_staged.network_id, "production"
            ).otherwise("archived")
            self._stages.upsert(active_df.withColumn("stage", new_stage))

    def _store(self, network: StoredNetwork, stage: str, staged_no: int) -> tuple:
        network_workspace = self._workspace.within("networks").within(
            f"network-{network.network_id}"
        )
        paths = []
        for name, df in {"layers": network.layers, "scalers": network.scalers}.items():
            network_workspace.table(name).write(df, label="staged")
            paths += network_workspace.table(name).folders()
        return network.network_id, stage, staged_no, *paths
