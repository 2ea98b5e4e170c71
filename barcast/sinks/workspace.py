"""The job output directory and the runs that store their step outputs and logs in it."""

from __future__ import annotations

import json
import posixpath
import secrets
import time
import traceback
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barcast import filesystem
from barcast.sinks.scratch import new_scratch_path
from barcast.sinks.tables import (
    UpsertTable,
    AppendOnlyTable,
    MergeOnReadTable,
    PartitionedTable,
    VersionedTable,
)
from barcast.sources.schemas import SCHEMAS

_LOG_FOLDER = "logs"
_PARAMETERS_FILE = "parameters.json"


def new_run_id() -> int:
    """Generate a run id from the current time in microseconds, so ids sort chronologically."""
    return time.time_ns() // 1000


class Workspace:
    """A directory of named output tables. ``out_dir`` defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = out_dir or new_scratch_path(spark)

    def path(self, *segments: str) -> str:
        return posixpath.join(self.folder, *segments)

    def within(self, name: str) -> Workspace:
        """Return a workspace rooted at the subdirectory ``name``."""
        return Workspace(self.spark, self.path(name))

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def ledger(self, name: str, time: str | None = None) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name), time)

    def merged(
        self,
        name: str,
        combine: Callable[[DataFrame], DataFrame],
        time: str | None = None,
    ) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, self.path(name), combine, time)

    def keyed(self, name: str, key_columns: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), key_columns)

    def partitioned(self, name: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), partition_column)

    def run(self, job: str, run_id: int | None = None) -> Run:
        """Create a new run of ``job``, or resume an existing one by ``run_id``."""
        return Run(self, job, new_run_id() if run_id is None else run_id)

    def has_log(self) -> bool:
        return bool(filesystem.glob(self.spark, self.path(_LOG_FOLDER)))

    def read_log(self) -> DataFrame:
        """Read the logs of all runs in this workspace, using the schema of the ``run_log`` input table."""
        reader = self.spark.read.schema(SCHEMAS["run_log"]).option(
            "recursiveFileLookup", True
        )
        return reader.json(self.path(_LOG_FOLDER))


class Run(Workspace):
    """A single job run. Its tables are stored under ``<job>/run-<id>``, isolated from other runs."""

    def __init__(self, parent: Workspace, job: str, run_id: int) -> None:
        super().__init__(parent.spark, parent.path(job, f"run-{run_id}"))
        self.run_id = run_id
        self._log_folder = parent.path(_LOG_FOLDER, f"run-{run_id}")
        self._attempts: dict[str, int] = {}

    def fix_parameters(self, **parameters: object) -> None:
        """Persist and log the run's parameters. Raise if it is resumed with different ones, which would mix results."""
        path = self.path(_PARAMETERS_FILE)
        params_json = json.dumps(parameters, sort_keys=True, default=str)
        if not filesystem.is_file(self.spark, path):
            self.log("parameters", **parameters)
            filesystem.write_text(self.spark, path, params_json)
        elif (saved_json := filesystem.read_text(self.spark, path)) != params_json:
            raise ValueError(
                f"run {self.run_id} was started with other parameters: {saved_json}"
            )

    def require_parameters(self, **parameters: object) -> None:
        """Raise ``ValueError`` if the run was started with different values for these parameters."""
        saved_params = json.loads(
            filesystem.read_text(self.spark, self.path(_PARAMETERS_FILE))
        )
        if mismatches := {
            name: saved_params.get(name)
            for name, value in parameters.items()
            if saved_params.get(name) != value
        }:
            raise ValueError(
                f"run {self.run_id} was started with other parameters: {mismatches}"
            )

    def log(self, step: str, **entries: object) -> None:
        """Append parameters or metrics of ``step`` to the run log."""
        self._log(step, "entries", entries)

    @contextmanager
    def attempt(self, step: str, **parameters: object) -> Iterator[None]:
        """Log the start, ``parameters`` and outcome of the enclosed block. Exceptions are re-raised."""
        self._attempts[step] = (
            len(filesystem.glob(self.spark, f"{self._log_folder}/{step}.start.*")) + 1
        )
        self._log(step, "start", {"status": "started", **parameters})
        try:
            yield
        except Exception as error:
            self.log(
                step,
                status="failed",
                error=f"{type(error).__name__}: {error}\n{traceback.format_exc()}",
            )
            raise
        self.log(step, status="succeeded")

    def step(
        self,
        name: str,
        build: Callable[[], DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        parameters: Mapping[str, object] | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return this run's table ``name``, building and writing it unless an earlier attempt already committed it.

        ``metrics`` are aggregates over the table, observed during the write and logged with the row count.
        """
        table = self.table(name)
        if table.exists():
            return table.read()
        with self.attempt(name, **(parameters or {})):
            metric_exprs = {"rows": F.count("*"), **(metrics or {})}
            observation = Observation()
            observed_df = build().observe(
                observation, *(expr.alias(key) for key, expr in metric_exprs.items())
            )
            written_df = table.write(
                observed_df, file_format=file_format, partition_by=partition_by
            )
            self.log(name, **observation.get)
        return written_df

    def _log(self, step: str, log_type: str, entries: dict[str, object]) -> None:
        common_fields = {
            "run_id": self.run_id,
            "step_name": step,
            "attempt": self._attempts.get(step, 1),
            "logged_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        }
        records = [
            {
                "entry_id": secrets.randbits(63),
                "entry_key": key,
                "entry_value": None if value is None else str(value),
                **common_fields,
            }
            for key, value in entries.items()
        ]
        path = f"{self._log_folder}/{step}.{log_type}.{secrets.token_hex(8)}.json"
        filesystem.write_text(self.spark, path, "\n".join(map(json.dumps, records)))
