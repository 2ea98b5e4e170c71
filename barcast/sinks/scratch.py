"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="barcast-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{_local_folder().name}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"barcast-{spark.sparkContext.applicationId}"
    return posixpath.join(shared_folder(spark), app_dir, uuid.uuid4().hex)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate lineage and get a stable snapshot."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
