"""Helpers for running streams as micro-batches with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import filesystem
from barcast.constants import POLL_SECONDS
from barcast.sinks.workspace import Workspace
from barcast.sources.folders import list_folder, read_files

# A batch's file paths are collected to the driver, so a larger backlog is split into several batches.
_MAX_FILES_PER_BATCH = 100_000

ApplyBatch = Callable[[DataFrame, str], object]


def run_stream(
    stream: DataFrame, workspace: Workspace, apply_batch: ApplyBatch, continuous: bool
) -> None:
    """Call ``apply_batch`` with each micro-batch and its label, checkpointing progress in ``workspace``.

    On restart, Spark replays the unfinished batch with the same rows and label. Processing is therefore
    exactly-once as long as every write carries the label and any state the batch reads is written last.
    """
    checkpoint_dir = workspace.path("progress")
    trigger = (
        {"processingTime": f"{POLL_SECONDS} seconds"}
        if continuous
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: apply_batch(batch, f"batch-{batch_id}")
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not filesystem.glob(workspace.spark, f"{checkpoint_dir}/offsets/[0-9]*"):
        # No data has ever arrived. Apply an empty batch so the job's tables are still created.
        apply_batch(workspace.spark.createDataFrame([], stream.schema), "empty")


def run_in_arrival_order(
    stream: DataFrame,
    workspace: Workspace,
    apply_batch: ApplyBatch,
    continuous: bool,
    files_per_batch: int | None,
) -> None:
    """Run a stream like :func:`run_stream`, with batches ordered by ``received_at``.

    Rows may be in any order across files, so all pending files are read at once and then range-partitioned by time
    into batches roughly the size of ``files_per_batch`` files.
    """
    spark = workspace.spark

    def get_batch_count(backlog: DataFrame, label: str) -> int:
        # Save the count so that a restart with a different batch size replays the same batches.
        path = workspace.path("batch_counts", label)
        if not filesystem.is_file(spark, path):
            count = (
                math.ceil(backlog.select("_file").distinct().count() / files_per_batch)
                if files_per_batch
                else 1
            )
            filesystem.write_text(spark, path, str(count))
        return int(filesystem.read_text(spark, path))

    def apply_backlog(backlog: DataFrame, label: str) -> None:
        df = backlog.drop("_file")
        batch_count = get_batch_count(backlog, label)
        if batch_count <= 1:
            apply_batch(df, label)
            return
        partitioned = df.repartitionByRange(batch_count, "received_at").withColumn(
            "batch_no", F.spark_partition_id()
        )
        materialized = workspace.table("backlog").write(
            partitioned, label, partition_by=["batch_no"]
        )
        for batch_no in range(batch_count):
            apply_batch(
                materialized.where(F.col("batch_no") == batch_no).drop("batch_no"),
                f"{label}-{batch_no}",
            )

    run_stream(
        stream.withColumn("_file", F.input_file_name()),
        workspace,
        apply_backlog,
        continuous,
    )


def watch_folder(
    folder: str,
    workspace: Workspace,
    apply_batch: ApplyBatch,
    continuous: bool,
    files_per_batch: int | None,
) -> None:
    """Process new files in ``folder`` like :func:`run_stream`, oldest first, using the ``landed_files`` schema.

    Spark's file source reads each path only once. Here a file is identified by its path, modification time and size,
    so an overwritten file is loaded again. Each batch's files are first copied to the ``inbox`` table so that a
    restart sees the same content.
    """
    spark = workspace.spark
    inbox = workspace.table("inbox")
    loaded_files = workspace.ledger("loaded_files")
    batch_size = files_per_batch or _MAX_FILES_PER_BATCH

    def load_next_batch() -> bool:
        """Load the next batch and return whether more files may be pending."""
        label = f"files-{loaded_files.version}"
        may_have_more = True
        if not inbox.has(label):
            pending_files = loaded_files.unseen(
                list_folder(spark, folder), ["file_id"]
            ).orderBy("landed_at", "path")
            paths = [row.path for row in pending_files.take(batch_size)]
            if not paths and loaded_files.exists():
                return False
            inbox.write(read_files(spark, paths), label)
            may_have_more = len(paths) == batch_size
        files = inbox.read()
        apply_batch(files, label)
        loaded_files.append(files.select("file_id"))
        return may_have_more

    def drain_backlog(*_: object) -> None:
        while load_next_batch():
            pass

    drain_backlog()
    if continuous:
        # The rate stream is only a timer, so the job can be monitored and stopped like any other streaming query.
        run_stream(
            spark.readStream.load(format="rate", numPartitions=1),
            workspace.within("clock"),
            drain_backlog,
            continuous,
        )
