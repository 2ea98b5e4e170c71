"""Run tracking jobs: latest logged values, step runtime and memory, failure alerts, and best tuning trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.times import epoch_micros
from barcast.operators.broadcast import filter_by_batch_keys
from barcast.operators.groups import Groups, Quartiles
from barcast.operators.reshape import last_per_key
from barcast.session import cached
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table

_TRACKED_KEY = ("run_id", "step_name", "entry_key")
_ENTRY_ORDER = ("attempt", "logged_at", "entry_id")


def _read_log_entries(workspace: Workspace, data_dir: str) -> DataFrame:
    """Read the ``run_log`` table and union it with the workspace's run log, if there is one."""
    entries = read_table(workspace.spark, data_dir, "run_log")
    return entries.unionByName(workspace.read_log()) if workspace.has_log() else entries


def _has_key(key: str) -> Column:
    return F.col("entry_key") == key


def _last_entry(condition: Column, value: Column) -> Column:
    """Return an aggregate of the attempt, timestamp and ``value`` of the latest entry matching ``condition``."""
    return F.max(F.when(condition, F.struct(*_ENTRY_ORDER, value.alias("value"))))


def run_log_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest logged value for each run, step and key into the tracking table.

    Deduplicated entries are stored, and only keys with new entries are recomputed and written. This handles
    late-arriving, out-of-order and duplicate entries.
    """
    workspace = Workspace(spark, out_dir)
    history = workspace.ledger("run_entries", time="logged_at")
    tracking = workspace.keyed("run_tracking", _TRACKED_KEY)
    with cached(
        history.unseen(_read_log_entries(workspace, data_dir), ["entry_id"]).distinct()
    ) as batch:
        entries = (
            batch.unionByName(filter_by_batch_keys(history.read(), batch, _TRACKED_KEY))
            if history.exists()
            else batch
        )
        tracking.upsert(
            last_per_key(entries, _TRACKED_KEY, _ENTRY_ORDER, entry_count=F.count("*"))
        )
        # Append the entries last, so that a retry after an interruption still treats them as new and reprocesses them.
        history.append(batch)
    return tracking.read().select(
        *_TRACKED_KEY, "entry_value", "attempt", "logged_at", "entry_count"
    )


def step_runtime_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each step's attempt, success and failure counts, runtime statistics and peak memory."""
    entries = _read_log_entries(Workspace(spark, out_dir), data_dir)
    value = F.col("entry_value")
    is_memory = _has_key("memory_mb") & value.rlike(r"\A[0-9]{1,18}\z")
    attempts = entries.groupBy("run_id", "step_name", "attempt").agg(
        F.min(
            F.when(_has_key("status") & (value == "started"), F.col("logged_at"))
        ).alias("started_at"),
        _last_entry(
            _has_key("status") & value.isin("succeeded", "failed"), value
        ).alias("outcome"),
        F.max(F.when(is_memory, value.try_cast("long"))).alias("memory_mb"),
    )
    duration_micros = epoch_micros(F.col("outcome.logged_at")) - epoch_micros(
        F.col("started_at")
    )
    durations = attempts.withColumn(
        "seconds", F.when(duration_micros >= 0, duration_micros / 1e6)
    )
    report = Groups.of(durations, ["step_name"], census=entries).aggregate(
        attempt_count=F.count("*"),
        succeeded_count=F.count_if(F.col("outcome.value") == "succeeded"),
        failed_count=F.count_if(F.col("outcome.value") == "failed"),
        mean_seconds=F.avg("seconds"),
        median_seconds=Quartiles(F.col("seconds")),
        max_seconds=F.max("seconds"),
        peak_memory_mb=F.max("memory_mb"),
    )
    return report.withColumn("median_seconds", F.col("median_seconds")[1])


def failed_step_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every run step whose latest attempt failed, and append new failures to the alert outbox."""
    workspace = Workspace(spark, out_dir)
    value = F.col("entry_value")
    steps = (
        _read_log_entries(workspace, data_dir)
        .groupBy("run_id", "step_name")
        .agg(
            F.max("attempt").alias("last_attempt"),
            _last_entry(_has_key("status"), value).alias("status"),
            _last_entry(_has_key("error"), F.substring_index(value, "\n", 1)).alias(
                "error"
            ),
        )
    )
    attempt = F.col("last_attempt")
    failures = (
        steps.where(
            (F.col("status.attempt") == attempt) & (F.col("status.value") == "failed")
        )
        .join(read_table(spark, data_dir, "train_requests"), "run_id", "left")
        .select(
            "run_id",
            "step_name",
            attempt.alias("attempt"),
            F.col("status.logged_at").alias("failed_at"),
            F.when(F.col("error.attempt") == attempt, F.col("error.value")).alias(
                "error_line"
            ),
            "symbol",
        )
    )
    failed_steps = workspace.table("failed_steps").write(failures)
    workspace.ledger("step_alert_outbox").append_new(
        failed_steps, ["run_id", "step_name", "attempt"]
    )
    return failed_steps


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's completed trial with the lowest validation loss, breaking ties by lowest trial id."""
    is_usable = (F.col("trial_state") == "complete") & F.col("val_loss").isNotNull()
    return (
        read_table(spark, data_dir, "tuning_trials")
        .groupBy("run_id")
        .agg(
            F.min(F.when(is_usable, F.struct("val_loss", "trial_id", "params"))).alias(
                "best"
            ),
            F.count("*").alias("trial_count"),
            F.count_if(is_usable).alias("usable_count"),
        )
        .where(F.col("usable_count") > 0)
        .select(
            "run_id",
            "best.trial_id",
            "best.val_loss",
            "best.params.*",
            "trial_count",
            "usable_count",
        )
    )
