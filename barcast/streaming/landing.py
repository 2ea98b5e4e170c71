"""Streaming jobs on the landing folder: exactly-once file ingestion and retraining of symbols with new data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import EVAL_END, WINDOW_LENGTH
from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.splits import split_name
from barcast.models.moments import compute_series_moments
from barcast.models.per_series import fit_per_series
from barcast.models.registry import ModelRegistry, compare_with_production
from barcast.models.regressors import SmoothingRidge
from barcast.operators.broadcast import filter_by_batch_keys
from barcast.operators.preparation import prepare_landed
from barcast.session import cached
from barcast.sinks.workspace import Workspace
from barcast.sources.landing import (
    bad_lines,
    filter_csv_files,
    good_lines,
    parse_bar_lines,
)
from barcast.sources.tables import stream_table
from barcast.streaming.batches import ApplyBatch, run_stream, watch_folder


def _run_landing_stream(
    data_dir: str,
    landing_dir: str | None,
    workspace: Workspace,
    apply_batch: ApplyBatch,
    continuous: bool,
    files_per_batch: int | None,
) -> None:
    """Stream files from ``landing_dir`` if given, otherwise from the ``landed_files`` table."""
    if landing_dir:
        watch_folder(landing_dir, workspace, apply_batch, continuous, files_per_batch)
    else:
        files = stream_table(workspace.spark, data_dir, "landed_files", files_per_batch)
        run_stream(files, workspace, apply_batch, continuous)


def _load_batch(workspace: Workspace, files: DataFrame, label: str) -> DataFrame:
    """Append a batch's valid lines to ``bars`` and its invalid lines to ``quarantine``; return the valid lines."""
    with cached(parse_bar_lines(filter_csv_files(files))) as lines:
        workspace.ledger("quarantine").append(bad_lines(lines), label)
        return workspace.ledger("bars").append(good_lines(lines), label)


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest each landed CSV file into the bar table exactly once, and quarantine its invalid lines.

    An overwritten file is treated as a new file.
    """
    workspace = Workspace(spark, out_dir).within("stream_landing_ingest")
    _run_landing_stream(
        data_dir,
        landing_dir,
        workspace,
        partial(_load_batch, workspace),
        continuous,
        files_per_batch,
    )
    return workspace.ledger("bars").read()


def stream_retrain_trigger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Retrain a symbol's model on all its landed lines when new ones arrive, and stage it if it beats production.

    Every retrained model is added to the registry. The result summarizes the latest retraining for each symbol.
    """
    root_workspace = Workspace(spark, out_dir)
    registry = ModelRegistry(root_workspace, data_dir)
    workspace = root_workspace.within("stream_retrain_trigger")
    refits_table = workspace.keyed("refits", ["symbol"])

    def apply_batch(batch: DataFrame, label: str) -> None:
        symbols = _load_batch(workspace, batch, label).select("symbol").distinct()
        lines = filter_by_batch_keys(
            workspace.ledger("bars").read(), symbols, ["symbol"]
        )
        # If new lines leave a symbol with too few windows, it gets a row of nulls that overwrites its last result.
        results = symbols.join(
            _retrain_and_evaluate(lines, registry.latest("production")),
            "symbol",
            "left",
        )
        upserted = refits_table.upsert(results, label)
        registry.add_tested(
            upserted.where(F.col("staged").isNotNull()),
            origin=f"landing stream {label}",
        )

    _run_landing_stream(
        data_dir, landing_dir, workspace, apply_batch, continuous, files_per_batch
    )
    return (
        refits_table.read()
        .where(F.col("staged").isNotNull())
        .select(
            "symbol",
            F.col("train_windows").alias("fit_windows"),
            F.col("test_windows").alias("check_windows"),
            "new_mse",
            "production_mse",
            "staged",
        )
    )


def _retrain_and_evaluate(lines: DataFrame, production_models: DataFrame) -> DataFrame:
    """Train on the first 80% of each symbol's windows, and evaluate the new and production models on the rest."""
    # Only leading nulls remain after the fill, so once they are dropped every row past the first window is a label.
    daily = prepare_landed(lines).where(F.col("scaled").isNotNull()).numbered()
    window_no = F.col("pos") - WINDOW_LENGTH
    window_count = F.col("size") - WINDOW_LENGTH
    with_splits = daily.with_columns(
        split_name=split_name(window_no, window_count, EVAL_END, EVAL_END)
    )
    moments = compute_series_moments(
        with_splits, "scaled", carry=SCALER_COLUMNS, tag="split_name"
    )
    return compare_with_production(
        fit_per_series(moments, ["symbol"], [SmoothingRidge()], production_models)
    )
