"""Streaming jobs on the provider's bar feed: deduplication, upserts, lag windows and scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS, WINDOW_LENGTH
from barcast.functions.linear import price_forecast
from barcast.functions.literals import is_in_range, span_of
from barcast.functions.times import add_interval
from barcast.models.registry import ModelRegistry
from barcast.operators.bars import BAR_KEY, DELIVERY_ORDER, current_bars
from barcast.operators.broadcast import filter_by_batch_keys
from barcast.operators.forecasting import latest_window_rows, join_models
from barcast.operators.groups import Groups
from barcast.operators.reshape import first_per_key
from barcast.operators.series import Series
from barcast.operators.windows import series_windows
from barcast.session import run_concurrently
from barcast.sinks.tables import MergeOnReadTable
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import stream_table
from barcast.streaming.batches import run_in_arrival_order, run_stream

_DELIVERY_COLUMNS = (*BAR_KEY, "bar_id", "received_at", *VALUE_COLUMNS)


def stream_bar_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
    max_delay_days: int = 30,
) -> DataFrame:
    """Deduplicate bars, keeping the first delivery of each, and write late deliveries to ``late_bars``.

    A bar's state expires once any further delivery of it would be late anyway. An out-of-order delivery may
    duplicate a bar whose state has expired; if it is not emitted, it is written to ``out_of_order_bars``.
    """
    workspace = Workspace(spark, out_dir).within("stream_bar_dedup")
    output_table = workspace.ledger("passed_bars")
    late_table = workspace.ledger("late_bars")
    deadline = add_interval("bar_time", days=max_delay_days)
    is_on_time = F.col("received_at") <= deadline

    def evict_expired(state: DataFrame) -> DataFrame:
        return state.where(deadline >= state.select(F.max("received_at")).scalar())

    def apply_batch(batch: DataFrame, label: str) -> None:
        if state_table.has(label):
            return
        on_time_bars = batch.where(is_on_time)
        high_watermark = state_table.latest_time()
        deduped = first_per_key(on_time_bars, BAR_KEY, DELIVERY_ORDER)
        if high_watermark is not None:
            seen = state_table.appended().where(
                is_in_range(on_time_bars, "bar_time", span_of(on_time_bars, "bar_time"))
            )
            deduped = deduped.where(deadline >= high_watermark).join(
                seen, list(BAR_KEY), "left_anti"
            )
        new_bars, _ = run_concurrently(
            spark,
            lambda: output_table.append(deduped, label),
            lambda: late_table.append(batch.where(~is_on_time), label),
        )
        _record_out_of_order(on_time_bars, new_bars, high_watermark, workspace, label)
        state_table.append(new_bars.select(*BAR_KEY, "received_at"), label)

    state_table = workspace.merged("repeatable_bars", evict_expired, time="received_at")
    bars = stream_table(spark, data_dir, "price_bars").select(*_DELIVERY_COLUMNS)
    run_in_arrival_order(bars, workspace, apply_batch, continuous, files_per_batch)
    return output_table.read()


def _record_out_of_order(
    arrivals: DataFrame,
    accepted: DataFrame,
    high_watermark: Column | None,
    workspace: Workspace,
    label: str,
) -> None:
    """Record dropped rows received before ``high_watermark``, which might have been accepted if read in order."""
    if high_watermark is not None:
        out_of_order = arrivals.where(F.col("received_at") < high_watermark).join(
            accepted, "bar_id", "left_anti"
        )
        workspace.ledger("out_of_order_bars").append(out_of_order, label)


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new, late and corrected deliveries into ``current_bars``, regardless of arrival order."""
    workspace = Workspace(spark, out_dir).within("stream_bar_upsert")
    table = workspace.merged("current_bars", current_bars)
    run_stream(
        stream_table(spark, data_dir, "price_bars", files_per_batch),
        workspace,
        table.append,
        continuous,
    )
    return table.read().select(*_DELIVERY_COLUMNS)


def stream_lag_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit the window of preceding open prices for each incoming bar. Late bars and redeliveries are dropped."""
    workspace = Workspace(spark, out_dir).within("stream_lag_windows")

    def build_windows(accepted: Groups) -> DataFrame:
        windowed = series_windows(accepted, "price").rows.where("is_new")
        return windowed.select(
            "bar_id", *BAR_KEY, "pos", "features", F.col("price").alias("label")
        )

    bars = stream_table(spark, data_dir, "price_bars")
    return _run_open_price_stream(
        bars, workspace, "windows", build_windows, continuous, files_per_batch
    )


def stream_bar_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Forecast a symbol's next open price whenever a newer one arrives, using models snapshotted on the first run."""
    root_workspace = Workspace(spark, out_dir)
    workspace = root_workspace.within("stream_bar_scoring")
    models = workspace.table("models").write(
        ModelRegistry(root_workspace, data_dir).latest("production"), label="frozen"
    )

    def score_bars(accepted: Groups) -> DataFrame:
        windows = series_windows(accepted, "price", include_current=True).where(
            F.col("is_new")
        )
        with_models = join_models(windows, models)
        return with_models.select(
            "bar_id", *BAR_KEY, "model_id", price_forecast().alias("next_forecast")
        )

    bars = stream_table(spark, data_dir, "price_bars").where(
        F.col("open_price").isNotNull()
    )
    return _run_open_price_stream(
        bars, workspace, "forecasts", score_bars, continuous, files_per_batch
    )


def _run_open_price_stream(
    bars: DataFrame,
    workspace: Workspace,
    table_name: str,
    transform: Callable[[Groups], DataFrame],
    continuous: bool,
    files_per_batch: int | None,
) -> DataFrame:
    """Apply ``transform`` to each batch's accepted open prices and their tails, and append to ``table_name``.

    The only state per symbol is its tail: the latest window of accepted open prices. Each batch processes only the
    tails of its own symbols. Dropped out-of-order rows are written to ``out_of_order_bars``.
    """
    output_table = workspace.ledger(table_name)
    tails_table = get_tails_table(workspace)

    def apply_batch(batch: DataFrame, label: str) -> None:
        if tails_table.has(label):
            return
        tails = (
            tails_table.combine(
                filter_by_batch_keys(tails_table.appended(), batch, ["symbol"])
            )
            if tails_table.exists()
            else None
        )
        with _append_in_order_bars(batch, tails).cached() as accepted:
            output_table.append(transform(accepted), label)
            new_bars = accepted.rows.where("is_new")
            _record_out_of_order(
                batch, new_bars, tails_table.latest_time(), workspace, label
            )
            tails_table.append(
                new_bars.where("in_tail").select(*batch.columns, "pos"), label
            )

    open_prices = bars.select(
        "bar_id", *BAR_KEY, "received_at", F.col("open_price").alias("price")
    )
    run_in_arrival_order(
        open_prices, workspace, apply_batch, continuous, files_per_batch
    )
    return output_table.read()


def get_tails_table(workspace: Workspace) -> MergeOnReadTable:
    """Return the state table that stores each symbol's latest window of open prices."""
    return workspace.merged(
        "tails", lambda df: latest_window_rows(df, ["symbol"]), time="received_at"
    )


def _append_in_order_bars(batch: DataFrame, tails: DataFrame | None) -> Series:
    """Extend the tails with bars whose ``bar_time`` exceeds all preceding ones, continuing the ``pos`` numbering."""
    bars = batch.withColumn("known_pos", F.lit(None).cast("long"))
    if tails is not None:
        bars = bars.unionByName(tails.withColumnRenamed("pos", "known_pos"))
    order = [F.asc_nulls_last("known_pos"), "received_at", "bar_time", "bar_id"]
    return (
        Series.ordered(bars, ["symbol"], order, census=batch)
        .with_earlier_max(newest_time=F.col("bar_time"))
        .where(
            F.col("newest_time").isNull() | (F.col("bar_time") > F.col("newest_time"))
        )
        .with_aggregates(first_pos=F.min("known_pos"))
        .numbered()
        .with_columns(
            is_new=F.col("known_pos").isNull(),
            in_tail=F.col("size") - F.col("pos") <= WINDOW_LENGTH,
            pos=F.col("pos") + F.coalesce("first_pos", F.lit(0)),
        )
        .drop("known_pos", "newest_time", "first_pos", "size")
    )
