"""Price history maintenance jobs: deduplication, point-in-time snapshots, upserts and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import HISTORY_END, VALUE_COLUMNS
from barcast.functions.labels import first_matching_label
from barcast.functions.times import truncate_to_day, truncate_to_week
from barcast.operators import bars as bar_steps
from barcast.operators.bars import BAR_KEY, DELIVERY_ORDER, current_bars
from barcast.operators.reshape import last_per_key
from barcast.session import cached
from barcast.sinks.tables import AppendOnlyTable
from barcast.sinks.workspace import Workspace
from barcast.sources.landing import landed_bars, read_landed
from barcast.sources.tables import read_table

_SYMBOL_BUCKETS = 32


def _symbol_bucket(symbol: Column) -> Column:
    return F.pmod(F.xxhash64(symbol), F.lit(_SYMBOL_BUCKETS))


def latest_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate repeated and corrected deliveries, keeping the latest bar per symbol and timestamp.

    The table is hash-partitioned by symbol and sorted within partitions, so :func:`read_bar_range` can skip data.
    """
    values = F.struct(*VALUE_COLUMNS)
    latest = last_per_key(
        read_table(spark, data_dir, "price_bars"),
        BAR_KEY,
        DELIVERY_ORDER,
        deliveries=F.count("*"),
        corrected=F.min(values) != F.max(values),
    ).select(*BAR_KEY, "bar_id", *VALUE_COLUMNS, "deliveries", "corrected")
    bucketed = latest.withColumn("bucket", _symbol_bucket(F.col("symbol"))).hint(
        "rebalance", "bucket"
    )
    table = Workspace(spark, out_dir).table("latest_bars")
    stored = table.write(
        bucketed.sortWithinPartitions("bucket", *BAR_KEY), partition_by=["bucket"]
    )
    return stored.drop("bucket")


def read_bar_range(
    spark: SparkSession, out_dir: str, symbol: str, start: str, end: str
) -> DataFrame:
    """Read one symbol's bars in ``[start, end)`` from the table written by :func:`latest_bars`."""
    stored = Workspace(spark, out_dir).table("latest_bars").read()
    symbol_filter = (F.col("bucket") == _symbol_bucket(F.lit(symbol))) & (
        F.col("symbol") == symbol
    )
    return bar_steps.filter_time_range(stored.where(symbol_filter), start, end).drop(
        "bucket"
    )


def bars_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = HISTORY_END,
) -> DataFrame:
    """Return a point-in-time snapshot of the history at ``as_of`` (exclusive), to reproduce an earlier run.

    New deliveries are first written to an append-only table; use :func:`read_bars_as_of` for read-only access.
    ``as_of=None`` reads the latest state.
    """
    workspace = Workspace(spark, out_dir)
    _deliveries_table(workspace).append_new(
        read_table(spark, data_dir, "price_bars"), ["bar_id"]
    )
    return read_bars_as_of(spark, workspace.folder, as_of)


def read_bars_as_of(spark: SparkSession, out_dir: str, as_of: str | None) -> DataFrame:
    """Read the snapshot at ``as_of`` (exclusive) from the deliveries already written by :func:`bars_as_of`."""
    return bar_steps.snapshot_as_of(
        _deliveries_table(Workspace(spark, out_dir)).read(), as_of
    )


def _deliveries_table(workspace: Workspace) -> AppendOnlyTable:
    return workspace.ledger("bar_deliveries", time="received_at")


def bar_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert landed bars into the stored history, keeping one bar per symbol and timestamp.

    Each call appends only the deliveries and landed lines not yet in the store. Existing bars are never rewritten.
    """
    store = Workspace(spark, out_dir).merged(
        "bar_store", bar_steps.merge_entries, time="bar_time"
    )
    delivery_entries = bar_steps.deliveries_to_entries(
        read_table(spark, data_dir, "price_bars")
    )
    landed_entries = bar_steps.landed_lines_to_entries(
        landed_bars(read_landed(spark, data_dir, landing_dir))
    )
    with cached(landed_entries):
        for entries, source_filter in (
            (delivery_entries, ~F.col("is_landed")),
            (landed_entries, F.col("is_landed")),
        ):
            new_entries = store.unseen(
                bar_steps.merge_entries(entries),
                ["is_landed", "source_id", "line_no"],
                among=source_filter,
            )
            store.append(new_entries, is_combined=True)

    origin_conditions = {"kept": ~F.col("is_landed"), "updated": F.col("in_history")}
    return store.read().select(
        *BAR_KEY,
        *VALUE_COLUMNS,
        first_matching_label(origin_conditions, "inserted").alias("origin"),
        F.when(F.col("is_landed"), F.col("source_id")).alias("file_id"),
    )


def ohlcv_from_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate trade ticks into daily OHLCV bars, deduplicating replayed trades."""
    group_keys = ("symbol", "bar_date")
    ticks = read_table(spark, data_dir, "trade_ticks").select(
        "tick_id", "symbol", "traded_at", "price", "shares"
    )
    partial_bars = bar_steps.ticks_to_partial_bars(
        ticks.distinct().withColumn("bar_date", truncate_to_day("traded_at")),
        group_keys,
    )
    daily_bars = bar_steps.finalize_bars(
        bar_steps.merge_partial_bars(partial_bars, group_keys), group_keys
    )
    return Workspace(spark, out_dir).table("daily_bars").write(daily_bars)


def weekly_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current daily and intraday bars to a weekly grain, with weeks starting on Monday."""
    bars = current_bars(read_table(spark, data_dir, "price_bars"))
    return bar_steps.roll_up(
        bars.withColumn("week_start", truncate_to_week("bar_time")),
        ["symbol", "week_start"],
    )


def calendar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each symbol to the trading calendar and forward-fill missing open prices."""
    bars = current_bars(read_table(spark, data_dir, "price_bars"), ["open_price"])
    return bar_steps.align_to_calendar(
        bars, read_table(spark, data_dir, "trading_days")
    )
