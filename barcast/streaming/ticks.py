"""Streaming jobs for trade ticks: hourly bar aggregation and price drift monitoring against the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.splits import in_split
from barcast.functions.statistics import has_drifted, is_constant, mean, sample_std
from barcast.functions.times import truncate_to_day, truncate_to_hour, add_interval
from barcast.operators.bars import (
    finalize_bars,
    merge_partial_bars,
    price_series,
    ticks_to_partial_bars,
)
from barcast.operators.groups import lookup
from barcast.operators.splitting import split_in_order
from barcast.session import cached
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table, stream_table
from barcast.streaming.batches import ApplyBatch, run_stream


def stream_tick_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
    max_delay_minutes: int = 10,
) -> DataFrame:
    """Build hourly bars from deduplicated trades, routing late-arriving trades to a separate table.

    Trades may be read in any order. No aggregation state is kept in memory: each micro-batch appends partial bars,
    which are merged on read or during compaction.
    """
    workspace = Workspace(spark, out_dir).within("stream_tick_bars")
    group_keys = ("symbol", "hour_start")
    hourly_bars = workspace.merged(
        "hourly_bars", lambda bars: merge_partial_bars(bars, group_keys)
    )
    is_on_time = F.col("received_at") <= add_interval(
        "traded_at", minutes=max_delay_minutes
    )

    def apply_batch(ticks: DataFrame, batch_label: str) -> None:
        workspace.ledger("late_ticks").append(ticks.where(~is_on_time), batch_label)
        hourly_bars.append(
            ticks_to_partial_bars(
                ticks.where(is_on_time).withColumn(
                    "hour_start", truncate_to_hour("traded_at")
                ),
                group_keys,
            ),
            batch_label,
        )

    trades = stream_table(spark, data_dir, "trade_ticks", files_per_batch)
    run_stream(
        trades, workspace, _with_deduplication(workspace, apply_batch), continuous
    )
    return finalize_bars(hourly_bars.read(), group_keys)


def _with_deduplication(workspace: Workspace, apply_batch: ApplyBatch) -> ApplyBatch:
    """Wrap ``apply_batch`` to deduplicate trades across micro-batches, however late a duplicate is read.

    Duplicates share the original ``received_at``, so each batch only scans the seen IDs in its own time range.
    """
    seen_ticks = workspace.ledger("seen_ticks", time="received_at")

    def deduplicate_and_apply(batch_df: DataFrame, batch_label: str) -> None:
        with cached(seen_ticks.unseen(batch_df, ["tick_id"]).distinct()) as new_ticks:
            apply_batch(new_ticks, batch_label)
            seen_ticks.append(new_ticks.select("tick_id", "received_at"), batch_label)

    return deduplicate_and_apply


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor daily price drift per symbol against a baseline of training open prices, saved on the first run.

    Each trade is counted once, however late it arrives.
    """
    workspace = Workspace(spark, out_dir).within("stream_drift_monitor")
    snapshot = workspace.table("baselines")
    baselines = (
        snapshot.read()
        if snapshot.exists()
        else snapshot.write(_compute_training_baselines(spark, data_dir))
    )
    daily_drift = workspace.merged("daily_drift", _aggregate_daily_stats)

    def apply_batch(ticks: DataFrame, batch_label: str) -> None:
        daily_drift.append(
            _ticks_to_daily_stats(lookup(ticks, baselines, ["symbol"])), batch_label
        )

    trades = stream_table(spark, data_dir, "trade_ticks", files_per_batch)
    trades = trades.select("tick_id", "symbol", "traded_at", "price", "received_at")
    run_stream(
        trades, workspace, _with_deduplication(workspace, apply_batch), continuous
    )
    return daily_drift.read().drop("base_mean", "base_std")


def _compute_training_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_in_order(
        price_series(read_table(spark, data_dir, "price_bars"))
    ).where(in_split("train"))
    return train.aggregate(
        base_mean=mean(F.col("price")), base_std=sample_std(F.col("price"))
    )


def _ticks_to_daily_stats(ticks_with_baselines: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade partial aggregate of the daily statistics."""
    price = F.col("price")
    is_outlier = has_drifted(price, F.col("base_mean"), F.col("base_std"))
    return ticks_with_baselines.select(
        "symbol",
        truncate_to_day("traded_at").alias("trade_date"),
        "base_mean",
        "base_std",
        F.lit(1).alias("tick_count"),
        price.isNull().cast("long").alias("missing_count"),
        price.alias("mean_price"),
        F.when(
            F.col("base_std").isNotNull(), is_outlier.eqNullSafe(True).cast("long")
        ).alias("far_count"),
        is_outlier.alias("drifted"),
    )


def _aggregate_daily_stats(days: DataFrame) -> DataFrame:
    non_null_count = F.col("tick_count") - F.col("missing_count")
    price = F.col("mean_price")
    weighted_mean = F.try_divide(F.sum(non_null_count * price), F.sum(non_null_count))
    return (
        days.groupBy("symbol", "trade_date", "base_mean", "base_std")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("missing_count").alias("missing_count"),
            F.when(is_constant(price), F.min(price))
            .otherwise(weighted_mean)
            .alias("mean_price"),
            F.sum("far_count").alias("far_count"),
        )
        .withColumn(
            "drifted", has_drifted(price, F.col("base_mean"), F.col("base_std"))
        )
    )
