"""Jobs that split each symbol's bars 70/10/20 into train, eval and test, and fingerprint the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.bars import bar_series
from barcast.operators.splitting import content_digest, split_at_random, split_in_order
from barcast.sinks.workspace import Workspace, new_run_id
from barcast.sources.tables import read_table


def chronological_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Number and split each symbol's bars in time order to avoid look-ahead bias."""
    split = split_in_order(
        bar_series(read_table(spark, data_dir, "price_bars"), ["open_price"])
    )
    split_bars = split.rows.select(
        "bar_id", "symbol", "bar_time", "pos", "split_name", "open_price"
    )
    return (
        Workspace(spark, out_dir)
        .table("chronological_split")
        .write(split_bars, partition_by=["split_name"])
    )


def balanced_random_split(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random split of the bars, stratified by symbol with exact proportions."""
    bars = read_table(spark, data_dir, "price_bars").select(
        "bar_id", "symbol", "bar_time"
    )
    return split_at_random(bars, ["symbol"], "bar_id", seed).rows


def split_fingerprints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Log each split's row count and digest under a run id, so that runs on the same data can be identified."""
    run_id = new_run_id() if run_id is None else run_id
    fingerprints = (
        split_in_order(
            bar_series(read_table(spark, data_dir, "price_bars"), ["open_price"])
        )
        .rows.groupBy("symbol", "split_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
            content_digest("bar_time", "open_price").alias("digest"),
        )
        .withColumn("run_id", F.lit(run_id).cast("long"))
    )
    log = Workspace(spark, out_dir).ledger("split_fingerprints")
    return log.append(fingerprints, label=f"run-{run_id}").drop("run_id")
