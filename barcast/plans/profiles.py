"""Jobs that profile the price history and trades, and publish the baseline for downstream checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import HISTORY_END, HISTORY_START, VALUE_COLUMNS
from barcast.functions.times import truncate_to_day, time_literal
from barcast.operators import profiling
from barcast.operators.bars import bar_series
from barcast.operators.preparation import clean_train
from barcast.operators.splitting import split_in_order
from barcast.plans.steps import history_series, training_profile
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table


def training_profile_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Publish the schema and statistics of the cleaned training data as JSON.

    Profiles are stored per run; republishing with the same run id overwrites only that run's profile.
    """
    run = Workspace(spark, out_dir).run("training_profile", run_id)
    with run.attempt("profile"):
        profile = training_profile(
            clean_train(history_series(spark, data_dir, start, end)), run.run_id
        )
        return (
            run.table("profile")
            .write(profile, file_format="json")
            .select("symbol", "statistics.*")
        )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each value column, per symbol and split."""
    splits = split_in_order(bar_series(read_table(spark, data_dir, "price_bars"))).by(
        "split_name"
    )
    stats = profiling.describe(splits, VALUE_COLUMNS)
    return stats.select("symbol", *stats.drop("symbol", "row_count").columns)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per symbol, split and column, omitting columns that have none."""
    splits = split_in_order(bar_series(read_table(spark, data_dir, "price_bars")))
    return profiling.count_missing(splits.rows, ["symbol", "split_name"], VALUE_COLUMNS)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the categorical trade columns per day: count, distinct count and most frequent value."""
    ticks = read_table(spark, data_dir, "trade_ticks").withColumn(
        "trade_date", truncate_to_day("traded_at")
    )
    return profiling.describe_text(
        ticks, ["trade_date"], ["symbol", "venue", "trade_flags"]
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each year's bars across all symbols in one scan, with approximate quartiles and distinct counts."""
    bars = read_table(spark, data_dir, "price_bars").withColumn(
        "bar_year", F.year("bar_time")
    )
    return profiling.describe_approximately(bars, ["bar_year"], VALUE_COLUMNS)


def incremental_profile_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each symbol's open price statistics, partitioned by the year the bars were received.

    Bars are read only for the latest stored partition, which may have new rows, and for later years.
    Earlier years are merged from their stored summaries.
    """
    workspace = Workspace(spark, out_dir)
    summaries = workspace.partitioned("load_summaries", "load_year")
    profiles = workspace.partitioned("load_profiles", "load_year")
    watermark_year = max(map(int, profiles.partitions()), default=1)

    bars = read_table(spark, data_dir, "price_bars")
    incremental_bars = bars.where(
        F.col("received_at") >= time_literal(f"{watermark_year:04d}-01-01")
    )
    loads = incremental_bars.withColumn("load_year", F.year("received_at"))
    summaries.replace(
        profiling.summarize_loads(loads, ["symbol"], "load_year", "open_price")
    )
    cumulative_stats = profiling.accumulate_loads(
        summaries.read(), ["symbol"], "load_year"
    )
    profiles.replace(cumulative_stats.where(F.col("load_year") >= watermark_year))
    return profiles.read()
