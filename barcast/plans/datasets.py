"""Jobs that build training data from time series: prepared splits, scalers and sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import (
    OUTLIER_TOLERANCE,
    HISTORY_END,
    HISTORY_START,
    TRAIN_END,
    VALUE_COLUMNS,
    WINDOW_LENGTH,
)
from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.splits import in_split, split_start
from barcast.operators.bars import bar_series, price_series
from barcast.operators.events import hourly_series
from barcast.operators.groups import Groups
from barcast.operators.preparation import (
    clean,
    prepare_splits,
    extract_scalers,
    split_and_fill,
    with_scaler,
)
from barcast.operators.scaling import apply_scalers, fit_scalers
from barcast.operators.series import Series
from barcast.operators.splitting import split_in_order
from barcast.operators.windows import series_windows, with_features, with_next_step
from barcast.plans.steps import (
    history_series,
    read_history,
    store_scalers,
    store_splits,
)
from barcast.sinks.scratch import materialize
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table


def data_preparation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    column: str = "open_price",
) -> DataFrame:
    """Filter by date, split chronologically, fill and clean the train split, and scale all splits by its range."""
    run = Workspace(spark, out_dir).run("data_preparation", run_id)
    run.fix_parameters(start_date=start, end_date=end, column=column)
    splits = store_splits(run, read_history(spark, data_dir, start, end), column)
    store_scalers(run, splits)
    return splits.drop(*SCALER_COLUMNS)


def supervised_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Write the prepared splits as windows of ``length`` scaled open prices, each labeled with the next value."""
    run = Workspace(spark, out_dir).run("supervised_dataset", run_id)
    run.fix_parameters(start_date=start, end_date=end, window_length=length)

    def build_windows() -> DataFrame:
        prepared = prepare_splits(history_series(spark, data_dir, start, end))
        return series_windows(prepared, "scaled", length).rows.select(
            "bar_id",
            "symbol",
            "split_name",
            "pos",
            "features",
            F.col("scaled").alias("label"),
            *SCALER_COLUMNS,
        )

    windows = run.step("windows", build_windows, partition_by=["split_name"])
    # Train is the longest split even after outlier removal, so any scaled symbol with windows has a train window.
    run.step(
        "scalers",
        lambda: extract_scalers(
            windows.where(in_split("train") & (F.col("pos") == length))
        ),
    )
    return windows.drop(*SCALER_COLUMNS)


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit min-max scalers for all value columns on the train split, save them, and apply them to all splits.

    :func:`barcast.operators.scaling.invert_scalers` restores the original values from the saved scaler table.
    """
    series = split_in_order(bar_series(read_table(spark, data_dir, "price_bars")))
    bars = materialize(
        series.rows.select("bar_id", "symbol", "split_name", *VALUE_COLUMNS)
    )
    fitted_scalers = fit_scalers(
        bars.where(in_split("train")), ["symbol"], VALUE_COLUMNS
    )
    groups = Groups.divided(bars, ["symbol"], series.large_keys)
    scalers = Workspace(spark, out_dir).table("column_scalers").write(fitted_scalers)
    scaled_columns = (
        F.col(column).alias(f"{column.removesuffix('_price')}_scaled")
        for column in VALUE_COLUMNS
    )
    return apply_scalers(groups, scalers, VALUE_COLUMNS).rows.select(
        "bar_id", "symbol", "split_name", *scaled_columns
    )


def lag_windows(
    spark: SparkSession, data_dir: str, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Build sliding windows over each full raw series, including a final unlabeled window for the next step."""
    numbered = price_series(read_table(spark, data_dir, "price_bars")).numbered()
    extended = numbered.transform(lambda df: with_next_step(df, ["symbol"]))
    windows = series_windows(extended, "price", length).rows
    return windows.select(
        "symbol",
        "pos",
        "bar_time",
        "features",
        F.col("price").alias("label"),
        "is_next",
    )


def event_series_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw events to one dense hourly series per event type, then clean and scale them like prices."""
    train = hourly_series(read_table(spark, data_dir, "events"), TRAIN_END)
    scaled = with_scaler(clean(train, tolerance=OUTLIER_TOLERANCE)).rows
    return scaled.select(
        "event_type", "hour_start", F.col("price").alias("open_value"), "scaled"
    )


def single_series_windows(
    spark: SparkSession, data_dir: str, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Split, forward-fill and window the prices of all shipped line items as a single series with no group key."""
    sort_columns = (
        "l_shipdate",
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "price",
    )
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .where(F.col("l_shipdate").isNotNull())
        .withColumnRenamed("l_extendedprice", "price")
        # Duplicate rows are interchangeable, but need a tiebreaker to be distributed across partitions.
        .withColumn("copy_no", F.monotonically_increasing_id())
    )
    filled = split_and_fill(
        Series.single(line_items, [*map(F.asc_nulls_last, sort_columns), "copy_no"])
    )
    return (
        with_features(filled.rows, [], "price", length)
        .where(F.col("pos") - split_start(F.col("split_name"), F.col("size")) >= length)
        .select("pos", "split_name", "features", F.col("price").alias("label"))
    )
