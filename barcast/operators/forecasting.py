"""Feature windows of raw prices for inference with stored models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import WINDOW_LENGTH
from barcast.functions.splits import in_split
from barcast.operators.groups import Groups
from barcast.operators.series import Series
from barcast.operators.splitting import separate_splits
from barcast.operators.windows import series_windows


def build_test_windows(series: Series) -> Groups:
    """Build raw ``features`` for each test row that has a full lookback window within the split."""
    return series_windows(separate_splits(series).where(in_split("test")), "price")


def join_models(windows: Groups, models_df: DataFrame) -> DataFrame:
    """Inner join each window to its symbol's row in ``models_df``.

    Spark estimates the windows' size from the source prices, so it might broadcast them without a join hint.
    """
    return windows.join(models_df, in_place=True).rows


def latest_window_rows(prices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``WINDOW_LENGTH`` rows for each key."""
    # Spark applies the row_number limit within each task before the shuffle, so skewed keys are not a problem.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("bar_time")))
    return (
        prices_df.withColumn("_rank", rank)
        .where(F.col("_rank") <= WINDOW_LENGTH)
        .drop("_rank")
    )


def last_window(prices_df: DataFrame) -> DataFrame:
    """Return each symbol's latest prices as ``features``, with their ``last_time``. Skip incomplete windows."""
    return (
        latest_window_rows(prices_df, ["symbol"])
        .groupBy("symbol")
        .agg(
            F.max("bar_time").alias("last_time"),
            F.sort_array(F.collect_list(F.struct("bar_time", "price")))["price"].alias(
                "features"
            ),
            F.count("price").alias("price_count"),
        )
        .where(F.col("price_count") == WINDOW_LENGTH)
        .drop("price_count")
    )


def last_filled_window(prices_df: DataFrame) -> DataFrame:
    """Return :func:`last_window` of the forward-filled prices, without filling the entire series.

    The latest ``WINDOW_LENGTH`` non-null rows and the latest ``WINDOW_LENGTH`` null rows together contain
    the final window and the price needed to fill its first row.
    """
    recent_df = latest_window_rows(
        prices_df.withColumn("_missing", F.col("price").isNull()),
        ["symbol", "_missing"],
    )
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("bar_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last_window(
        recent_df.withColumn(
            "price", F.last("price", ignorenulls=True).over(running_window)
        )
    )
