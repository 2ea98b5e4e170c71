"""Order, deduplicate and merge price bars, and aggregate them from trades or finer-grained bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS
from barcast.functions.times import truncate_to_day, time_literal
from barcast.operators.broadcast import broadcast_if_small
from barcast.operators.reshape import last_per_key
from barcast.operators.series import Series

BAR_KEY = ("symbol", "bar_time")
# The equivalent of BAR_KEY in forecast tables.
TARGET_KEY = ("symbol", "target_time")
DELIVERY_ORDER = ("received_at", "bar_id")
LANDING_ORDER = ("landed_at", "file_id", "line_no")


def filter_time_range(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Return the bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    return bars.where(
        (F.col("bar_time") >= time_literal(start))
        & (F.col("bar_time") < time_literal(end))
    )


def bar_series(
    bars: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    census: DataFrame | None = None,
    row_cost: int | Column = 1,
) -> Series:
    """Build a time-ordered series of all deliveries per symbol, with the given value columns.

    See ``Groups.of`` for ``census`` and ``row_cost``.
    """
    selected_df = bars.select("bar_id", *BAR_KEY, *columns)
    return Series.ordered(
        selected_df, ["symbol"], ["bar_time", "bar_id"], census, row_cost
    )


def price_series(bars: DataFrame, column: str = "open_price") -> Series:
    """Build a :func:`bar_series` of the forecast target ``column``, renamed to ``price``."""
    return bar_series(bars.withColumn("price", F.col(column).cast("double")), ["price"])


def current_bars(bars: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Deduplicate bars, keeping the latest delivery for each symbol and time."""
    return last_per_key(
        bars.select(*BAR_KEY, *DELIVERY_ORDER, *columns), BAR_KEY, DELIVERY_ORDER
    )


def latest_landed_opens(lines: DataFrame) -> DataFrame:
    """Return the open price, as ``price``, from the latest landed line for each symbol and date.

    The result has at most one row per symbol and calendar day, regardless of how many files were received.
    """
    opens = lines.select(
        "symbol", "bar_date", *LANDING_ORDER, F.col("open_price").alias("price")
    )
    return last_per_key(opens, ["symbol", "bar_date"], LANDING_ORDER).drop(
        *LANDING_ORDER
    )


def snapshot_as_of(deliveries: DataFrame, as_of: str | None) -> DataFrame:
    """Return the bars that were current just before ``as_of`` (None for latest), with when each was superseded."""
    is_known = (
        F.lit(True) if as_of is None else F.col("received_at") < time_literal(as_of)
    )
    # Use a window: most bars are delivered once, so an aggregation would add a pre-shuffle sort for no benefit.
    delivery_window = Window.partitionBy(*BAR_KEY).orderBy(
        *DELIVERY_ORDER, *VALUE_COLUMNS
    )
    lead_columns = {
        "next_known": F.lead("known", default=False),
        "superseded_at": F.lead("received_at"),
    }
    return (
        deliveries.withColumn("known", is_known)
        .where(F.col("known").isNotNull())
        .withColumns(
            {name: value.over(delivery_window) for name, value in lead_columns.items()}
        )
        .where(F.col("known") & ~F.col("next_known"))
        .select(*BAR_KEY, "bar_id", *VALUE_COLUMNS, "superseded_at")
    )


def deliveries_to_entries(
    bars: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Convert provider deliveries to bar store entries; see :func:`merge_entries`."""
    return bars.select(
        *BAR_KEY,
        F.lit(False).alias("is_landed"),
        F.col("received_at").alias("source_time"),
        F.col("bar_id").alias("source_id"),
        F.lit(0).cast("long").alias("line_no"),
        *columns,
        F.lit(True).alias("in_history"),
    )


def landed_lines_to_entries(
    lines: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Convert valid lines from landed files to bar store entries; see :func:`merge_entries`."""
    return lines.select(
        "symbol",
        F.col("bar_date").cast("timestamp_ntz").alias("bar_time"),
        F.lit(True).alias("is_landed"),
        F.col("landed_at").alias("source_time"),
        F.col("file_id").alias("source_id"),
        "line_no",
        *columns,
        F.lit(False).alias("in_history"),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by symbol and time, preferring landed lines over deliveries, then the latest source.

    The retained entry keeps its source metadata, so merging is commutative, associative and idempotent.
    """
    precedence = ("is_landed", "source_time", "source_id", "line_no")
    return last_per_key(entries, BAR_KEY, precedence, in_history=F.max("in_history"))


def merged_opens(bars: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge landed lines into the bar history and return the open price, as ``price``, per symbol and time."""
    entries = deliveries_to_entries(bars, ["open_price"]).unionByName(
        landed_lines_to_entries(lines, ["open_price"])
    )
    return merge_entries(entries).select(*BAR_KEY, F.col("open_price").alias("price"))


def ticks_to_partial_bars(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each trade with a non-null price to a partial bar for :func:`merge_partial_bars`."""
    trade = F.struct("traded_at", "tick_id", "price")
    return ticks.where(F.col("price").isNotNull()).select(
        *keys,
        trade.alias("first_trade"),
        F.col("price").alias("high_price"),
        F.col("price").alias("low_price"),
        trade.alias("last_trade"),
        F.coalesce("shares", F.lit(0)).alias("volume"),
        F.lit(1).cast("long").alias("tick_count"),
    )


def merge_partial_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial bars into one per key. The result does not depend on input order."""
    return partial_bars.groupBy(*keys).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("last_trade").alias("last_trade"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    )


def finalize_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert partial bars to OHLCV bars."""
    return partial_bars.select(
        *keys,
        F.col("first_trade.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last_trade.price").alias("close_price"),
        "volume",
        "tick_count",
    )


def roll_up(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate bars with distinct times into one coarser bar per key. Nulls are ignored per column."""

    def time_if_not_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("bar_time"))

    return bars.groupBy(*keys).agg(
        F.min_by("open_price", time_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", time_if_not_null("close_price")).alias("close_price"),
        F.max_by("adj_close", time_if_not_null("adj_close")).alias("adj_close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
    )


def align_to_calendar(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return each symbol's open price for every trading day from its first to its last, forward-filling gaps.

    Bars are aggregated by day first, so each window partition holds at most one row per calendar day.
    """
    calendar = broadcast_if_small(trading_days.select("trade_date"))
    has_open = F.col("open_price").isNotNull()
    daily_opens = (
        bars.withColumn("trade_date", truncate_to_day("bar_time"))
        .join(calendar, "trade_date")
        .groupBy("symbol", F.col("trade_date").alias("bar_date"))
        .agg(
            F.min_by("open_price", F.when(has_open, F.col("bar_time"))).alias(
                "open_price"
            )
        )
    )
    date_window = Window.partitionBy("symbol").orderBy("bar_date")
    fill_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    date_ranges = daily_opens.select(
        "symbol",
        "bar_date",
        F.coalesce(
            F.date_sub(F.lead("bar_date").over(date_window), 1), "bar_date"
        ).alias("last_date"),
        F.last("open_price", ignorenulls=True).over(fill_window).alias("open_price"),
        F.last(F.when(has_open, F.col("bar_date")), ignorenulls=True)
        .over(fill_window)
        .alias("source_date"),
    )
    return (
        date_ranges.withColumn(
            "trade_date", F.explode(F.sequence("bar_date", "last_date"))
        )
        .join(calendar, "trade_date")
        .withColumn("has_bar", F.col("trade_date") == F.col("bar_date"))
        .select("symbol", "trade_date", "has_bar", "open_price", "source_date")
    )
