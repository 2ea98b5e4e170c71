"""Range joins between date ranges and bars that avoid a Cartesian product for skewed symbols.

A range is a row with ``symbol``, ``start_date`` (inclusive) and ``end_date`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.times import truncate_to_day
from barcast.operators.bars import bar_series
from barcast.operators.groups import lookup
from barcast.operators.reshape import explode_range

RANGE_KEY = ("symbol", "start_date", "end_date")
# Columns that locate a range within its symbol's bars.
RANGE_POSITION_COLUMNS = ("first_pos", "bar_count", "symbol_bars")

_BLOCK_ROWS = 1024
_SUM_COLUMNS = ("bar_count", "open_count", "volume_count", "total_volume")


def range_totals(ranges_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Compute counts, total volume, and the first and last bar time for each distinct range.

    ``first_pos`` is the number of the symbol's bars before the range, and ``symbol_bars`` is its total bar
    count. Range totals are differences of daily running totals, so a window partition holds at most two rows
    per calendar day, regardless of how many bars and ranges a symbol has.
    """
    lower_bound = F.date_sub(F.min("start_date"), 1)
    upper_bound = F.max("end_date")
    bounds_df = ranges_df.groupBy("symbol").agg(
        lower_bound.alias("eve"), upper_bound.alias("end")
    )
    projected_df = bars_df.select(
        "symbol",
        "bar_time",
        "volume",
        F.col("open_price").isNotNull().alias("has_open"),
    )
    # Clamp dates so that bars before all of a symbol's ranges collapse into one day, as do those after them.
    day = F.least(F.greatest(truncate_to_day("bar_time"), "eve"), "end").alias("day")
    matched_df = lookup(projected_df, bounds_df, ["symbol"], "inner")
    daily_df = matched_df.groupBy("symbol", day).agg(
        F.count("*").alias("bar_count"),
        F.count_if("has_open").alias("open_count"),
        F.count("volume").alias("volume_count"),
        F.sum("volume").alias("total_volume"),
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
    )
    endpoints_df = (
        ranges_df.select(*RANGE_KEY)
        .distinct()
        .withColumn("day", F.explode(F.array("start_date", "end_date")))
    )
    timeline_df = daily_df.unionByName(
        endpoints_df.select("symbol", "day").distinct(), allowMissingColumns=True
    )

    # Range endpoints have a null bar count, so they sort before the bars of the same day.
    symbol_window = Window.partitionBy("symbol")
    preceding = symbol_window.orderBy("day", "bar_count").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following = symbol_window.orderBy(F.desc("day"), F.desc("bar_count")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals_df = timeline_df.select(
        "symbol",
        "day",
        F.col("bar_count").isNull().alias("is_end"),
        F.coalesce(F.sum("bar_count").over(symbol_window), F.lit(0)).alias(
            "symbol_bars"
        ),
        *(
            F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name)
            for name in _SUM_COLUMNS
        ),
        F.min("first_time").over(following).alias("first_time"),
        F.max("last_time").over(preceding).alias("last_time"),
    ).where("is_end")

    def get_value_at(endpoint: str, metric: str) -> Column:
        return F.max(F.when(F.col("day") == F.col(endpoint), F.col(metric)))

    def sum_in_range(metric: str) -> Column:
        return get_value_at("end_date", metric) - get_value_at("start_date", metric)

    return (
        endpoints_df.join(running_totals_df, ["symbol", "day"])
        .groupBy(*RANGE_KEY)
        .agg(
            sum_in_range("bar_count").alias("bar_count"),
            sum_in_range("open_count").alias("open_count"),
            F.when(
                sum_in_range("bar_count") > 0, get_value_at("start_date", "first_time")
            ).alias("first_time"),
            F.when(
                sum_in_range("bar_count") > 0, get_value_at("end_date", "last_time")
            ).alias("last_time"),
            F.when(
                sum_in_range("volume_count") > 0, sum_in_range("total_volume")
            ).alias("total_volume"),
            get_value_at("start_date", "bar_count").alias("first_pos"),
            F.max("symbol_bars").alias("symbol_bars"),
        )
    )


def join_bars_to_ranges(
    totals_df: DataFrame, bars_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each range to its bars, with ``pos`` and ``size`` relative to the range.

    ``totals_df`` must have ``symbol``, ``first_pos``, ``bar_count`` and ``symbol_bars`` from :func:`range_totals`
    over the same bars, which define each range as an interval of positions. Its other columns are passed through.
    Symbols whose range-bar pairs fit in a task are joined using the partitioning from row numbering. Skewed
    symbols add a position block to the join key, which distributes them over one key per block.
    """
    non_empty_df = totals_df.where(F.col("bar_count") > 0)
    intervals_df = non_empty_df.withColumnRenamed("bar_count", "size").drop(
        "symbol_bars"
    )
    join_costs_df = bars_df.select("symbol", F.lit(1).alias("cost")).union(
        non_empty_df.select("symbol", "symbol_bars")
    )
    series = (
        bar_series(bars_df, columns, census=join_costs_df, row_cost=F.col("cost"))
        .numbered()
        .drop("size")
    )

    def join_by_block(df: DataFrame) -> DataFrame:
        range_blocks_df = explode_range(
            intervals_df.where(series.large_keys.condition),
            "block_no",
            _block_index("first_pos"),
            _block_index("first_pos + size - 1") + 1,
        )
        bar_blocks_df = df.withColumn("block_no", _block_index("pos"))
        partitioned_df = bar_blocks_df.repartition(
            series.large_keys.chunk_count, "symbol", "block_no"
        )
        return partitioned_df.join(
            range_blocks_df.hint("merge"), ["symbol", "block_no"]
        ).drop("block_no")

    return (
        series.transform(
            lambda df: df.join(intervals_df.hint("merge"), "symbol"),
            for_large=join_by_block,
        )
        .rows.withColumn("pos", F.col("pos") - F.col("first_pos"))
        .where(F.col("pos").between(0, F.col("size") - 1))
        .drop("first_pos")
    )


def _block_index(pos_expr: str) -> Column:
    return F.expr(f"({pos_expr}) div {_BLOCK_ROWS}")
