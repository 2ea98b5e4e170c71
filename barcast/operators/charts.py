"""Aggregations for line charts, histograms and box plots. Rendering is left to any plotting tool."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.constants import HISTOGRAM_BINS
from barcast.functions.scaling import bin_index, scale
from barcast.functions.statistics import is_outlier
from barcast.operators.bars import bar_series
from barcast.operators.groups import Groups, Quartiles
from barcast.operators.profiling import quartile_columns
from barcast.operators.series import Series

CHART_POINTS = 200


def line_chart(
    series: Series,
    time_col: str,
    lines: Mapping[str, str],
    max_points: int = CHART_POINTS,
) -> DataFrame:
    """Downsample each series to at most ``max_points`` equal-count buckets, with each line's min, max and mean.

    ``lines`` maps line names to columns. The min and max preserve spikes that the mean would hide.
    """
    bucket = F.expr(f"(pos * least(size, {int(max_points)})) div size").cast("int")
    line_aggs = [
        agg_func(column).alias(f"{line}_{stat}")
        for line, column in lines.items()
        for stat, agg_func in (("min", F.min), ("max", F.max), ("mean", F.avg))
    ]
    return (
        series.numbered()
        .rows.groupBy(*series.keys, bucket.alias("bucket_no"))
        .agg(
            F.count("*").alias("bar_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *line_aggs,
        )
    )


def history_chart(bars: DataFrame, max_points: int = CHART_POINTS) -> DataFrame:
    """Compute the :func:`line_chart` of each symbol's open, close and volume."""
    lines = {"open": "open_price", "close": "close_price", "volume": "volume"}
    return line_chart(
        bar_series(bars, list(lines.values())), "bar_time", lines, max_points
    )


def histogram(groups: Groups, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins over each group's range, including empty bins. Edges are scaled to [0, 1]."""
    value = F.col(column)
    with_bounds = groups.where(value.isNotNull()).with_aggregates(
        scaler_min=F.min(value), scaler_max=F.max(value)
    )
    bin_counts = with_bounds.rows.groupBy(
        *groups.keys, bin_index(value, bins).alias("bin_no")
    ).count()
    count_maps = bin_counts.groupBy(*groups.keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias("counts")
    )
    return count_maps.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *groups.keys,
        "bin_no",
        (F.col("bin_no") / bins).alias("lower_edge"),
        ((F.col("bin_no") + 1) / bins).alias("upper_edge"),
        F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0)).alias("value_count"),
    )


def box_plot(groups: Groups, column: str, tolerance: float = 0.0) -> DataFrame:
    """Compute each group's quartiles, whiskers and outlier (flier) count, with values min-max scaled to [0, 1]."""
    value = F.col(column)
    with_quartiles = groups.where(value.isNotNull()).with_aggregates(
        quartiles=Quartiles(value)
    )
    quartiles = quartile_columns(F.col("quartiles"))
    is_flier = is_outlier(value, F.col("quartiles"), tolerance=tolerance)
    box_stats = with_quartiles.rows.groupBy(*groups.keys).agg(
        F.count("*").alias("value_count"),
        F.min(value).alias("scaler_min"),
        F.max(value).alias("scaler_max"),
        F.min(F.least(F.when(~is_flier, value), quartiles["q1"])).alias("whisker_low"),
        *(F.max(quartile).alias(name) for name, quartile in quartiles.items()),
        F.max(F.greatest(F.when(~is_flier, value), quartiles["q3"])).alias(
            "whisker_high"
        ),
        F.count_if(is_flier).alias("flier_count"),
    )
    scaled_columns = (
        scale(F.col(name)).alias(name)
        for name in ("whisker_low", *quartiles, "whisker_high")
    )
    return box_stats.select(*groups.keys, "value_count", *scaled_columns, "flier_count")


def collect_chart_points(
    points: DataFrame, keys: Sequence[str], order_col: str, arrays: Mapping[str, str]
) -> DataFrame:
    """Collect each chart's points into one row of arrays, sorted by ``order_col``.

    ``arrays`` maps output array names to source columns. Assumes a small number of points per chart.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct(order_col, *arrays.values())))
    return points.groupBy(*keys).agg(
        *(sorted_points[column].alias(name) for name, column in arrays.items())
    )
