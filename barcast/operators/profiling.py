"""Data profiling: exact and approximate statistics, frequent values, and mergeable incremental summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barcast.functions.statistics import SKETCH_SIZE, mean, sample_std, approx_quartiles
from barcast.operators.groups import Groups, Quartiles
from barcast.operators.reshape import aggregate_columns, explode_cases

# An HLL sketch of this size estimates distinct counts to within about 2 percent.
_DISTINCT_SKETCH_BITS = 14


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe(groups: Groups, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact count, mean, sample standard deviation, min, max and quartiles per group and ``column_name``.

    ``columns`` defaults to all numeric columns except the keys.
    """
    if columns is None:
        columns = numeric_columns(groups.small.drop(*groups.keys))
    aggregates, cases = {}, {}
    for index, column in enumerate(columns):
        value, stats_col, quartiles_col = (
            F.col(column).cast("double"),
            f"_figures_{index}",
            f"_quartiles_{index}",
        )
        aggregates[quartiles_col] = Quartiles(value)
        aggregates[stats_col] = F.struct(
            F.count(value).alias("value_count"),
            mean(value).alias("mean_value"),
            sample_std(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        cases[column] = {
            **{
                name: F.col(stats_col)[name]
                for name in ("value_count", "mean_value", "std_value", "min_value")
            },
            **quartile_columns(F.col(quartiles_col)),
            "max_value": F.col(stats_col)["max_value"],
        }
    wide_df = groups.aggregate(row_count=F.count("*"), **aggregates)
    return wide_df.select(
        *groups.keys, "row_count", explode_cases("column_name", cases)
    )


def quartile_columns(quartiles: Column) -> dict[str, Column]:
    return {"q1": quartiles[0], "q2": quartiles[1], "q3": quartiles[2]}


def describe_approximately(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles and distinct count, in one pass and fixed memory."""

    def build_stats(column: str) -> dict[str, Column]:
        value = F.col(column).cast("double")
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        return {
            "value_count": F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "distinct_count": F.hll_sketch_estimate(hll_sketch),
            **quartile_columns(approx_quartiles(value)),
        }

    return aggregate_columns(df, keys, columns, build_stats)


def describe_text(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute count, distinct count and mode per group and ``column_name``. Ties resolve to the smallest value."""
    long_df = df.select(
        *keys,
        explode_cases("column_name", {name: {"text": F.col(name)} for name in columns}),
    )
    value_counts_df = long_df.groupBy(*keys, "column_name", "text").agg(
        F.count("text").alias("copies")
    )
    mode = F.min(
        F.when(
            F.col("text").isNotNull(),
            F.struct((-F.col("copies")).alias("rank"), "text"),
        )
    )
    return value_counts_df.groupBy(*keys, "column_name").agg(
        F.sum("copies").alias("value_count"),
        F.count("text").alias("distinct_count"),
        mode["text"].alias("top_value"),
        (-mode["rank"]).alias("top_count"),
    )


def count_missing(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the null count and null ratio per group and ``column_name``, omitting columns without nulls."""

    def build_counts(column: str) -> dict[str, Column]:
        return {
            "missing_count": F.count_if(F.col(column).isNull()),
            "row_count": F.count("*"),
        }

    counts_df = aggregate_columns(df, keys, columns, build_counts).where(
        F.col("missing_count") > 0
    )
    return counts_df.withColumn(
        "missing_share", F.col("missing_count") / F.col("row_count")
    )


def summarize_loads(
    df: DataFrame, keys: Sequence[str], load_col: str, column: str
) -> DataFrame:
    """Build a fixed-size summary of ``column`` per group and load, which :func:`accumulate_loads` can merge."""
    value = F.col(column)
    return df.groupBy(*keys, load_col).agg(
        F.count(value).alias("value_count"),
        mean(value).alias("mean_value"),
        (F.var_pop(value) * F.count(value)).alias("squared_deviations"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
    )


def accumulate_loads(
    summaries_df: DataFrame, keys: Sequence[str], load_col: str
) -> DataFrame:
    """Compute cumulative statistics per group, up to and including each load, using only the summaries."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(load_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Center the means on the first one to avoid catastrophic cancellation in the variance at high price levels.
    first_mean = F.col("origin")
    count = F.col("value_count")
    delta = F.col("mean_value") - first_mean
    totals_df = summaries_df.withColumn(
        "origin", F.first("mean_value", ignorenulls=True).over(window)
    ).select(
        *keys,
        load_col,
        first_mean,
        F.sum(count).over(window).alias("value_count"),
        F.sum(count * delta).over(window).alias("shifts"),
        F.sum(F.col("squared_deviations") + count * delta * delta)
        .over(window)
        .alias("squares"),
        F.min("min_value").over(window).alias("min_value"),
        F.max("max_value").over(window).alias("max_value"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(window).alias("sketch"),
    )
    mean_delta = F.try_divide("shifts", count)
    variance = F.greatest(
        F.col("squares") - F.col("shifts") * mean_delta, F.lit(0.0)
    ) / (count - 1)
    stddev = F.when(F.col("min_value") == F.col("max_value"), 0.0).otherwise(
        F.sqrt(variance)
    )
    return totals_df.select(
        *keys,
        load_col,
        count,
        (first_mean + mean_delta).alias("mean_value"),
        F.when(count > 1, stddev).alias("std_value"),
        "min_value",
        "max_value",
        F.when(count > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias(
            "median_value"
        ),
    )
