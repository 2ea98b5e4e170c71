"""Price history cleaning jobs: forward fill, outlier and sparse data removal, and audit metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import IQR_MULTIPLIER, VALUE_COLUMNS, WINDOW_LENGTH
from barcast.functions.splits import in_split
from barcast.functions.statistics import (
    SKETCH_SIZE,
    iqr_bounds,
    is_outlier,
    approx_quartiles,
)
from barcast.operators import cleaning
from barcast.operators.bars import BAR_KEY, bar_series, price_series
from barcast.operators.groups import Groups, Quartiles, lookup
from barcast.operators.splitting import split_in_order
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table

_BAR_COLUMNS = ("bar_id", *BAR_KEY, *VALUE_COLUMNS)


def _read_symbol_groups(spark: SparkSession, data_dir: str) -> Groups:
    return Groups.of(
        read_table(spark, data_dir, "price_bars").select(*_BAR_COLUMNS), ["symbol"]
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in all value columns, per symbol."""
    null_count = sum(F.col(column).isNull().cast("int") for column in VALUE_COLUMNS)
    series = bar_series(read_table(spark, data_dir, "price_bars")).with_columns(
        missing_before=null_count
    )
    filled = cleaning.fill_forward(series, VALUE_COLUMNS).rows
    return filled.select(
        *_BAR_COLUMNS, (F.col("missing_before") - null_count).alias("filled_count")
    )


def iqr_filter_sequential(
    spark: SparkSession, data_dir: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove outlier bars column by column, computing each column's IQR bounds from the remaining bars."""
    return cleaning.drop_outliers(
        _read_symbol_groups(spark, data_dir), VALUE_COLUMNS, factor=factor
    ).rows


def iqr_filter_joint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Flag each bar's outlier columns, checking all at once, and write the bars partitioned by ``kept``."""
    flagged = cleaning.with_outlier_columns(
        _read_symbol_groups(spark, data_dir), VALUE_COLUMNS, factor
    ).rows
    table = Workspace(spark, out_dir).table("judged_bars")
    stored = table.write(
        flagged.withColumn("kept", F.col("outlier_columns") == ""),
        partition_by=["kept"],
    )
    return stored.select("bar_id", "symbol", "kept", "outlier_columns")


def approx_iqr_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Remove open price outliers using approximate quartiles, which avoid a sort and use constant memory.

    The quantile sketch is non-deterministic, so the quartiles are materialized before use.
    """
    workspace = Workspace(spark, out_dir)
    bars = read_table(spark, data_dir, "price_bars").select(*_BAR_COLUMNS)
    symbol_stats = workspace.table("approx_quartiles").write(
        bars.groupBy("symbol").agg(
            F.count("*").alias("row_count"),
            approx_quartiles(F.col("open_price"), sketch_size).alias("quartiles"),
        )
    )
    with_quartiles = lookup(bars, symbol_stats, ["symbol"], "inner")
    inliers = with_quartiles.where(
        ~is_outlier(F.col("open_price"), F.col("quartiles"))
    ).select(*_BAR_COLUMNS)
    inlier_counts = (
        workspace.table("approx_kept_bars").write(inliers).groupBy("symbol").count()
    )
    return symbol_stats.join(inlier_counts, "symbol").select(
        "symbol",
        "row_count",
        F.col("quartiles")[0].alias("q1"),
        F.col("quartiles")[2].alias("q3"),
        (F.col("row_count") - F.col("count")).alias("dropped_count"),
        F.col("count").alias("kept_count"),
    )


def zscore_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return open prices more than ``threshold`` standard deviations from their symbol's mean."""
    open_prices = _read_symbol_groups(spark, data_dir).where(
        F.col("open_price").isNotNull()
    )
    outliers = cleaning.with_z_score(open_prices, "open_price").where(
        F.abs("z_score") > threshold
    )
    return outliers.rows.select("bar_id", *BAR_KEY, "open_price", "z_score")


def sparse_data_drop(
    spark: SparkSession, data_dir: str, max_null_ratio: float = 0.5
) -> DataFrame:
    """Drop each symbol's columns, then its rows, that have too many nulls to impute."""
    filtered = cleaning.drop_sparse(
        _read_symbol_groups(spark, data_dir), VALUE_COLUMNS, max_null_ratio
    )
    return filtered.rows.drop("bar_time")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how splitting, forward fill and outlier removal affect each symbol's training open prices."""
    is_train = in_split("train")
    filled_price = cleaning.null_unless("filled", is_train)
    with_quartiles = (
        split_in_order(price_series(read_table(spark, data_dir, "price_bars")))
        .with_last_known(filled=F.col("price"))
        .with_aggregates(quartiles=Quartiles(filled_price))
    )
    lower, upper = iqr_bounds(F.col("quartiles"))
    outlier_count = F.count_if(is_outlier(filled_price, F.col("quartiles")))
    return with_quartiles.rows.groupBy("symbol").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(F.col("price").isNull() & filled_price.isNotNull()).alias(
            "filled_rows"
        ),
        F.count_if(is_train & filled_price.isNull()).alias("unfilled_rows"),
        F.max(lower).alias("lower_fence"),
        F.max(upper).alias("upper_fence"),
        outlier_count.alias("dropped_rows"),
        F.greatest(
            F.count(filled_price) - outlier_count - WINDOW_LENGTH, F.lit(0)
        ).alias("usable_windows"),
    )
