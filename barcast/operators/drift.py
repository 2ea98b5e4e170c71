"""Drift and anomaly checks of eval and test against train, for groups that are already numbered and split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import HISTOGRAM_BINS
from barcast.functions.scaling import bin_index
from barcast.functions.splits import SPLITS, in_split
from barcast.functions.statistics import (
    iqr_bounds,
    has_drifted,
    is_outlier,
    mean,
    sample_std,
)
from barcast.operators.broadcast import join_null_safe
from barcast.operators.cleaning import null_unless
from barcast.operators.groups import Groups, Quartiles
from barcast.operators.reshape import aggregate_columns, explode_cases

_HELD_OUT_SPLITS = ("eval", "test")


def find_anomalies(
    groups: Groups,
    column: str,
    split: str = "eval",
    baselines_df: DataFrame | None = None,
) -> DataFrame:
    """Find missing values, outliers (by the split's own IQR bounds) and drift from train in a held-out split.

    ``pos`` must be contiguous within the split. Outliers are reported with their position in the split, and
    split-level anomalies with -1. If ``baselines_df`` provides each group's ``mean_value`` and ``std_value``,
    drift is measured against those and the train split is not used.
    """
    train_value = null_unless(column, in_split("train"))
    split_value = null_unless(column, in_split(split))
    if baselines_df is None:
        filtered = groups.where(in_split("train", split))
        train_aggs = {
            "train_mean": partial(mean, train_value),
            "train_std": partial(sample_std, train_value),
        }
    else:
        filtered = groups.where(in_split(split))
        train_aggs = {}
    with_stats = filtered.with_aggregates(
        first_pos=F.min(null_unless("pos", in_split(split))),
        missing=F.count_if(in_split(split) & F.col(column).isNull()),
        quartiles=Quartiles(split_value),
        **train_aggs,
        split_mean=partial(mean, split_value),
        split_std=partial(sample_std, split_value),
    )
    value = F.col(column)
    split_pos = F.col("pos") - F.col("first_pos")
    outlier_flag = is_outlier(value, F.col("quartiles"))
    lower, upper = iqr_bounds(F.col("quartiles"))

    def build_split_check(
        condition: Column, observed: Column, expected: Column
    ) -> dict[str, Column]:
        # Split-level statistics are repeated on every row, so report them only on the first.
        return {
            "found": condition & (split_pos == 0),
            "pos": F.lit(-1),
            "observed": observed,
            "expected": expected,
        }

    def build_drift_check(stat: str) -> dict[str, Column]:
        observed = F.col(f"split_{stat}")
        expected = F.col(f"train_{stat}")
        return build_split_check(
            has_drifted(observed, expected, F.col("train_std")), observed, expected
        )

    violated_bound = F.when(value < lower, lower).otherwise(upper)
    checks = {
        "missing_values": build_split_check(
            F.col("missing") > 0, F.col("missing").cast("double"), F.lit(0.0)
        ),
        "outlier": {
            "found": outlier_flag,
            "pos": split_pos,
            "observed": value,
            "expected": violated_bound,
        },
        "mean_drift": build_drift_check("mean"),
        "std_drift": build_drift_check("std"),
    }
    candidates_df = with_stats.where(
        in_split(split) & (outlier_flag | (split_pos == 0))
    ).rows
    if baselines_df is not None:
        baseline_stats = (
            F.col(f"{stat}_value").alias(f"train_{stat}") for stat in ("mean", "std")
        )
        # Only a group's first row needs the baseline. Adding the position to the join key spreads outliers across tasks.
        lookup_df = baselines_df.select(
            *groups.keys, F.lit(0).cast("long").alias("_place"), *baseline_stats
        )
        candidates_df = join_null_safe(
            candidates_df.withColumn("_place", split_pos),
            lookup_df,
            [*groups.keys, "_place"],
            "left",
        )
    return (
        candidates_df.select(*groups.keys, explode_cases("kind", checks))
        .where("found")
        .drop("found")
    )


def list_outliers(groups: Groups, columns: Sequence[str]) -> DataFrame:
    """Return one row per held-out row and ``column_name`` outside the IQR bounds of its split, train, or both."""
    split_aggs = {f"_own_{column}": Quartiles(F.col(column)) for column in columns}
    train_aggs = {
        f"_train_{column}": F.max(null_unless(f"_own_{column}", in_split("train")))
        for column in columns
    }
    with_quartiles = groups.by("split_name").with_aggregates(**split_aggs)
    # Only the first train row is needed to propagate the train quartiles to the other splits.
    filtered = replace(with_quartiles, keys=groups.keys).where(
        in_split(*_HELD_OUT_SPLITS) | (F.col("pos") == 0)
    )
    held_out_df = (
        filtered.with_aggregates(**train_aggs).where(in_split(*_HELD_OUT_SPLITS)).rows
    )

    def build_flags(column: str) -> dict[str, Column]:
        return {
            "observed": F.col(column).cast("double"),
            "outside_own": is_outlier(F.col(column), F.col(f"_own_{column}")),
            "outside_train": is_outlier(F.col(column), F.col(f"_train_{column}")),
        }

    long_df = held_out_df.select(
        "*",
        explode_cases(
            "column_name", {column: build_flags(column) for column in columns}
        ),
    )
    return long_df.where(F.col("outside_own") | F.col("outside_train")).drop(
        *split_aggs, *train_aggs, *columns
    )


def flag_drift(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Flag mean and standard deviation drift from train, per group, held-out split and ``column_name``."""

    def build_stats(column: str) -> dict[str, Column]:
        return {
            "split_mean": mean(F.col(column)),
            "split_std": sample_std(F.col(column)),
        }

    def get_train_stat(stat: str) -> Column:
        return F.max(null_unless(stat, in_split("train"))).over(
            Window.partitionBy(*keys, "column_name")
        )

    def build_drift_flag(stat: str) -> Column:
        drifted = has_drifted(
            F.col(f"split_{stat}"), F.col(f"train_{stat}"), F.col("train_std")
        )
        return F.coalesce(drifted, F.lit(False)).alias(f"{stat}_drift")

    return (
        aggregate_columns(df, [*keys, "split_name"], columns, build_stats)
        .withColumns(
            {
                "train_mean": get_train_stat("split_mean"),
                "train_std": get_train_stat("split_std"),
            }
        )
        .where(in_split(*_HELD_OUT_SPLITS))
        .select(
            *keys,
            "split_name",
            "column_name",
            "train_mean",
            "train_std",
            "split_mean",
            "split_std",
        )
        .select("*", build_drift_flag("mean"), build_drift_flag("std"))
    )


def distribution_distance(
    groups: Groups, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the L-infinity distance from the normalized train histogram, per group and held-out split.

    The bins cover the train range, plus an underflow and an overflow bin. Groups whose train range is
    missing or has zero width are excluded.
    """
    keys = groups.keys
    train_value = null_unless(column, in_split("train"))
    with_range = groups.where(F.col(column).isNotNull()).with_aggregates(
        scaler_min=F.min(train_value), scaler_max=F.max(train_value)
    )
    bin_counts_df = (
        with_range.where(F.col("scaler_min") < F.col("scaler_max"))
        .rows.groupBy(*keys, bin_index(F.col(column), bins).alias("bin_no"))
        .agg(*(F.count_if(in_split(split)).alias(split) for split in SPLITS))
    )
    proportions_df = bin_counts_df.withColumns(
        {
            f"{split}_share": F.try_divide(
                split, F.sum(split).over(Window.partitionBy(*keys))
            )
            for split in SPLITS
        }
    )
    diffs_by_split = {
        split: {
            "held": F.col(split),
            "gap": F.abs(F.col(f"{split}_share") - F.col("train_share")),
        }
        for split in _HELD_OUT_SPLITS
    }
    return (
        proportions_df.select(
            *keys, "bin_no", explode_cases("split_name", diffs_by_split)
        )
        .groupBy(*keys, "split_name")
        .agg(
            F.sum("held").alias("value_count"),
            F.sum(
                F.when(F.col("bin_no").isin(-1, bins), F.col("held")).otherwise(0)
            ).alias("outside_count"),
            F.max("gap").alias("distance"),
        )
        .where(F.col("value_count") > 0)
    )
