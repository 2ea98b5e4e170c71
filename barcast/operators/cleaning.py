"""Imputation, detection and removal of missing values and outliers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import IQR_MULTIPLIER
from barcast.functions.labels import all_matching_labels
from barcast.functions.statistics import QUARTILES, is_outlier, mean, sample_std
from barcast.operators.groups import Groups, Quartiles
from barcast.operators.series import Series

AnyGroups = TypeVar("AnyGroups", bound=Groups)


def null_unless(column: str, only: Column | None) -> Column:
    """Return ``column`` where ``only`` is true and null elsewhere, so aggregates skip the other rows."""
    return F.col(column) if only is None else F.when(only, F.col(column))


def fill_forward(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill each column with its last non-null value, with no lookback limit. Leading nulls remain."""
    return series.with_last_known(**{column: F.col(column) for column in columns})


def drop_outliers(
    groups: AnyGroups,
    columns: Sequence[str],
    only: Column | None = None,
    factor: float = IQR_MULTIPLIER,
    tolerance: float = 0.0,
) -> AnyGroups:
    """Drop rows outside their group's IQR bounds, filtering one column at a time.

    Each column's bounds are computed from the rows that passed the previous columns' filters. Null values are
    never outliers, and rows that do not match ``only`` are always kept.
    """
    filtered = groups
    for column in columns:
        value = null_unless(column, only)
        with_quartiles = filtered.with_aggregates(_quartiles=Quartiles(value))
        filtered = with_quartiles.where(
            ~is_outlier(value, F.col("_quartiles"), factor, tolerance)
        ).drop("_quartiles")
    if len(columns) <= 1:
        return filtered
    # A window buffers and copies all rows once per column, so small groups process all columns in a single pass.
    return replace(
        filtered,
        small=_drop_small_group_outliers(
            groups.dealt(), columns, only, factor, tolerance
        ),
        is_together=False,
    )


def _drop_small_group_outliers(
    groups: Groups,
    columns: Sequence[str],
    only: Column | None,
    factor: float,
    tolerance: float,
) -> DataFrame:
    """Implement :func:`drop_outliers` for small groups, matching ``interpolate`` and ``is_outlier`` numerically."""

    def quantile(sorted_values: np.ndarray, probability: float) -> float:
        index = probability * (len(sorted_values) - 1)
        lower = sorted_values[math.floor(index)]
        upper = sorted_values[math.ceil(index)]
        fraction = index % 1
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper

    def filter_group(group):
        selected = group["_selected"].to_numpy()
        keep_mask = np.ones(len(group), bool)
        for column in columns:
            values = np.where(
                selected, group[column].to_numpy().astype(np.float64), np.nan
            )
            sorted_values = np.sort(values[keep_mask & ~np.isnan(values)])
            if len(sorted_values):
                q1 = quantile(sorted_values, QUARTILES[0])
                q3 = quantile(sorted_values, QUARTILES[2])
                margin = factor * (q3 - q1)
                keep_mask &= ~(
                    (values < q1 - margin - tolerance)
                    | (values > q3 + margin + tolerance)
                )
        return group.drop_columns("_selected").filter(keep_mask)

    flagged_df = groups.small.withColumn(
        "_selected", F.lit(True) if only is None else only.eqNullSafe(True)
    )
    return flagged_df.groupBy(*groups.keys).applyInArrow(
        filter_group, groups.small.schema
    )


def with_outlier_columns(
    groups: AnyGroups, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> AnyGroups:
    """Add ``outlier_columns``, listing the columns in which a row is outside its full group's IQR bounds."""
    quartiles = {f"_quartiles_{column}": Quartiles(F.col(column)) for column in columns}
    flags = {
        column: is_outlier(F.col(column), F.col(f"_quartiles_{column}"), factor)
        for column in columns
    }
    return (
        groups.with_aggregates(**quartiles)
        .with_columns(outlier_columns=all_matching_labels(flags))
        .drop(*quartiles)
    )


def with_z_score(groups: AnyGroups, column: str) -> AnyGroups:
    """Add ``z_score`` from the group's mean and sample standard deviation; null if the latter is zero or null."""
    value = F.col(column)
    with_stats = groups.with_aggregates(
        _mean=partial(mean, value), _std=partial(sample_std, value)
    )
    return with_stats.with_columns(
        z_score=F.try_divide(value - F.col("_mean"), "_std")
    ).drop("_mean", "_std")


def drop_sparse(
    groups: AnyGroups, columns: Sequence[str], max_null_ratio: float = 0.5
) -> AnyGroups:
    """Null out each group's sparse columns, then drop rows with too many nulls in the remaining columns.

    ``dropped_columns`` lists the nulled columns. Groups with no remaining columns are dropped entirely.
    """
    null_counts = {
        f"_missing_{column}": F.count_if(F.col(column).isNull()) for column in columns
    }
    sparse_flags = {
        column: F.col(f"_missing_{column}") > max_null_ratio * F.col("_rows")
        for column in columns
    }
    remaining_count = sum(
        (~is_sparse).cast("int") for is_sparse in sparse_flags.values()
    )
    row_null_count = sum(
        (~sparse_flags[column] & F.col(column).isNull()).cast("int")
        for column in columns
    )
    masked_columns = {
        column: F.when(~sparse_flags[column], F.col(column)) for column in columns
    }
    return (
        groups.with_aggregates(_rows=F.count("*"), **null_counts)
        .where(
            (remaining_count > 0) & (row_null_count <= max_null_ratio * remaining_count)
        )
        .with_columns(
            **masked_columns, dropped_columns=all_matching_labels(sparse_flags)
        )
        .drop("_rows", *null_counts)
    )
