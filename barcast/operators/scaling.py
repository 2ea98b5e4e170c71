"""Min-max scalers for multiple columns, as a table that can be stored and applied later."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.scaling import SCALER_COLUMNS, scale, unscale
from barcast.operators.groups import Groups
from barcast.operators.reshape import aggregate_columns


def fit_scalers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``scaler_min`` and ``scaler_max`` per group and ``column_name``; both are null for all-null columns."""

    def build_min_max_aggs(column: str) -> dict[str, Column]:
        return {
            "scaler_min": F.min(column).cast("double"),
            "scaler_max": F.max(column).cast("double"),
        }

    return aggregate_columns(df, keys, columns, build_min_max_aggs)


def apply_scalers(
    groups: Groups, scalers_df: DataFrame, columns: Sequence[str]
) -> Groups:
    """Scale ``columns`` with their group's scalers. Values without a scaler become null."""
    return _transform_with_scalers(groups, scalers_df, columns, scale)


def invert_scalers(
    groups: Groups, scalers_df: DataFrame, columns: Sequence[str]
) -> Groups:
    """Convert scaled ``columns`` back to their original units."""
    return _transform_with_scalers(groups, scalers_df, columns, unscale)


def _transform_with_scalers(
    groups: Groups,
    scalers_df: DataFrame,
    columns: Sequence[str],
    transform: Callable[[Column, str, str], Column],
) -> Groups:
    bounds = {
        f"_{column}_{bound}": F.max(
            F.when(F.col("column_name") == column, F.col(bound))
        )
        for column in columns
        for bound in SCALER_COLUMNS
    }
    pivoted_df = scalers_df.groupBy(*groups.keys).agg(
        *(expr.alias(name) for name, expr in bounds.items())
    )
    transformed_columns = {
        column: transform(
            F.col(column), f"_{column}_scaler_min", f"_{column}_scaler_max"
        )
        for column in columns
    }
    return (
        groups.join(pivoted_df, "left")
        .with_columns(**transformed_columns)
        .drop(*bounds)
    )
