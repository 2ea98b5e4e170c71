"""Collect values from one Spark job for use as literals in the next.

Values are passed as strings because Python dates and datetimes would be converted using the local time zone and
calendar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ObservedRange = Callable[[], list[str] | None]


def span_of(df: DataFrame, column: str) -> list[str] | None:
    """Return a column's ``[min, max]`` as strings, or None if it has no non-null values."""
    return _as_range(*df.agg(*_min_max_aggregates(column)).first())


def observe_range(df: DataFrame, column: str) -> tuple[DataFrame, ObservedRange]:
    """Compute :func:`span_of` as an observed metric, avoiding an extra scan.

    Return the DataFrame to write and a function that retrieves the range after the write.
    """
    observation = Observation()
    return df.observe(observation, *_min_max_aggregates(column)), lambda: _as_range(
        **observation.get
    )


def _min_max_aggregates(column: str) -> list[Column]:
    return [
        F.min(column).cast("string").alias("least"),
        F.max(column).cast("string").alias("greatest"),
    ]


def _as_range(least: str | None, greatest: str | None) -> list[str] | None:
    return None if least is None else [least, greatest]


def is_in_range(df: DataFrame, column: str, bounds: Sequence[str] | None) -> Column:
    """Check whether ``column`` is within ``bounds``, inclusive. Predicate pushdown lets Parquet skip pages."""
    return F.col(column).between(
        *(typed_literal(df, column, bound) for bound in bounds or (None, None))
    )


def typed_literal(df: DataFrame, column: str, value: str | None) -> Column:
    return F.lit(value).cast(df.schema[column].dataType)


def null_safe_isin(df: DataFrame, column: str, values: Iterable[str | None]) -> Column:
    """Check whether ``column`` is in ``values``. Null matches None, and the result is never null."""
    value_set, col = set(values), F.col(column)
    is_match = col.isNotNull() & col.isin(
        [typed_literal(df, column, value) for value in sorted(value_set - {None})]
    )
    return is_match | col.isNull() if None in value_set else is_match
