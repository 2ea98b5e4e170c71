"""Join helpers. All table broadcasts go through the size check in this module."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import cached
from barcast.sinks.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly evaluate ``df`` for the right side of a join, broadcasting it if it is within the size limits.

    Size is measured on the executors. Larger tables are materialized to scratch storage for a shuffle join,
    where adaptive query execution splits skewed partitions. Lineage is truncated in both cases.
    """
    with cached(df):
        # The row limit bounds fixed-width columns; the JSON size bounds strings and arrays.
        json_size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        row_count, byte_count = df.agg(F.count("*"), json_size).first()
        if row_count > MAX_BROADCAST_ROWS or (byte_count or 0) > MAX_BROADCAST_BYTES:
            return materialize(df)
        return F.broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``stored_df`` rows whose ``key`` occurs in ``batch_df``, avoiding a shuffle for small batches."""
    batch_keys = broadcast_if_small(batch_df.select(*key).distinct())
    return stored_df.join(batch_keys, list(key), "left_semi").select(stored_df.columns)


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in grouping. Shared non-key columns come from ``right_df``."""
    key_aliases = {key: f"_joined_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    left_df = rows.drop(*(column for column in right_df.columns if column not in keys))
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
