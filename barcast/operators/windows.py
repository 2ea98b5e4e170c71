"""Sliding windows over numbered series.

Rows must have ``pos``, a contiguous index within the series. Each series is split into blocks by position, and
each block includes the few rows it needs from adjacent blocks, so the block size bounds every window partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import WINDOW_LENGTH
from barcast.operators.groups import Groups, sort_task_count
from barcast.session import shuffle_partition_count, task_slots

BLOCK_ROWS = 2048
_SHORT_BLOCK_ROWS = 256

# Split expensive windows into several tasks per slot, so that slots that free up late still get work.
_COSTLY_TASK_ROWS = 4096
_MAX_TASKS_PER_SLOT = 16


def _with_overlapping_blocks(
    rows: DataFrame, lookback: int, lookahead: int, block_rows: int
) -> DataFrame:
    """Add ``block_no``, replicating each row into every block whose ``lookback`` or ``lookahead`` covers it."""
    first_block = F.expr(f"greatest(pos - {lookahead}, 0) div {block_rows}")
    last_block = F.expr(f"(pos + {lookback}) div {block_rows}")
    return rows.withColumn("block_no", F.explode(F.sequence(first_block, last_block)))


def _drop_overlap_rows(rows: DataFrame, block_rows: int) -> DataFrame:
    return rows.where(F.expr(f"block_no = pos div {block_rows}")).drop("block_no")


def with_features(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    length: int = WINDOW_LENGTH,
    include_current: bool = False,
    block_rows: int = BLOCK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``features``: the ``length`` values preceding each row, oldest first, with nulls preserved.

    With ``include_current`` the window ends at the current row. Rows without a full window are dropped.
    ``partitions`` repartitions the blocks into that many partitions before the feature arrays inflate them.
    """
    window = Window.partitionBy(*keys, "block_no").orderBy("pos")
    min_lag = 0 if include_current else 1
    max_lag = min_lag + length - 1

    def build_lag_array(start: int, stop: int) -> Column:
        return F.array(
            *(
                F.lag(value, min_lag + offset).over(window)
                for offset in reversed(range(start, stop))
            )
        )

    # Lagging short subarrays needs about 2 * sqrt(length) window functions instead of one per value.
    subarray_length = math.isqrt(length)
    subarray_count = length // subarray_length
    subarrays = [
        F.lag("_run", subarray_length * offset).over(window)
        for offset in reversed(range(1, subarray_count))
    ]
    blocks_df = _with_overlapping_blocks(rows, max_lag, 0, block_rows)
    if partitions:
        blocks_df = blocks_df.repartition(partitions, *keys, "block_no")
    features = F.concat(
        build_lag_array(subarray_count * subarray_length, length), *subarrays, "_run"
    )
    windowed_df = blocks_df.withColumn(
        "_run", build_lag_array(0, subarray_length)
    ).withColumn("features", features)
    return (
        _drop_overlap_rows(windowed_df, block_rows)
        .where(F.col("pos") >= max_lag)
        .drop("_run")
    )


def series_windows(
    series: Groups,
    value: str,
    length: int = WINDOW_LENGTH,
    include_current: bool = False,
) -> Groups:
    """Apply :func:`with_features` to groups split by size, reshuffling only the large ones."""
    add_features = partial(
        with_features,
        keys=series.keys,
        value=value,
        length=length,
        include_current=include_current,
    )

    def add_features_to_large_groups(rows: DataFrame) -> DataFrame:
        # Spark would size the partitions by the narrow shuffled rows, not by the much wider windowed output.
        return add_features(
            rows,
            partitions=max(
                shuffle_partition_count(rows), series.large_keys.chunk_count
            ),
        )

    return series.dealt().transform(
        add_features, for_large=add_features_to_large_groups
    )


def is_complete(label_column: str) -> Column:
    """Return whether ``label_column`` and all ``features`` are non-null."""
    return F.col(label_column).isNotNull() & ~F.exists(
        "features", lambda feature: feature.isNull()
    )


def complete_examples(
    rows: DataFrame, keys: Sequence[str], value: str, balanced: bool = False
) -> DataFrame:
    """Return training or test examples with no nulls in their ``features`` or in the label column ``value``.

    ``balanced`` distributes them evenly across all task slots, for models with expensive inference.
    This triggers a count of ``rows``.
    """
    if not balanced:
        return with_features(rows, keys, value).where(is_complete(value))
    row_count = rows.count()
    inference_task_count = min(
        row_count // _COSTLY_TASK_ROWS,
        _MAX_TASKS_PER_SLOT * task_slots(rows.sparkSession),
    )
    task_count = max(
        shuffle_partition_count(rows), sort_task_count(row_count), inference_task_count
    )
    return with_features(
        rows, keys, value, block_rows=_SHORT_BLOCK_ROWS, partitions=task_count
    ).where(is_complete(value))


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` for each column; null at series boundaries."""
    window = Window.partitionBy(*keys, "block_no").orderBy("pos")
    lags = {f"previous_{column}": F.lag(column).over(window) for column in columns}
    leads = {f"next_{column}": F.lead(column).over(window) for column in columns}
    return _drop_overlap_rows(
        _with_overlapping_blocks(rows, 1, 1, block_rows).withColumns(lags | leads),
        block_rows,
    )


def with_next_step(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append one null placeholder row, flagged ``is_next``, to each series. Requires the ``size`` column."""
    flags = F.when(F.col("pos") == F.col("size") - 1, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_next = F.col("is_next")
    masked_columns = {
        name: F.when(~is_next, F.col(name))
        for name in rows.columns
        if name not in (*keys, "pos")
    }
    return rows.withColumn("is_next", F.explode(flags)).withColumns(
        {**masked_columns, "pos": F.col("pos") + is_next.cast("long")}
    )


def pack_segments(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    tag: str | None = None,
    length: int = WINDOW_LENGTH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pack series into one segment per ``block_no``, whose ``values`` start with the ``length`` preceding values.

    Every window and its label fall in exactly one segment. Models slide over the segments themselves, so each
    value is transferred roughly once instead of once per window. An optional ``tag`` column is collected into
    a parallel array of the same name.
    """
    packed_columns = {"values": value, **({tag: tag} if tag else {})}
    sorted_records = F.sort_array(
        F.collect_list(F.struct("pos", *packed_columns.values()))
    )
    return (
        _with_overlapping_blocks(rows, length, 0, block_rows)
        .groupBy(*keys, "block_no")
        .agg(sorted_records.alias("_cells"))
        .where(F.size("_cells") > length)
        .select(
            *keys,
            "block_no",
            *(
                F.col("_cells")[column].alias(name)
                for name, column in packed_columns.items()
            ),
        )
    )
