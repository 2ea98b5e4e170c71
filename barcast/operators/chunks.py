"""Range-partition ordered groups that are too large for a single task into sorted chunks.

Order-dependent calculations run within each chunk. A summary table with one row per group and chunk propagates
counts or values to subsequent chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.functions.statistics import QUARTILES, interpolate
from barcast.operators.broadcast import broadcast_if_small, join_null_safe
from barcast.sinks.scratch import materialize

CHUNK = "_chunk"
SEQUENCE = "_sequence"


def range_partition_chunks(
    rows: DataFrame, order: Sequence[str | Column], chunk_count: int
) -> DataFrame:
    """Range-partition ``rows`` into sorted chunks of similar size.

    ``CHUNK`` holds the partition ID and ``SEQUENCE`` increases within each chunk. The result is materialized
    because Spark resamples the range boundaries every time it evaluates the plan.
    """
    sorted_df = rows.repartitionByRange(chunk_count, *order).sortWithinPartitions(
        *order
    )
    return materialize(
        sorted_df.withColumns(
            {CHUNK: F.spark_partition_id(), SEQUENCE: F.monotonically_increasing_id()}
        )
    )


def chunk_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the ordered rows of one group within one chunk."""
    return Window.partitionBy(CHUNK, *keys).orderBy(SEQUENCE)


def preceding_chunks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding chunks, for a table with one row per group and chunk."""
    return (
        Window.partitionBy(*keys)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def chunk_offsets(
    chunked_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute weight totals and offsets per group and chunk.

    ``weight`` is summed over the chunk (``_held``), the preceding chunks (``_before``) and the whole group
    (``_total``). ``_first`` is the group's first ``SEQUENCE`` value in the chunk.
    """
    chunk_totals = chunked_df.groupBy(*keys, CHUNK).agg(
        F.sum(weight).alias("_held"), F.min(SEQUENCE).alias("_first")
    )
    return chunk_totals.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_held").over(preceding_chunks_window(keys)), F.lit(0)
            ),
            "_total": F.sum("_held").over(Window.partitionBy(*keys)),
        }
    )


def chunked_quartiles(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    chunk_count: int,
) -> DataFrame:
    """Compute exact, linearly interpolated quartiles of each measure, for groups of any size.

    Distinct values are counted first and then range-partitioned into chunks. The chunk totals identify the few
    chunks that contain a target rank, and only those are ranked.
    """
    group_keys = [*keys, "_measure"]
    values = F.array(*(measure.cast("double") for measure in measures.values()))
    value_counts = (
        rows.select(*keys, F.posexplode(values).alias("_measure", "_value"))
        .where(F.col("_value").isNotNull())
        .groupBy(*group_keys, "_value")
        .agg(F.count("*").alias("_copies"))
    )
    chunked_df = range_partition_chunks(
        value_counts, [*group_keys, "_value"], chunk_count
    )

    positions = [quantile * (F.col("_total") - 1) for quantile in QUARTILES]
    target_ranks = [
        rank for position in positions for rank in (F.floor(position), F.ceil(position))
    ]
    last_rank = F.col("_before") + F.col("_held") - 1
    target_chunks = chunk_offsets(chunked_df, group_keys, F.col("_copies")).where(
        reduce(
            or_, (rank.between(F.col("_before"), last_rank) for rank in target_ranks)
        )
    )
    ranked_df = join_null_safe(
        chunked_df, broadcast_if_small(target_chunks), [*group_keys, CHUNK]
    ).withColumn(
        "_through", F.col("_before") + F.sum("_copies").over(chunk_window(group_keys))
    )

    def interpolate_at(position: Column) -> Column:
        lower = F.min(F.when(F.col("_through") > F.floor(position), F.col("_value")))
        upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col("_value")))
        return interpolate(lower, upper, F.max(position - F.floor(position)))

    quartiles_df = ranked_df.groupBy(*group_keys).agg(
        F.array(*map(interpolate_at, positions)).alias("_quartiles")
    )
    return quartiles_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_measure") == index, F.col("_quartiles"))).alias(name)
            for index, name in enumerate(measures)
        )
    )
