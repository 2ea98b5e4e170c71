"""Skew-aware grouped operations.

Rows are split in two by key frequency. Groups that fit in a task are shuffled once by key, and any chain of
operations on them runs as window functions in that stage. The few large groups are never sent to a single
task: their statistics are computed by partial aggregation and joined back. Both paths give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.functions.literals import null_safe_isin
from barcast.functions.statistics import QUARTILES, quartiles_of_sorted
from barcast.operators.broadcast import broadcast_if_small, join_null_safe
from barcast.operators.chunks import CHUNK, SEQUENCE, chunked_quartiles
from barcast.session import cached, task_slots
from barcast.sinks.scratch import materialize

# A group is large when its row count exceeds the input rows per task slot, clamped to these bounds. Below the
# minimum, distributing a group costs more than it saves; above the maximum, a task may run out of memory.
MIN_LARGE_ROWS = 100_000
MAX_GROUP_ROWS = 1_000_000
MAX_GROUP_ROWS_SETTING = "spark.barcast.maxGroupRows"

# Target rows per sort task. Spark sizes tasks by compressed bytes and caps their number at the session's
# shuffle partitions, but rows take many times that space once they are sorted or expanded into windows.
TASK_ROWS = 500_000

# Above this many large groups, all groups are treated as large instead of listing their keys.
MAX_LISTED_GROUPS = 2_000

# Chunks are only sorted and scanned, which can spill to disk, so a chunk may hold several times a low group limit.
_GROUPS_PER_CHUNK = 8


@dataclass(frozen=True)
class Quartiles:
    """Aggregate that returns the three exact, linearly interpolated quartiles of ``value`` as an array."""

    value: Column

    def __call__(self, window: WindowSpec | None) -> Column:
        """Build the quartile expression for small groups. Large groups use :func:`chunked_quartiles`."""
        if window is not None:
            return F.percentile(self.value, list(QUARTILES)).over(window)
        # In a groupBy, sorting a list is three times as fast as percentile. The lambda ensures it is sorted only once.
        sorted_values = F.sort_array(F.collect_list(self.value.cast("double")))
        return F.transform(F.array(sorted_values), quartiles_of_sorted)[0]


# A single aggregate function, or a callable that builds a compound aggregate for a window (or a groupBy, given None).
Aggregate = Column | Callable[[WindowSpec | None], Column]

Step = Callable[[DataFrame], DataFrame]


def _build_aggregate(aggregate: Aggregate, window: WindowSpec | None = None) -> Column:
    if not isinstance(aggregate, Column):
        return aggregate(window)
    return aggregate if window is None else aggregate.over(window)


def _aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, Aggregate]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(_build_aggregate(agg).alias(name) for name, agg in aggregates.items())
    )


@dataclass(frozen=True)
class LargeKeys:
    """A predicate matching the keys of large groups, and the number of chunks to split their rows into."""

    condition: Column
    chunk_count: int

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_cost: int | Column = 1
    ) -> tuple[Self | None, int]:
        """Detect skewed keys in ``rows``, weighting each row by ``row_cost``.

        Returns the large keys (None if every group fits in a task) and the total size of the remaining groups.
        """
        size = F.sum(F.lit(row_cost)).alias("_size")
        max_rows = _max_group_rows(rows)
        is_candidate = F.coalesce(
            F.col("_size") > min(MIN_LARGE_ROWS, max_rows), F.lit(False)
        )
        string_keys = (
            F.when(is_candidate, F.col(key).cast("string")).alias(key) for key in keys
        )
        # Groups too small to be candidates are summed into a single row, which sorts first.
        grouped_sizes = (
            rows.groupBy(*keys)
            .agg(size)
            .groupBy(is_candidate.alias("_is_long"), *string_keys)
        )
        ranked_df = grouped_sizes.agg(F.sum("_size").alias("_size")).orderBy(
            "_is_long", F.desc("_size")
        )
        top_groups = ranked_df.take(MAX_LISTED_GROUPS + 2)
        is_complete = len(top_groups) < MAX_LISTED_GROUPS + 2
        total_size = (
            sum(row["_size"] or 0 for row in top_groups)
            if is_complete
            else rows.agg(size).first()[0]
        )
        threshold = min(total_size / task_slots(rows.sparkSession), max_rows)
        large_groups = [
            row for row in top_groups if row["_is_long"] and row["_size"] > threshold
        ]
        if not large_groups:
            return None, total_size
        if len(large_groups) > MAX_LISTED_GROUPS:
            return cls(F.lit(True), _chunk_count(rows, total_size)), 0
        condition = reduce(
            and_,
            (
                null_safe_isin(rows, key, (row[key] for row in large_groups))
                for key in keys
            ),
        )
        large_size = sum(row["_size"] for row in large_groups)
        return cls(condition, _chunk_count(rows, large_size)), total_size - large_size

    @classmethod
    def all_of(cls, rows: DataFrame) -> Self:
        return cls(F.lit(True), _chunk_count(rows, rows.count()))


def sort_task_count(row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows in bounded memory."""
    return math.ceil(row_count / TASK_ROWS)


def _max_group_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def _chunk_count(rows: DataFrame, row_count: int) -> int:
    min_chunks = math.ceil(row_count / (_GROUPS_PER_CHUNK * _max_group_rows(rows)))
    return max(
        min_chunks, sort_task_count(row_count), 2 * task_slots(rows.sparkSession)
    )


@dataclass(frozen=True, eq=False)
class Groups:
    """Rows grouped by ``keys``, with the ``small`` and ``large`` groups in separate DataFrames."""

    keys: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None = None
    large_keys: LargeKeys | None = None
    # Whether each additional pass over ``large`` would repeat a shuffle or a full scan of the input.
    large_is_costly: bool = False
    # Upper bound on the row count of ``small`` (if counted), and whether it is already partitioned by key.
    small_rows: int = 0
    is_together: bool = False

    @staticmethod
    def of(
        rows: DataFrame,
        keys: Sequence[str],
        census: DataFrame | None = None,
        row_cost: int | Column = 1,
    ) -> Groups:
        """Group ``rows``, counting rows per key to detect skew.

        If given, ``census`` is counted instead: a DataFrame that is cheaper to read and has at least as many
        rows per key. ``row_cost`` weights rows that represent several records, such as a whole file.
        """
        return Groups.divided(
            rows,
            keys,
            *LargeKeys.find(rows if census is None else census, keys, row_cost),
        )

    @classmethod
    def divided(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        large_keys: LargeKeys | None,
        small_rows: int = 0,
    ) -> Self:
        """Group ``rows`` using precomputed large keys."""
        if large_keys is None:
            return cls(tuple(keys), rows, small_rows=small_rows)
        small_df = rows.where(~large_keys.condition)
        large_df = rows.where(large_keys.condition)
        return cls(
            tuple(keys),
            small_df,
            large_df,
            large_keys,
            large_is_costly=True,
            small_rows=small_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return (
            self.small
            if self.large is None
            else self.small.unionByName(self.large.drop(CHUNK, SEQUENCE))
        )

    def transform(self, step: Step, for_large: Step | None = None) -> Self:
        """Apply ``step`` to both DataFrames. It must preserve the keys and not need a whole group in one task."""
        large_df = None if self.large is None else (for_large or step)(self.large)
        return replace(self, small=step(self.small), large=large_df)

    def where(self, condition: Column) -> Self:
        return self.transform(lambda rows: rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        return self.transform(lambda rows: rows.withColumns(columns))

    def drop(self, *columns: str) -> Self:
        return self.transform(lambda rows: rows.drop(*columns))

    def by(self, *keys: str) -> Self:
        """Add ``keys`` to the grouping keys."""
        return replace(self, keys=(*keys, *self.keys))

    def regrouped(self, keys: Sequence[str]) -> Self:
        """Replace the grouping keys with ``keys``, which must include those used for skew detection."""
        return replace(self, keys=tuple(keys))

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Cache the rows with their current partitioning while several outputs are written from them."""
        with cached(self.small), (
            nullcontext() if self.large is None else cached(self.large)
        ):
            yield self

    def together(self) -> Self:
        """Repartition the small groups by key while their rows are still narrow, to avoid a later shuffle."""
        if (partitioned := self.dealt()).is_together:
            return partitioned
        return replace(self, small=self.small.repartition(*self.keys), is_together=True)

    def dealt(self) -> Self:
        """Repartition the small groups by key if needed to bound task size. Call before whole-group operations."""
        task_count = sort_task_count(self.small_rows)
        slot_count = task_slots(self.small.sparkSession)
        if self.is_together or task_count <= slot_count:
            return self
        partition_count = slot_count * math.ceil(task_count / slot_count)
        return replace(
            self,
            small=self.small.repartition(partition_count, *self.keys),
            is_together=True,
        )

    def join(
        self, lookup_df: DataFrame, how: str = "inner", in_place: bool = False
    ) -> Self:
        """Join a lookup table with at most one row per group, broadcasting its large-group rows if they fit.

        Use ``in_place`` when the small groups are already partitioned by key: it forces a sort-merge join, so
        only the lookup table is shuffled.
        """
        keys = list(self.keys)
        small_df = self.small.join(
            lookup_df.hint("merge") if in_place else lookup_df, keys, how
        )
        if self.large is None:
            return replace(self, small=small_df)
        skewed_lookup_df = broadcast_if_small(
            lookup_df.where(self.large_keys.condition)
        )
        return replace(
            self, small=small_df, large=self.large.join(skewed_lookup_df, keys, how)
        )

    def aggregate(self, **aggregates: Aggregate) -> DataFrame:
        """Return one row per group, with its keys and the named aggregates."""
        needs_all_values = any(
            isinstance(agg, Quartiles) for agg in aggregates.values()
        )
        small_df = _aggregate_by_keys(
            (self.dealt() if needs_all_values else self).small, self.keys, aggregates
        )
        if self.large is None:
            return small_df
        # The count ensures that groups with no values for the quartiles still get a row.
        large_df = self._settled()._aggregate_large(
            {"_size": F.count("*"), **aggregates}
        )
        return small_df.unionByName(large_df.drop("_size"))

    def with_aggregates(self, **aggregates: Aggregate) -> Self:
        """Add the named group aggregates to every row."""
        partitioned = self.dealt()
        window = self._whole_group()
        small_df = partitioned.small.withColumns(
            {name: _build_aggregate(agg, window) for name, agg in aggregates.items()}
        )
        if self.large is None:
            return replace(partitioned, small=small_df)
        materialized = partitioned._settled()
        agg_df = broadcast_if_small(materialized._aggregate_large(aggregates))
        return replace(
            materialized,
            small=small_df,
            large=join_null_safe(materialized.large, agg_df, self.keys, "left"),
        )

    def _whole_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def _settled(self) -> Self:
        """Materialize the large groups if they are expensive to recompute."""
        if not self.large_is_costly:
            return self
        return replace(self, large=materialize(self.large), large_is_costly=False)

    def _aggregate_large(self, aggregates: dict[str, Aggregate]) -> DataFrame:
        quartile_inputs = {
            name: agg.value
            for name, agg in aggregates.items()
            if isinstance(agg, Quartiles)
        }
        mergeable_aggs = {
            name: agg for name, agg in aggregates.items() if name not in quartile_inputs
        }
        agg_dfs = []
        if mergeable_aggs:
            agg_dfs.append(_aggregate_by_keys(self.large, self.keys, mergeable_aggs))
        if quartile_inputs:
            agg_dfs.append(
                chunked_quartiles(
                    self.large, self.keys, quartile_inputs, self.large_keys.chunk_count
                )
            )
        return reduce(
            lambda left, right: join_null_safe(left, right, self.keys, "left"), agg_dfs
        )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_cost: int = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, handling skewed join keys."""
    return Groups.of(rows, keys, row_cost=row_cost).join(lookup_df, how).rows
