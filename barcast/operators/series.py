"""Ordered groups: row numbering, forward fill and running maxima for series of any length."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.operators.broadcast import broadcast_if_small, join_null_safe
from barcast.operators.chunks import (
    CHUNK,
    SEQUENCE,
    chunk_offsets,
    range_partition_chunks,
    preceding_chunks_window,
    chunk_window,
)
from barcast.operators.groups import Groups, LargeKeys

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True, eq=False)
class Series(Groups):
    """One series per value of ``keys``. ``order`` must break all ties between distinct rows of a series."""

    order: tuple[str | Column, ...] = ()

    @classmethod
    def ordered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        census: DataFrame | None = None,
        row_cost: int | Column = 1,
    ) -> Self:
        """Group ``df`` into ordered series. For ``census`` and ``row_cost`` see :meth:`Groups.of`."""
        sizes = LargeKeys.find(df if census is None else census, keys, row_cost)
        return cls.divided(df, keys, *sizes).in_order(*order_by)

    @classmethod
    def single(cls, df: DataFrame, order_by: Sequence[str | Column]) -> Self:
        """Treat ``df`` as one series with the constant key ``series``, always distributed across tasks."""
        keyed_df = df.withColumn("series", F.lit(0))
        # A scan has no other rows to filter out, so materializing to scratch storage would save nothing.
        return replace(
            cls.divided(keyed_df, ["series"], LargeKeys.all_of(df)),
            large_is_costly=False,
        ).in_order(*order_by)

    def in_order(self, *order_by: str | Column) -> Self:
        """Set the sort order of series just created by :meth:`divided`, which must not have one yet."""
        if self.order:
            raise ValueError("the series already have an order")
        return replace(self, order=order_by)

    def numbered(self) -> Self:
        """Set ``pos``, the row's zero-based index in its series, and ``size``, the length of that series."""
        partitioned = self.dealt()
        pos = F.row_number().over(self._window()).cast("long") - 1
        small_df = partitioned.small.withColumns(
            {"pos": pos, "size": F.count("*").over(self._whole_group())}
        )
        if self.large is None:
            return replace(partitioned, small=small_df)

        chunked_df = self._chunked()
        with_offsets_df = self._with_chunk_figures(
            chunked_df, chunk_offsets(chunked_df, self.keys, F.lit(1))
        )
        # Newly created chunks have contiguous sequence numbers, so they need no window or shuffle.
        may_have_gaps = CHUNK in self.large.columns
        if may_have_gaps:
            with_offsets_df = self._by_chunk(with_offsets_df)
            pos_in_chunk = F.row_number().over(chunk_window(self.keys)) - 1
        else:
            pos_in_chunk = F.col(SEQUENCE) - F.col("_first")
        numbered_df = with_offsets_df.withColumns(
            {"pos": F.col("_before") + pos_in_chunk, "size": F.col("_total")}
        )
        large_df = numbered_df.drop("_held", "_first", "_before", "_total")
        return replace(
            partitioned, small=small_df, large=large_df, large_is_costly=may_have_gaps
        )

    def with_last_known(self, **values: Column) -> Self:
        """Forward fill: set each named column to its expression's last non-null value, including the current row."""
        return self._running(
            values,
            last_row=0,
            fold=lambda value: F.last(value, ignorenulls=True),
            of_chunk=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.col(SEQUENCE))
            ),
            merge=F.coalesce,
        )

    def with_earlier_max(self, **values: Column) -> Self:
        """Set each named column to its expression's maximum over the preceding rows; null for the first row."""
        return self._running(
            values, last_row=-1, fold=F.max, of_chunk=F.max, merge=F.greatest
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _whole_group(self) -> WindowSpec:
        # Reuse the sort order so that Spark computes running and whole-group aggregates in one pass.
        return self._window().rowsBetween(_START, _END)

    def _by_chunk(self, chunked_df: DataFrame) -> DataFrame:
        """Repartition to one chunk per task; hash partitioning would give some tasks several and others none."""
        return chunked_df.repartitionById(self.large_keys.chunk_count, CHUNK)

    def _with_chunk_figures(
        self, chunked_df: DataFrame, chunk_stats_df: DataFrame
    ) -> DataFrame:
        return join_null_safe(
            chunked_df, broadcast_if_small(chunk_stats_df), [*self.keys, CHUNK]
        )

    def _chunked(self) -> DataFrame:
        large_df = self._settled().large
        if CHUNK in large_df.columns:
            return large_df
        return range_partition_chunks(
            large_df, [*self.keys, *self.order], self.large_keys.chunk_count
        )

    def _running(
        self,
        values: Mapping[str, Column],
        last_row: int,
        fold: Callable[[Column], Column],
        of_chunk: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> Self:
        """Compute the running aggregate ``fold`` of each value, up to offset ``last_row`` from the current row.

        For large series, ``of_chunk`` is the group-by equivalent of ``fold`` over a whole chunk, and ``merge``
        combines the running aggregate within a chunk with the aggregate of all preceding chunks.
        """

        def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
            return {
                name: fold(value).over(window.rowsBetween(_START, last_row))
                for name, value in values.items()
            }

        partitioned = self.dealt()
        small_df = partitioned.small.withColumns(build_running_aggs(self._window()))
        if self.large is None:
            return replace(partitioned, small=small_df)

        chunked_df = self._chunked()
        prefix_columns = {name: f"_carried_{name}" for name in values}
        prefix_aggs_df = (
            chunked_df.groupBy(*self.keys, CHUNK)
            .agg(
                *(
                    of_chunk(value).alias(prefix_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    name: fold(F.col(name)).over(preceding_chunks_window(self.keys))
                    for name in prefix_columns.values()
                }
            )
        )
        within_chunk_aggs = build_running_aggs(chunk_window(self.keys))
        large_df = (
            self._by_chunk(self._with_chunk_figures(chunked_df, prefix_aggs_df))
            .withColumns(
                {
                    name: merge(within_chunk_aggs[name], F.col(prefix_columns[name]))
                    for name in values
                }
            )
            .drop(*prefix_columns.values())
        )
        return replace(
            partitioned, small=small_df, large=large_df, large_is_costly=True
        )
