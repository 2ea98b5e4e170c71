"""Deduplication by key, unpivoting, and single evaluation of expensive columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.session import shuffle_partition_count

_EXPLODE_BATCH_SIZE = 1024


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    other_columns = [
        column
        for column in rows.columns
        if column not in (*keys, *order_by, *aggregates)
    ]
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduped_df.select(*keys, "_row.*", *aggregates).select(
        *dict.fromkeys([*rows.columns, *aggregates])
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with any ``aggregates`` computed over all rows of that key.

    This uses an aggregation, so each task shuffles only one row per key, even for skewed keys.
    """
    return _one_per_key(rows, keys, order_by, F.max, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _one_per_key(rows, keys, order_by, F.min, {})


def explode_cases(
    label_column: str, cases: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per case: its name in ``label_column``, then its columns."""
    structs = (
        F.struct(
            F.lit(case).alias(label_column),
            *(expr.alias(column) for column, expr in columns.items()),
        )
        for case, columns in cases.items()
    )
    return F.inline(F.array(*structs))


def aggregate_columns(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute each column's aggregates in a single pass, returning one row per group and ``column_name``."""
    structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in build_aggs(column).items()),
        )
        for column in columns
    )
    return (
        rows.groupBy(*keys)
        .agg(F.array(*structs).alias("_records"))
        .select(*keys, F.inline_outer("_records"))
    )


def explode_range(
    rows: DataFrame, output_column: str, start: Column, stop: Column
) -> DataFrame:
    """Repeat each row for every integer in ``[start, stop)``, storing the integer in ``output_column``.

    The range is exploded in two steps with a shuffle between them, to distribute long ranges across tasks.
    """
    batch_start = F.col("_piece")
    return (
        rows.where(start < stop)
        .withColumn(
            "_piece",
            F.explode(
                F.sequence(
                    start, F.greatest(stop - 1, start), F.lit(_EXPLODE_BATCH_SIZE)
                )
            ),
        )
        .repartition(shuffle_partition_count(rows), *rows.columns, batch_start)
        .withColumn(
            output_column,
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + _EXPLODE_BATCH_SIZE, stop) - 1
                )
            ),
        )
        .drop("_piece")
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines the expression of a projected column into every filter and lambda that uses it. It
    cannot inline the output of a generator.
    """
    record = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(record)))
