"""Arrow helpers for passing series segments from Spark to NumPy and aggregating the resulting vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.constants import WINDOW_LENGTH
from barcast.session import shuffle_partition_count

# Maximum number of partial sums per key to combine in the final aggregation.
FAN_IN = 32

_VECTORS_PER_BATCH = 256

KeyedVector = tuple[tuple, np.ndarray]


def complete_windows(values: np.ndarray) -> np.ndarray:
    """Return the sliding windows with no missing values, one per row, with the label in the last column."""
    windows = np.lib.stride_tricks.sliding_window_view(values, WINDOW_LENGTH + 1)
    return (
        windows[~np.isnan(windows).any(axis=1)] if np.isnan(values).any() else windows
    )


def iter_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield each list in an Arrow column as a NumPy array, converting numeric nulls to NaN."""
    return (cell.values.to_numpy(zero_copy_only=False) for cell in column)


def iter_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterable[tuple]:
    return (
        zip(*(batch[key].to_pylist() for key in keys), strict=True)
        if keys
        else [()] * batch.num_rows
    )


def sum_consecutive_by_key(
    vectors: Iterable[KeyedVector], key_fields: Sequence[pa.Field]
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive vectors with the same key. Yield batches of ``key_fields`` plus a binary ``vector`` column."""
    schema = pa.schema([*key_fields, pa.field("vector", pa.binary())])
    sums = (
        (*key, sum(vector for _, vector in group).astype(np.float64).tobytes())
        for key, group in groupby(vectors, itemgetter(0))
    )
    for rows in batched(sums, _VECTORS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], schema=schema
        )


def tree_sum_vectors(
    partials_df: DataFrame, order_col: str | None = None, num_buckets: int = FAN_IN
) -> DataFrame:
    """Sum ``vector``, grouping by the remaining columns, into at most ``num_buckets`` partial sums per key.

    ``order_col`` optionally names a column that numbers the rows within each key. It fixes the summation order, so
    the result, including floating-point rounding, is independent of partitioning.
    """
    keys = [name for name in partials_df.columns if name not in ("vector", order_col)]
    salted_keys = [*keys, "_salt"]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        vectors = (
            (key, np.frombuffer(vector.as_py()))
            for batch in chain([first_batch], batches)
            for key, vector in zip(
                iter_keys(batch, salted_keys), batch["vector"], strict=True
            )
        )
        yield from sum_consecutive_by_key(
            vectors, [first_batch.schema.field(key) for key in salted_keys]
        )

    indexed_df = partials_df.withColumn(
        "_source", F.col(order_col) if order_col else F.spark_partition_id()
    )
    salted_df = indexed_df.withColumn(
        "_salt", F.col("_source") % num_buckets
    ).repartition(*salted_keys)
    sorted_df = salted_df.sortWithinPartitions(*salted_keys, "_source")
    return sorted_df.mapInArrow(
        sum_partition, sorted_df.select(*salted_keys, "vector").schema
    ).drop("_salt")


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[dict]],
    result_schema: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to the records of each key and add the key columns to its output. Groups must be small.

    ``result_schema`` is the DDL schema of the records that ``func`` yields; omitted columns are null. ``carry`` lists
    passthrough columns that are constant within a group.
    """
    retained_cols = (*keys, *carry)
    schema = StructType(
        [
            *(df.schema[name] for name in retained_cols),
            *StructType.fromDDL(result_schema),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(group):
        records = group.to_pylist()
        group_values = {name: records[0][name] for name in retained_cols}
        return pa.Table.from_pylist(
            [group_values | result for result in func(records)], arrow_schema
        )

    repartitioned_df = df.repartition(shuffle_partition_count(df), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def sum_encoded_vectors(encoded_vectors: Iterable[bytes]) -> np.ndarray:
    """Sum serialized ``vector`` values, sorting them first so the result is independent of input order."""
    return np.sum([np.frombuffer(vector) for vector in sorted(encoded_vectors)], axis=0)
