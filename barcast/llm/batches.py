"""Working through Arrow batches inside a task, a bounded piece at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# What a row costs besides its content, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64
_PYTHON_BATCH_ROWS = 256


def to_valid_utf8(column: str) -> Column:
    """The column as valid UTF-8, with null as the empty text."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def slice_bounds(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows whose sizes add up to about ``limit``. No row is cut."""
    costs = sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES
    numbers = (np.cumsum(costs) - costs) // limit
    cuts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in their order, about ``limit`` bytes at a time."""
    for texts in batches:
        for bounds in slice_bounds(pc.binary_length(texts).to_numpy(), limit):
            yield texts[bounds]


def iter_document_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in their order, about ``limit`` bytes of the column ``text`` at a time."""
    for batch in batches:
        for bounds in slice_bounds(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[bounds]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of some sequences starts once they are laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``[start, start + count)``, end to end."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def concat_bytes(values: pa.Array) -> bytes:
    """Strings or byte strings, none of them null, end to end."""
    large = values.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [large.offset, large.offset + len(large)]
    ]
    return data[first:last].to_pybytes() if last > first else b""


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and the offsets of the texts among them."""
    points = np.frombuffer(concat_bytes(texts).decode().encode("utf-32-le"), np.int32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterLookupTable:
    """Applies a function from character to non-negative integer to arrays, calling it once per distinct character."""

    def __init__(self, value_of: Callable[[str], int]):
        self._value_of = value_of
        self._values = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = self._values.take(points)
        if values.min(initial=0) >= 0:
            return values
        for point in np.flatnonzero(np.bincount(points[values < 0])).tolist():
            self._values[point] = self._value_of(chr(point))
        return self._values.take(points)


def map_rows(
    rows: DataFrame, convert: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order and as dicts, through ``convert``, which yields tuples of ``schema``."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(start, _PYTHON_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _PYTHON_BATCH_ROWS)
        )
        for results in batched(
            convert(row for part in parts for row in part.to_pylist()),
            _PYTHON_BATCH_ROWS,
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), layout, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=layout)

    return rows.mapInArrow(run, schema)
