"""Second moments of windows: sufficient statistics for fitting and evaluating a linear forecaster.

The moments form a small matrix whose size is independent of the window count, and they are additive across tasks.
A single pass over a series therefore supports any number of fits, tuning trials, epochs and evaluations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barcast.constants import WINDOW_LENGTH
from barcast.models.batches import (
    KeyedVector,
    tree_sum_vectors,
    iter_arrays,
    complete_windows,
    iter_keys,
    sum_consecutive_by_key,
    sum_encoded_vectors,
)
from barcast.operators.groups import Groups
from barcast.operators.windows import pack_segments

_ROUNDING_NOISE = 1e-15


class LinearModel(NamedTuple):
    intercept: float
    weights: np.ndarray

    @classmethod
    def of(cls, record: Mapping) -> LinearModel:
        return cls(record["intercept"], np.array(record["weights"]))


@dataclass(frozen=True)
class Moments:
    """Gram matrix of the terms ``1, last, older values - last, label - last`` over a set of windows.

    Centering each window on its last value avoids losing floating-point precision to the price level.
    """

    products: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray) -> Self:
        last = windows[:, -2:-1]
        terms = np.hstack(
            [np.ones_like(last), last, windows[:, :-2] - last, windows[:, -1:] - last]
        )
        return cls(terms.T @ terms)

    @classmethod
    def unpack(cls, triangle: np.ndarray) -> Self:
        size = math.isqrt(2 * len(triangle))
        lower = np.zeros((size, size))
        lower[np.tri(size, dtype=bool)] = triangle
        return cls(lower + np.tril(lower, -1).T)

    def pack(self) -> np.ndarray:
        """Return the flattened lower triangle of the symmetric matrix."""
        return self.products[np.tri(len(self.products), dtype=bool)]

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products)

    @property
    def count(self) -> int:
        return int(self.products[0, 0])

    @property
    def length(self) -> int:
        return len(self.products) - 2

    def plain(self) -> np.ndarray:
        """Return the Gram matrix of the uncentered terms ``1, values, label``."""
        identity = np.eye(self.length + 2)
        intercept = identity[0]
        last = identity[1]
        older = identity[2:-1]
        label = identity[-1]
        transform = np.vstack([intercept, older + last, last, label + last])
        return transform @ self.products @ transform.T

    def mse(self, model: LinearModel) -> float:
        """Return the model's mean squared error over the windows."""
        residual_coefs = np.concatenate(
            [[-model.intercept, 1 - model.weights.sum()], -model.weights[:-1], [1.0]]
        )
        sse = residual_coefs @ self.products @ residual_coefs
        tolerance = _ROUNDING_NOISE * (
            np.abs(residual_coefs) @ np.abs(self.products) @ np.abs(residual_coefs)
        )
        return float(sse) / self.count if sse > tolerance else 0.0


def _compute_partial_moments(
    segments_df: DataFrame, keys: Sequence[str], tag: str | None
) -> DataFrame:
    """Compute segment moments, pre-aggregated within each task by ``keys`` and the ``tag`` of each window's label."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[KeyedVector]:
        tags = iter_arrays(batch[tag]) if tag else None
        for key, values in zip(
            iter_keys(batch, keys), iter_arrays(batch["values"]), strict=True
        ):
            for tag_key, segment in (
                _split_by_tag(values, next(tags)) if tag else [((), values)]
            ):
                windows = complete_windows(segment)
                if len(windows):
                    yield (*key, *tag_key), Moments.of(windows).pack()

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_fields = [batch.schema.field(key) for key in keys]
            if tag:
                key_fields.append(
                    pa.field(tag, batch.schema.field(tag).type.value_type)
                )
            yield from sum_consecutive_by_key(compute_batch_moments(batch), key_fields)

    schema = StructType([segments_df.schema[key] for key in keys])
    if tag:
        schema.add(tag, segments_df.schema[tag].dataType.elementType)
    return segments_df.mapInArrow(
        compute_partition_moments, schema.add("vector", "binary")
    )


def _split_by_tag(
    values: np.ndarray, tags: np.ndarray
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Split a segment wherever the label's tag changes. Each slice includes the lookback window for its first label."""
    label_tags = tags[WINDOW_LENGTH:]
    boundaries = [
        0,
        *(np.flatnonzero(label_tags[1:] != label_tags[:-1]) + 1),
        len(label_tags),
    ]
    for start, stop in pairwise(boundaries):
        yield (label_tags[start],), values[start : stop + WINDOW_LENGTH]


def compute_series_moments(
    series: Groups, value: str, carry: Sequence[str] = (), tag: str | None = None
) -> DataFrame:
    """Reduce each row-numbered series to a few rows of partial moments, regardless of its length.

    ``carry`` lists passthrough columns that are constant within a series. If a ``tag`` column is given, windows are
    also grouped by the tag of their label row.
    """
    keys = [*series.keys, *carry]
    small_moments_df = _compute_partial_moments(
        pack_segments(series.dealt().small, keys, value, tag), keys, tag
    )
    if series.large is None:
        return small_moments_df
    return small_moments_df.unionByName(
        tree_sum_vectors(
            _compute_partial_moments(
                pack_segments(series.large, keys, value, tag), keys, tag
            )
        )
    )


def compute_pooled_moments(splits: Groups) -> dict[str, Moments]:
    """Compute moments for each preprocessed split, pooled across symbols. Splits with no windows are omitted."""
    segments_df = splits.transform(
        lambda df: pack_segments(df, splits.keys, "scaled")
    ).rows
    partials = tree_sum_vectors(
        _compute_partial_moments(segments_df, ["split_name"], None)
    ).collect()
    return sum_moments_by(partials, "split_name")


def sum_moments_by(partials: Iterable[Mapping], key_col: str) -> dict[Any, Moments]:
    """Sum partial moments grouped by ``key_col`` and return them sorted by key."""
    vectors_by_key: dict[Any, list[bytes]] = {}
    for partial in partials:
        vectors_by_key.setdefault(partial[key_col], []).append(partial["vector"])
    return {
        key: Moments.unpack(sum_encoded_vectors(vectors))
        for key, vectors in sorted(vectors_by_key.items())
    }
