"""Word vectors by random indexing: a word's vector is the sum of the sparse random vectors of its context words.

See Sahlgren, "An introduction to random indexing" (2005). Words are hashed into a fixed number of buckets, so the
table size is independent of the corpus and no vocabulary needs to be built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import to_valid_utf8, iter_document_slices
from barcast.llm.words import Words, WordSplitter

# The non-zero entries of an index vector.
_SIGNS = np.array([1, -1, 1, -1])

# Decay scale of the repetition weight: it falls to 1/e when two vectors' cosine similarity is this far below 1.
_NEIGHBOUR_SMOOTHING_WIDTH = 0.025
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash bucket, or zeros for buckets unseen in the corpus."""

    table: np.ndarray

    @property
    def block_sizes(self) -> list[int]:
        """The width of each feature block in a pooled row."""
        return [self.table.shape[1], self.table.shape[1], 1, 1]

    def pool(self, words: Words) -> np.ndarray:
        """Return one row of pooled features per text, all zeros for a text without words.

        The features are the mean and standard deviation of the word vectors, the repetition rate (the fraction of
        vectors nearly identical to one of the next two), and the log word count.
        """
        buckets_by_text = np.split(
            _hash_to_buckets(words, len(self.table)), words.offsets[1:-1]
        )
        return np.array([self._pool_text(buckets) for buckets in buckets_by_text])

    def _pool_text(self, buckets: np.ndarray) -> np.ndarray:
        (sums, sum_squares), repetition_score = np.zeros((2, self.table.shape[1])), 0.0
        for start in range(0, len(buckets), _WORD_BATCH_SIZE):
            with_lookahead = self.table.take(
                buckets[start : start + _WORD_BATCH_SIZE + 2], axis=0
            )
            vectors = with_lookahead[:_WORD_BATCH_SIZE]
            sums += np.einsum("wd->d", vectors)
            sum_squares += np.einsum("wd,wd->d", vectors, vectors)
            cosines = [
                np.einsum("wd,wd->w", with_lookahead[:-2], shifted)
                for shifted in (with_lookahead[1:-1], with_lookahead[2:])
            ]
            repetition_score += float(
                np.exp((np.maximum(*cosines) - 1) / _NEIGHBOUR_SMOOTHING_WIDTH).sum()
            )
        count = max(len(buckets), 1)
        std_devs = np.sqrt(np.maximum(sum_squares / count - (sums / count) ** 2, 0))
        return np.concatenate(
            (sums / count, std_devs, [repetition_score / count, np.log1p(len(buckets))])
        )


def fit_word_vectors(
    docs: DataFrame,
    buckets: int = 1 << 15,
    dimensions: int = 48,
    window: int = 2,
    seed: int = 0,
    text_column: str = "text",
) -> WordVectors:
    """Fit unsupervised word vectors on the full corpus, using ``window`` context words on each side.

    Each task computes a table of partial sums, which Spark then aggregates. The sums are integers, so the result does
    not depend on the partitioning. Null and empty texts contribute nothing, and duplicate rows count each time.
    """
    dim_columns = [f"d{dimension}" for dimension in range(dimensions)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_vectors = np.random.default_rng(seed).integers(
            dimensions, size=(len(_SIGNS), buckets), dtype=np.int16
        )
        splitter = WordSplitter()
        sums = np.zeros((buckets, dimensions), np.int64)
        for batch in iter_document_slices(batches):
            _accumulate_context_vectors(
                sums, splitter(batch["text"]), index_vectors, window
            )
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [used_buckets, *np.ascontiguousarray(sums[used_buckets].T)],
            ["bucket", *dim_columns],
        )

    schema = ", ".join(f"{name} long" for name in ["bucket", *dim_columns])
    partial_sums = docs.select(to_valid_utf8(text_column).alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_columns))
        .toArrow()
    )

    table = np.zeros((buckets, dimensions), np.float32)
    if totals.num_rows:
        totals = totals.sort_by("bucket")
        contexts = _normalize_rows(
            np.column_stack([totals[name].to_numpy() for name in dim_columns])
        )
        # The most frequent words appear in every context, so subtract the mean to keep what distinguishes each word.
        table[totals["bucket"].to_numpy()] = _normalize_rows(
            contexts - contexts.mean(axis=0)
        )
    return WordVectors(table)


def _hash_to_buckets(words: Words, n_buckets: int) -> np.ndarray:
    """Return each word's hash bucket. The hash includes the word shape, since capitalization is a useful signal."""
    hashes = (words.hashes + (words.initials << 4 | words.rests)) * np.uint32(
        0x9E3779B1
    )
    return hashes.astype(np.int64) * n_buckets >> 32


def _accumulate_context_vectors(
    sums: np.ndarray, words: Words, index_vectors: np.ndarray, window: int
) -> None:
    buckets = _hash_to_buckets(words, len(sums))
    text_ids = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    for distance in range(1, window + 1):
        same_text = text_ids[distance:] == text_ids[:-distance]
        left = buckets[:-distance][same_text]
        right = buckets[distance:][same_text]
        for targets, neighbours in ((left, right), (right, left)):
            row_offsets = targets * sums.shape[1]
            for dim_indices, sign in zip(index_vectors, _SIGNS):
                np.add.at(
                    sums.reshape(-1), row_offsets + dim_indices.take(neighbours), sign
                )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
