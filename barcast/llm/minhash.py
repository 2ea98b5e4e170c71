"""Shingling, MinHash signatures, LSH band keys and odd sketches.

For odd sketches, see Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from statistics import NormalDist

import numpy as np
from xxhash import xxh3_64_intdigest

from barcast.llm.batches import lengths_to_offsets

SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

_MIN_SAMPLES = 320
_MAX_BANDS = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER


class MinHasher:
    """Finds and verifies pairs of texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold shares no LSH band with probability ``miss_rate``, and the odd sketch filter
    rejects it at about the same rate. Both false negative rates drop quickly as similarity increases.
    """

    def __init__(
        self, threshold: float, shingle_words: int, miss_rate: float, seed: int = 0
    ):
        if not 0 < threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words

        def required_bands(rows: int) -> int:
            return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows)))

        # Use the most rows per band that the band limit allows, to minimize false positive candidates.
        self.band_rows = max(
            (rows for rows in range(1, 9) if required_bands(rows) <= _MAX_BANDS),
            default=1,
        )
        self.bands = required_bands(self.band_rows)
        self.samples = max(_MIN_SAMPLES, self.bands * self.band_rows)
        self.max_distance = self._max_distance(threshold, miss_rate)
        self._permutations = np.random.default_rng(seed).integers(
            0, 1 << 32, self.samples, np.uint32
        ) | np.uint32(1)

    def _max_distance(self, threshold: float, miss_rate: float) -> int:
        """Estimate the ``1 - miss_rate`` quantile of the sketch Hamming distance for a pair at the threshold."""
        flips = 2 * self.samples * (1 - threshold)
        decay = math.exp(-2 * flips / SKETCH_BITS)
        sampling_variance = 4 * self.samples * threshold * (1 - threshold) * decay**2
        collision_variance = SKETCH_BITS / 4 * (1 - decay**2) - flips * decay**2
        mean = SKETCH_BITS / 2 * (1 - decay)
        return math.ceil(
            NormalDist(mean, math.sqrt(sampling_variance + collision_variance)).inv_cdf(
                1 - miss_rate
            )
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes: one for a text shorter than a shingle, none if it is blank."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        shingle_hashes = word_hashes[:count].copy()
        for shift in range(1, width):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += word_hashes[shift : shift + count]
        shingle_hashes.sort()
        return np.concatenate(
            (
                shingle_hashes[:1],
                shingle_hashes[1:][shingle_hashes[1:] != shingle_hashes[:-1]],
            )
        )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.samples, len(starts)), np.uint32)
        for multiplier, row in zip(self._permutations, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint64)
        signatures[sizes > 0] = min_hashes.T
        return signatures

    def _numbered(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each MinHash value together with its index in the signature."""
        return _mix64(
            _mix64(
                signatures + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))
            )
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        banded = self._numbered(signatures)[:, : self.bands * self.band_rows]
        return (
            banded.reshape(len(signatures), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build odd sketches. Each MinHash value flips one bit, so shared values cancel when sketches are XORed."""
        bits = (self._numbered(signatures) >> np.uint64(40)).astype(
            np.int64
        ) % SKETCH_BITS
        flat_indices = bits + SKETCH_BITS * np.arange(len(signatures))[:, None]
        parities = (
            np.bincount(flat_indices.ravel(), minlength=len(signatures) * SKETCH_BITS)
            & 1
        )
        return (
            np.packbits(parities.astype(bool)).view(np.int64).reshape(-1, SKETCH_WORDS)
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distances between odd sketches."""
        decay = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
        return np.maximum(1 + SKETCH_BITS / (4 * self.samples) * np.log(decay), 0)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        n_shared = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        return (
            n_shared * self.threshold.denominator
            >= (len(left) + len(right) - n_shared) * self.threshold.numerator
        )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
