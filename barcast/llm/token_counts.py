"""Token counting with vectorized BPE: each iteration merges the lowest-ranked pair of every pre-token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from barcast.llm.batches import (
    CharacterLookupTable,
    to_valid_utf8,
    to_code_points,
    concat_bytes,
    lengths_to_offsets,
    iter_text_slices,
    expand_ranges,
)
from barcast.llm.vocabulary import Vocabulary

# Pre-tokens are deduplicated per slice before merging, so larger slices save work at the cost of memory.
_SLICE_BYTES = 3 << 20

_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 0
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    count_column: str = "n_tokens",
) -> DataFrame:
    """Add each text's total token count as ``count_column``, replacing any existing column of that name.

    Counts match the ``tokenizers`` library without truncation, padding or added special tokens; a special token
    string within a text counts as one token. Null and empty texts count as 0. All rows, including duplicates, and all
    other columns are preserved, and no shuffle is needed. The vocabulary must be lossless.
    """
    if not vocabulary.is_lossless:
        raise ValueError(
            "this vocabulary normalizes texts; count the tokens of encode_texts instead"
        )

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        return (
            pa.array(counter.count(texts))
            for texts in iter_text_slices(batches, _SLICE_BYTES)
        )

    return docs.withColumn(count_column, count(to_valid_utf8(text_column)))


class TokenCounter:
    """Vectorized token counter and encoder for batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._size = len(vocabulary.spellings)
        self._never = len(vocabulary.merges)
        left, right, self._merged = vocabulary.merges.T
        self._pairs = pd.Index(left.astype(np.int64) * self._size + right)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._byte_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )
        self._specials = "|".join(map(re.escape, vocabulary.special_ids))
        # Classify characters with the tokenizer's own regex engine so that both use the same Unicode version.
        self._erasers = [Replace(Regex(pattern), "") for pattern in _CLASS_PATTERNS]
        self._classes = CharacterLookupTable(self._class_of)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._specials:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._specials)
        return (
            _segment_sums(
                self._count_ordinary(segments.flatten()) + 1,
                segments.offsets.to_numpy(),
            )
            - 1
        )

    def encode_ordinary(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, treating special token strings as ordinary text."""
        pre_tokens, text_offsets = self._pre_tokens(texts)
        counts, symbols, pre_token_ids = self._surviving_symbols(pre_tokens.dictionary)
        indices = pre_tokens.indices.to_numpy()
        tokens = symbols[np.argsort(pre_token_ids, kind="stable")][
            expand_ranges(lengths_to_offsets(counts)[indices], counts[indices])
        ]
        return [
            tokens[start:stop]
            for start, stop in pairwise(
                lengths_to_offsets(counts[indices])[text_offsets].tolist()
            )
        ]

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, text_offsets = self._pre_tokens(texts)
        counts, _, _ = self._surviving_symbols(pre_tokens.dictionary)
        return _segment_sums(counts[pre_tokens.indices.to_numpy()], text_offsets)

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat, dictionary-encoded array of all pre-tokens and each text's offset into it."""
        code_points, offsets = to_code_points(texts)
        starts = self._pre_token_starts(code_points, offsets)
        data = concat_bytes(texts)
        lead_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(np.append(lead_bytes[starts], len(data))),
            pa.py_buffer(data),
        ]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return pre_tokens, np.searchsorted(starts, offsets)

    def _class_of(self, character: str) -> int:
        class_matches = [
            not normalizer.normalize_str(character) for normalizer in self._erasers
        ]
        return [*class_matches, True].index(True)

    def _pre_token_starts(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of ``SPACE_KEEPING_PATTERN`` matches in the concatenated texts."""
        classes = self._classes(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before non-whitespace. If it is a space, it joins the next pre-token.
        is_whitespace = classes == _WHITESPACE_CLASS
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + step]]
                positions = positions[code_points[positions + step] == ord(letter)]
            is_start[positions + 1] = False
            is_start[positions + 1 + len(suffix)] = True
        return np.flatnonzero(is_start[:-1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left.astype(np.int64) * self._size + right
        ).astype(np.int32)
        return np.where(ranks < 0, np.int32(self._never), ranks)

    def _surviving_symbols(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply BPE merges and return the token count per pre-token, the tokens, and each token's pre-token index.

        ``ranks`` holds the merge rank of each symbol paired with the next symbol in its pre-token.
        """
        data = np.frombuffer(concat_bytes(pre_tokens), np.uint8)
        counts = pc.binary_length(pre_tokens).to_numpy().copy()
        symbols = self._byte_ids.take(data)
        ranks = self._byte_ranks.take(data.astype(np.int32) * 256 + np.roll(data, -1))
        active = np.arange(len(counts))
        pre_token_ids = np.repeat(active.astype(np.int32), counts)
        ranks[lengths_to_offsets(counts)[1:] - 1] = self._never

        results = [(symbols[:0], pre_token_ids[:0])]
        while len(active):
            lengths = counts[active]
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != self._never
            finished = np.flatnonzero(~keep_mask)
            results.append((symbols.take(finished), pre_token_ids.take(finished)))
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[positions] = self._merged[ranks[positions]]
            np.subtract.at(counts, pre_token_ids[positions], 1)

            ranks[positions] = -1
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            ranks = ranks.take(keep_indices)
            pre_token_ids = pre_token_ids.take(keep_indices)
            active = active[min_ranks != self._never]

            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = self._never
            changed = np.concatenate(
                (merged[merged > 0] - 1, merged[merged < len(symbols) - 1])
            )
            changed = changed[pre_token_ids[changed] == pre_token_ids[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts, *map(np.concatenate, zip(*results))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in "aaaa", starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
