"""Approximate search for many passages at once: a q-gram filter, then banded alignment.

By the q-gram lemma, a text that contains a window of m characters with at most k edits shares at least
m + 1 - q (k + 1) of the window's q-grams, all within k + 1 adjacent diagonals. So the filter has no false negatives.
See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from barcast.llm.batches import lengths_to_offsets, slice_bounds, expand_ranges

_MAX_Q = 10
_MULTIPLIER = np.uint32(0x9E3779B1)

# A chunk of text is split in half recursively while its character count or q-gram hit count exceeds these limits.
MAX_STRETCH = 1 << 18
MAX_HITS = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 14


class Match(NamedTuple):
    """A passage window ``[first, first + length)`` matched in a text at edit distance ``edits``, ending at ``end``."""

    text: int
    passage: int
    first: int
    length: int
    edits: int
    end: int


def qgram_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    count = max(len(characters) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(q):
        hashes += characters[shift : shift + count].view(np.uint32)
        hashes *= _MULTIPLIER
    return hashes


def build_indexes(
    passages: dict[int, np.ndarray], window: int, error_rate: float
) -> list[QGramIndex]:
    """Index passages keyed by ID, with one index per q. Passages shorter than ``window`` may need a smaller q."""
    passage_ids_by_q = defaultdict(list)
    for passage_id, passage in passages.items():
        length = min(len(passage), window)
        # Use the largest q for which the lemma's hit threshold is at least a sixth of the window length.
        q = (length - length // 6) // (int(error_rate * length) + 1)
        passage_ids_by_q[min(q, _MAX_Q)].append(passage_id)
    return [
        QGramIndex(
            passage_ids,
            [passages[passage_id] for passage_id in passage_ids],
            q,
            window,
            error_rate,
        )
        for q, passage_ids in passage_ids_by_q.items()
    ]


class QGramIndex:
    """Inverted index of q-gram positions in concatenated passages. Windows slide over each passage with stride 1."""

    def __init__(
        self,
        ids: Sequence[int],
        passages: Sequence[np.ndarray],
        q: int,
        window: int,
        error_rate: float,
    ):
        self._q = q
        self._numbers = np.array(ids)
        self._characters = np.concatenate(passages)
        sizes = np.array([len(passage) for passage in passages])
        self._offsets = lengths_to_offsets(sizes)
        self._passage_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

        self._lengths = np.minimum(sizes, window)
        self._budgets = (error_rate * self._lengths).astype(int)
        self._max_edits = int(self._budgets.max())
        self._min_hits = int((self._lengths + 1 - q * (self._budgets + 1)).min())
        self._reach = window + self._max_edits

        index_pos = expand_ranges(self._offsets[:-1], sizes - q + 1)
        hashes = qgram_hashes(self._characters, q)[index_pos]
        self._places = index_pos[np.argsort(hashes)].astype(np.int32)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._grams = pd.Index(unique_hashes)
        self._gram_offsets = lengths_to_offsets(counts)
        # A sparse bitmap of hash prefixes rejects most of a text's q-grams before the exact lookup.
        self._shift = np.uint32(32 - min(len(unique_hashes).bit_length() + 4, 24))
        self._may_occur = np.zeros(1 << (32 - int(self._shift)), bool)
        self._may_occur[unique_hashes >> self._shift] = True

    def search(self, characters: np.ndarray, offsets: np.ndarray) -> Iterator[Match]:
        """Search concatenated texts, yielding each window that matches within its edit budget at least once."""
        for text_pos, index_pos in self._hits(characters, 0, len(characters)):
            for windows, starts, texts in self._candidates(
                text_pos, index_pos, offsets
            ):
                for batch_start in range(0, len(windows), _ALIGNMENTS_AT_ONCE):
                    batch = slice(batch_start, batch_start + _ALIGNMENTS_AT_ONCE)
                    yield from self._align(
                        characters, offsets, windows[batch], starts[batch], texts[batch]
                    )

    def _hits(
        self, characters: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and index positions of shared q-grams, in chunks that overlap by the maximum match length."""
        can_split = stop - start > 4 * self._reach
        if stop - start <= MAX_STRETCH or not can_split:
            hashes = qgram_hashes(characters[start:stop], self._q)
            text_pos = np.flatnonzero(self._may_occur.take(hashes >> self._shift))
            gram_ids = self._grams.get_indexer(hashes[text_pos])
            text_pos = text_pos[gram_ids >= 0]
            gram_ids = gram_ids[gram_ids >= 0]
            posting_starts = self._gram_offsets[gram_ids]
            counts = self._gram_offsets[gram_ids + 1] - posting_starts
            if counts.sum() <= MAX_HITS or not can_split:
                yield np.repeat(text_pos + start, counts), self._places[
                    expand_ranges(posting_starts, counts)
                ]
                return
        middle = (start + stop) // 2
        yield from self._hits(characters, start, middle + self._reach)
        yield from self._hits(characters, middle, stop)

    def _in_full_bands(self, passages: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Return the indices of hits in any band of adjacent diagonals that meets the lemma's hit threshold."""
        keys = (passages.astype(np.int64) << 34) + diagonals
        order = np.argsort(keys)
        upper_keys = keys[order[self._min_hits - 1 :]]
        band_starts = np.flatnonzero(
            upper_keys - keys[order[: len(upper_keys)]] <= self._max_edits
        )
        in_band = np.zeros(len(keys), bool)
        for step in range(self._min_hits):
            in_band[band_starts + step] = True
        return order[in_band]

    def _candidates(
        self, text_pos: np.ndarray, index_pos: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of alignment candidates: window start in the index, estimated start in the text, text ID.

        Bands are filtered per passage first, which is cheaper: a band below the threshold for a passage is also below
        it for all of its windows. To avoid duplicates on a diagonal, each hit then generates only the windows that
        contain it but not the previous hit. A window is kept if its own hits meet the threshold in the band starting
        at that diagonal.
        """
        diagonals = text_pos - index_pos
        band_hits = self._in_full_bands(self._passage_at[index_pos], diagonals)
        keys = np.sort((diagonals[band_hits] << 32) + index_pos[band_hits])
        diagonals, index_pos = np.divmod(keys, 1 << 32)
        passages = self._passage_at[index_pos]
        texts = np.searchsorted(offsets, diagonals + index_pos, "right") - 1
        lengths = self._lengths[passages]
        first_windows = np.maximum(
            index_pos + self._q - lengths, self._offsets[passages]
        )
        last_windows = np.minimum(index_pos, self._offsets[passages + 1] - lengths)
        later_hits = (
            np.flatnonzero((np.diff(diagonals) == 0) & (np.diff(texts) == 0)) + 1
        )
        first_windows[later_hits] = np.maximum(
            first_windows[later_hits], last_windows[later_hits - 1] + 1
        )

        counts = last_windows + 1 - first_windows
        for batch in slice_bounds(counts):
            hits = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            windows = expand_ranges(first_windows[batch], counts[batch])
            lower = (
                (diagonals[hits] + np.arange(self._max_edits + 1)[:, None]) << 32
            ) + windows
            n_shared = np.searchsorted(
                keys, lower + lengths[hits] - self._q, "right"
            ) - np.searchsorted(keys, lower)
            yield np.stack((windows, windows + diagonals[hits], texts[hits]))[
                :, n_shared.sum(axis=0) >= self._min_hits
            ]

    def _align(
        self,
        characters: np.ndarray,
        offsets: np.ndarray,
        windows: np.ndarray,
        starts: np.ndarray,
        texts: np.ndarray,
    ) -> Iterator[Match]:
        """Compute vectorized banded edit distances for all candidates and return those within their edit budget."""
        passages = self._passage_at[windows]
        lengths = self._lengths[passages]
        band = np.arange(2 * self._max_edits + 1, dtype=np.int32)[:, None]
        columns = (
            starts - self._max_edits + np.arange(lengths.max() + len(band))[:, None]
        )
        in_bounds = (columns >= offsets[texts]) & (columns < offsets[texts + 1])
        regions = np.where(in_bounds, characters.take(columns, mode="clip"), -1)
        patterns = self._characters.take(
            windows + np.arange(lengths.max())[:, None], mode="clip"
        )

        costs = np.zeros((len(band), len(windows)), np.int32)
        for row, pattern_chars in enumerate(patterns):
            row_costs = costs + (regions[row : row + len(band)] != pattern_chars)
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = np.where(
                row < lengths, np.minimum.accumulate(row_costs - band) + band, costs
            )

        edits = costs.min(axis=0)
        ends = starts - self._max_edits + lengths + costs.argmin(axis=0)
        window_offsets = windows - self._offsets[passages]
        matches = np.column_stack(
            (texts, self._numbers[passages], window_offsets, lengths, edits, ends)
        )
        return map(Match._make, matches[edits <= self._budgets[passages]].tolist())
