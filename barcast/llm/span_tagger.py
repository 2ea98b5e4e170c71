"""A conditional random field (CRF) that tags text spans using shape features of each word and its context."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from barcast.llm.adam import Adam
from barcast.llm.batches import lengths_to_offsets
from barcast.llm.crf import PackedSequenceOrder, forward_backward, viterbi
from barcast.llm.words import SYMBOL, Words, WordSplitter

# Relative positions of the words whose shapes contribute to a word's tag.
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 32])
_ASCII_SIZE = 128

_ITERATIONS = 80
_LEARNING_RATE = 0.1
_PENALTY = 0.1
_FORBIDDEN_SCORE = -1e4

# Early gradients, from learning that most words are outside any span, are far larger than later ones.
# Low betas make their influence decay quickly.
_ADAM_BETAS = (0.7, 0.8)


class Span(NamedTuple):
    """A labelled range ``[start, end)`` of code points in a text."""

    kind: str
    start: int
    end: int


class CueLexicon:
    """Case-insensitive lookup from cue words to group IDs starting at 1. All other words map to group 0."""

    def __init__(self, groups: Sequence[str]):
        words = WordSplitter()(pa.array(groups, pa.string()))
        hashes, indices = np.unique(words.hashes, return_index=True)
        self.count = len(groups) + 1
        self._hashes = pd.Index(hashes)
        self._groups = np.append(np.searchsorted(words.offsets, indices, "right"), 0)

    def groups(self, words: Words) -> np.ndarray:
        return self._groups[self._hashes.get_indexer(words.hashes)]


class _LineFeatures:
    """Word sequences, one per line, with each word encoded as a shape ID.

    A shape has four features: the word's character classes; those classes crossed with its binned length; whether
    whitespace precedes it, crossed with the character itself if it is a symbol; and its group in ``cues``.
    """

    def __init__(self, words: Words, cues: CueLexicon):
        line_starts = np.concatenate(
            (words.text_starts, np.flatnonzero(words.points == ord("\n")))
        )
        bounds = np.unique(np.searchsorted(words.starts, line_starts))
        self.firsts = bounds[:-1]
        lengths = np.diff(bounds)
        self.order = PackedSequenceOrder(lengths)

        char_classes = words.initials.astype(np.int64) << 4 | words.rests
        length_bins = np.searchsorted(
            _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), "right"
        )
        class_length_ids = char_classes * (
            len(_LENGTH_BIN_EDGES) + 1
        ) + length_bins.take(words.ends - words.starts, mode="clip")
        is_attached = words.starts == np.roll(words.ends, 1)
        is_attached[self.firsts] = False
        symbols = np.where(
            words.initials == SYMBOL,
            np.minimum(words.points[words.starts], _ASCII_SIZE),
            0,
        )
        values = (
            char_classes,
            class_length_ids,
            2 * symbols + is_attached,
            cues.groups(words),
        )
        sizes = self.feature_counts(cues)
        shape_ids, unique_shapes = pd.factorize(np.ravel_multi_index(values, sizes))
        self.features = (
            np.column_stack(np.unravel_index(unique_shapes, sizes))
            + lengths_to_offsets(sizes)[:-1]
        )

        # Separate lines with a dedicated padding shape that uses only the last feature.
        self.features = np.vstack((self.features, np.full(len(sizes), sum(sizes))))
        pad_width = max(map(abs, _CONTEXT_OFFSETS))
        positions = np.arange(len(shape_ids)) + pad_width * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.full(
            len(shape_ids) + pad_width * (len(lengths) + 1), len(unique_shapes)
        )
        padded[positions] = shape_ids
        self.neighbours = [
            padded.take(positions + offset) for offset in _CONTEXT_OFFSETS
        ]

    @staticmethod
    def feature_counts(cues: CueLexicon) -> tuple[int, ...]:
        n_classes = (SYMBOL + 1) << 4
        return (
            n_classes,
            n_classes * (len(_LENGTH_BIN_EDGES) + 1),
            2 * (_ASCII_SIZE + 1),
            cues.count,
        )


@dataclass(frozen=True)
class SpanTagger:
    """BIO tagger: tag 0 is outside all spans; tags 2i + 1 and 2i + 2 begin and continue a span of ``kinds[i]``.

    ``weights`` is indexed by context offset, feature and tag. Spans never cross a line feed.
    """

    kinds: list[str]
    cues: CueLexicon
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, words: Words) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each span found by Viterbi decoding."""
        lines = _LineFeatures(words, self.cues)
        tags = viterbi(self.emissions(lines), self.transitions, lines.order)
        is_continuation = np.append((tags > 0) & (tags & 1 == 0), False)
        first_words = np.flatnonzero(tags & 1)
        last_words = np.flatnonzero((tags > 0) & ~is_continuation[1:])
        text_ids = np.searchsorted(words.offsets, first_words, "right") - 1
        starts = words.starts[first_words] - words.text_starts[text_ids]
        ends = words.ends[last_words] - words.text_starts[text_ids]
        for text_id, kind_id, start, end in np.column_stack(
            (text_ids, tags[first_words] // 2, starts, ends)
        ).tolist():
            yield text_id, Span(self.kinds[kind_id], start, end)

    def emissions(self, lines: _LineFeatures) -> np.ndarray:
        scores = np.zeros((len(lines.order.tokens), len(self.transitions)), np.float32)
        for weights, shape_ids in zip(self.weights, lines.neighbours):
            scores += weights[lines.features].sum(axis=1).take(shape_ids, axis=0)
        # Subtract the outside tag's score so that cumulative scores stay small on lines of any length.
        scores -= scores[:, :1].copy()
        scores[lines.firsts] += self.transitions[0]
        return scores


def fit_span_tagger(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], cue_groups: Sequence[str]
) -> SpanTagger:
    """Fit a tagger to the labelled ``spans`` of ``texts`` by maximum likelihood with L2 regularization."""
    words = WordSplitter()(pa.array(texts, pa.string()))
    cues = CueLexicon(cue_groups)
    lines = _LineFeatures(words, cues)
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    tags = _spans_to_bio_tags(words, spans, kinds, lines.firsts)
    n_tags = 2 * len(kinds) + 1

    non_first_words = np.setdiff1d(np.arange(len(tags)), lines.firsts)
    observed_pairs = np.zeros((n_tags, n_tags))
    np.add.at(observed_pairs, (tags[non_first_words - 1], tags[non_first_words]), 1)
    prev_tag, next_tag = np.indices((n_tags, n_tags))
    is_allowed = (
        (next_tag == 0)
        | (next_tag & 1 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
    # The outside-to-outside score is fixed at 0 as the baseline for all other transitions.
    is_trainable = is_allowed & (prev_tag + next_tag > 0)

    weights = np.zeros(
        (len(_CONTEXT_OFFSETS), sum(_LineFeatures.feature_counts(cues)) + 1, n_tags),
        np.float32,
    )
    transitions = np.where(is_allowed, 0, _FORBIDDEN_SCORE).astype(np.float32)
    tagger = SpanTagger(kinds, cues, weights, transitions)
    optimizer = Adam([weights, transitions], _LEARNING_RATE, _ADAM_BETAS)
    for _ in range(_ITERATIONS):
        errors, expected_pairs = forward_backward(
            tagger.emissions(lines).astype(float),
            transitions.astype(float),
            lines.order,
        )
        errors[np.arange(len(tags)), tags] -= 1
        expected_pairs[0] += errors[lines.firsts].sum(axis=0)
        transition_gradient = (
            expected_pairs - observed_pairs + _PENALTY * transitions
        ) * is_trainable
        optimizer.step(
            [
                _accumulate_weight_gradient(lines, errors, _PENALTY * weights),
                transition_gradient,
            ]
        )
    return tagger


def _spans_to_bio_tags(
    words: Words,
    spans: Sequence[Sequence[Span]],
    kinds: list[str],
    line_offsets: np.ndarray,
) -> np.ndarray:
    """Return each word's BIO tag. A word belongs to the span it starts in; later spans take precedence on overlap."""
    flat_spans = [
        (start, span)
        for start, text_spans in zip(words.text_starts, spans)
        for span in text_spans
    ]
    span_ids = np.full(len(words.starts), -1)
    tags = np.zeros(len(words.starts), int)
    for span_id, (text_start, span) in enumerate(flat_spans):
        word_range = slice(
            *np.searchsorted(
                words.starts, [text_start + span.start, text_start + span.end]
            )
        )
        span_ids[word_range], tags[word_range] = span_id, 2 * kinds.index(span.kind) + 2
    is_start = np.diff(span_ids, prepend=-1) != 0
    is_start[line_offsets] = True
    return tags - (is_start & (tags > 0))


def _accumulate_weight_gradient(
    lines: _LineFeatures, errors: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Sum per-word errors by context offset and feature, and add them to ``gradient`` in place."""
    errors_by_tag = np.ascontiguousarray(errors.T)
    for offset_gradient, shape_ids in zip(gradient, lines.neighbours):
        errors_by_shape = np.column_stack(
            [
                np.bincount(shape_ids, column, len(lines.features))
                for column in errors_by_tag
            ]
        )
        np.add.at(
            offset_gradient,
            lines.features,
            errors_by_shape[:, None].astype(offset_gradient.dtype),
        )
    return gradient
