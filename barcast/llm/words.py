"""Vectorized word tokenization for batches of text, with a hash and word-shape features for each word."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from barcast.llm.batches import CharacterLookupTable, to_code_points

# Character class bit flags. Whitespace has no flags set, and uncased letters count as lowercase.
UPPER, LOWER, DIGIT, SYMBOL = 1, 2, 4, 8
_KIND_BITS = 4
_KIND_MASK = (1 << _KIND_BITS) - 1


class Words(NamedTuple):
    """A tokenized batch. ``points`` holds the concatenated code points, with text i starting at ``text_starts[i]``.

    The words of text i span ``offsets[i]`` to ``offsets[i + 1]``. ``hashes`` are case-insensitive. ``initials`` holds
    the class flag of each word's first character, and ``rests`` the bitwise OR of its remaining characters' flags.
    """

    points: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    initials: np.ndarray
    rests: np.ndarray


def _encode_char(character: str) -> int:
    """Pack a character's case-insensitive hash (high bits) and class flag (low bits). Return 0 for whitespace."""
    if character.isspace():
        return 0
    case_flag = UPPER if character.isupper() else LOWER
    char_class = {"L": case_flag, "M": case_flag, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )
    return (
        xxh32_intdigest(character.lower().encode()) >> (_KIND_BITS + 1) << _KIND_BITS
        | char_class
    )


class WordSplitter:
    """Split texts into words: alphanumeric runs, or runs of a single repeated non-whitespace symbol."""

    def __init__(self):
        self._codes = CharacterLookupTable(_encode_char)

    def __call__(self, texts: pa.Array) -> Words:
        code_points, text_starts = to_code_points(texts)
        encoded_chars = self._codes(code_points).view(np.uint32)
        char_classes = encoded_chars.astype(np.uint8) & _KIND_MASK
        is_non_space = char_classes != 0
        is_alphanumeric = char_classes & (UPPER | LOWER | DIGIT) != 0
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (code_points[1:] != code_points[:-1]) & ~(
            is_alphanumeric[1:] & is_alphanumeric[:-1]
        )
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
        ends = np.flatnonzero(is_boundary[1:] & is_non_space) + 1

        # Hash each word as a sum over its character bigrams. Trailing whitespace contributes zero.
        char_hashes = encoded_chars >> _KIND_BITS
        prev_char_factors = np.roll(char_hashes, 1) * np.uint32(2) + np.uint32(1)
        prev_char_factors[starts] = 1
        hashes = np.add.reduceat(
            char_hashes * prev_char_factors * prev_char_factors, starts, dtype=np.uint32
        )
        first_classes = char_classes[starts]
        char_classes[starts] = 0
        rest_classes = np.bitwise_or.reduceat(char_classes, starts)
        return Words(
            code_points,
            text_starts,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            hashes,
            first_classes,
            rest_classes,
        )
