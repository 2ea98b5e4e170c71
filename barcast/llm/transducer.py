"""Streaming BPE: text is consumed in chunks, and each token is emitted once further input cannot change it.

Berglund and van der Merwe, "Formalizing BPE tokenization" (2023), show that a fixed lookahead is sufficient.
Tokens are passed as packed unsigned 32-bit integers, so they can be concatenated without per-token work.
"""

from __future__ import annotations

import codecs
import re
import weakref
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import Split

from barcast.llm.batches import concat_bytes, lengths_to_offsets
from barcast.llm.vocabulary import Vocabulary

CHUNK_SIZE = 1 << 16

# The start of the last word, including its leading whitespace. No pre-token extends from non-whitespace into
# whitespace, so all text before this boundary can be encoded independently of what follows.
_LAST_WORD_BOUNDARY = regex.compile(r"(?r)(?<=\S)\s")

# The last character that NFC normalization can neither compose with nor reorder past the preceding one.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\u1160-\u11ff]")

# Latin letters and common punctuation. They never combine, and all Unicode versions agree on their case and class,
# so text containing only these can use the standard library, which is faster than the tokenizer's routines.
_LATIN_CHARS = [
    chr(code_point)
    for code_point in range(0x300)
    if max(map(ord, chr(code_point).lower())) < 0x300
]
_FAST_PATH_CHARS = "".join([*_LATIN_CHARS, *map(chr, range(0x2010, 0x2028))])
_NON_FAST_PATH_PATTERN = re.compile(f"[^{re.escape(_FAST_PATH_CHARS)}]")

# The split patterns need fewer than this many characters of lookahead to find the end of a pre-token.
_SPLIT_LOOKAHEAD = 4
_LONG_WORD_THRESHOLD = 256
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_KEY_CHARS = 40


def compute_required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    A change at the right end propagates left only through a chain of merges of increasing rank, each consuming the
    token to the left of the change. ``max_chain_bytes`` holds the length of the longest such chain starting at each
    token. One extra byte is buffered, because a byte maps to a different token when it ends the word.
    """
    lengths = [1] * len(vocabulary.spellings)
    max_chain_bytes = [0] * len(vocabulary.spellings)
    for left, right, merged in vocabulary.merges.tolist():
        lengths[merged] = lengths[left] + lengths[right]
        max_chain_bytes[left] = max(
            max_chain_bytes[left], max_chain_bytes[right] + lengths[left]
        )
        max_chain_bytes[merged] = max(max_chain_bytes[merged], max_chain_bytes[left])
    return max(max_chain_bytes) + 1


class MergeTransducer:
    """Incrementally encodes one pre-token at a time, buffering fewer than ``3 * lookahead`` bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.lookahead = compute_required_lookahead(vocabulary)
        self.held = b""
        self._vocabulary = vocabulary
        self._merged = vocabulary.merges[:, 2].tolist()
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(len(vocabulary.spellings) + 1)
        ]
        for rank, (left, right, _) in enumerate(vocabulary.merges.tolist()):
            self._ranks[left][right] = rank

    def feed(self, data: bytes) -> bytes:
        """Consume more bytes of the current pre-token and return the tokens that have become stable."""
        stable_tokens = array("I")
        for start in range(0, len(data), self.lookahead):
            self.held += data[start : start + self.lookahead]
            if len(self.held) < 2 * self.lookahead:
                continue
            n_pending_bytes = len(self.held)
            for token in self._merge(self.held, self._vocabulary.byte_ids):
                length = len(self._vocabulary.contents[token])
                if n_pending_bytes - length < self.lookahead:
                    break
                stable_tokens.append(token)
                n_pending_bytes -= length
            self.held = self.held[-n_pending_bytes:]
        return stable_tokens.tobytes()

    def finish(self, data: bytes) -> bytes:
        """Consume the final bytes of the pre-token and return all its remaining tokens."""
        if len(data) > self.lookahead:
            return self.feed(data) + self.finish(b"")
        remaining, self.held = self.held + data, b""
        return array(
            "I", self._merge(remaining, self._vocabulary.last_byte_ids)
        ).tobytes()

    def _merge(self, data: bytes, last_byte_ids: list[int]) -> list[int]:
        """Tokenize ``data`` by repeatedly merging the leftmost lowest-ranked pair until no merge applies."""
        pair_ranks = self._ranks
        merged_ids = self._merged
        byte_ids = self._vocabulary.byte_ids
        no_merge = len(self._merged)
        tokens = [byte_ids[byte] for byte in data]
        # A trailing sentinel that never merges gives every real token two neighbours, since index -1 wraps to it.
        tokens[-1:] = last_byte_ids[data[-1]], -1
        ranks = [
            pair_ranks[left].get(right, no_merge) for left, right in pairwise(tokens)
        ]
        while (rank := min(ranks)) != no_merge:
            position = ranks.index(rank)
            del ranks[position], tokens[position]
            tokens[position] = token = merged_ids[rank]
            ranks[position - 1] = pair_ranks[tokens[position - 1]].get(token, no_merge)
            ranks[position] = pair_ranks[token].get(tokens[position + 1], no_merge)
        return tokens[:-1]


class _BoundedCache(dict):
    """Memoizes a method's results for short strings, evicting all entries when full."""

    def __init__(self, method: Callable[[str], bytes]):
        # Avoid a reference cycle with the owner, so the cache is freed when the task ends rather than by a later GC.
        self._function = method.__func__
        self._owner = weakref.ref(method.__self__)

    def __missing__(self, key: str) -> bytes:
        result = self._function(self._owner(), key)
        if len(key) <= _MAX_CACHE_KEY_CHARS:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = result
        return result


class Encoder:
    """Incrementally encodes one text at a time from arbitrarily split chunks.

    Memory use does not grow with text or word length. Only a run of combining marks is buffered in full, since NFC
    normalization must sort it. If ``special_tokens`` is false, special token strings are treated as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, special_tokens: bool = True):
        self._vocabulary = vocabulary
        self._transducer = MergeTransducer(vocabulary)
        self._plain_pattern = _compile_fast_path_pattern(vocabulary.pattern)
        self._splitter = Split(Regex(vocabulary.pattern), "removed", invert=True)
        self._normalizers = [NFC()] * vocabulary.composes + [
            Lowercase()
        ] * vocabulary.lowercases
        specials = list(vocabulary.special_ids) if special_tokens else []
        self._specials = (
            re.compile(f"({'|'.join(map(re.escape, specials))})") if specials else None
        )
        self._special_chars = max(map(len, specials), default=1)
        self._pre_tokens = _BoundedCache(self._end_pre_token)
        # Buffers for the incomplete word: its raw suffix, and the preceding part that is normalized but not yet split.
        self._raw = self._normalized = ""

    @property
    def pending(self) -> int:
        """The number of buffered characters and bytes awaiting further input."""
        return len(self._raw) + len(self._normalized) + len(self._transducer.held)

    def encode(self, text: str) -> bytes:
        chunks = [
            self.feed(text[start : start + CHUNK_SIZE])
            for start in range(0, len(text), CHUNK_SIZE)
        ]
        return b"".join([*chunks, self.finish()])

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk of text and return the tokens that have become stable."""
        *complete_parts, self._raw = (
            self._specials.split(self._raw + chunk)
            if self._specials
            else [self._raw + chunk]
        )
        tokens = []
        for text, special in zip(complete_parts[::2], complete_parts[1::2]):
            tokens += self._end_words(text), array(
                "I", [self._vocabulary.special_ids[special]]
            )
        if last_word := _LAST_WORD_BOUNDARY.search(self._raw):
            tokens.append(self._end_words(self._raw[: last_word.start()]))
            self._raw = self._raw[last_word.start() :]
        if len(self._raw) > _LONG_WORD_THRESHOLD:
            tokens.append(self._advance_in_word())
        return b"".join(tokens)

    def finish(self) -> bytes:
        """Flush the buffers at the end of the text and return the remaining tokens."""
        word, self._raw = self._raw, ""
        return self._end_words(word)

    def _end_words(self, words: str) -> bytes:
        """Encode complete words, the first of which may be the remainder of a partially processed word."""
        prefix, self._normalized = self._normalized, ""
        if prefix or _NON_FAST_PATH_PATTERN.search(words):
            pre_tokens = [
                pre_token
                for pre_token, _ in self._splitter.pre_tokenize_str(
                    prefix + self._normalize(words)
                )
            ]
        else:
            pre_tokens = self._plain_pattern.findall(
                words.lower() if self._vocabulary.lowercases else words
            )
        continuation_tokens = (
            self._end_pre_token(pre_tokens.pop(0)) if self._transducer.held else b""
        )
        return continuation_tokens + b"".join(
            map(self._pre_tokens.__getitem__, pre_tokens)
        )

    def _advance_in_word(self) -> bytes:
        """Feed all but the last few characters of a long word to the transducer."""
        starter = _LAST_STARTER.search(
            self._raw, 1, len(self._raw) - self._special_chars
        )
        if starter is None:
            return b""
        text = self._normalized + self._normalize(self._raw[: starter.start()])
        self._raw = self._raw[starter.start() :]
        # The buffered suffix starts between pre-tokens, or far enough inside one that it splits the same way again.
        tokens = []
        suffix_start = max(len(text) - 2 * _SPLIT_LOOKAHEAD, 0)
        for pre_token, (start, end) in self._splitter.pre_tokenize_str(text):
            if end > len(text) - _SPLIT_LOOKAHEAD:
                tokens.append(self._transducer.feed(text[start:suffix_start].encode()))
                break
            tokens.append(self._end_pre_token(pre_token))
            suffix_start = max(suffix_start, end)
        self._normalized = text[suffix_start:]
        return b"".join(tokens)

    def _end_pre_token(self, text: str) -> bytes:
        return self._transducer.finish(text.encode())

    def _normalize(self, text: str) -> str:
        for normalizer in self._normalizers:
            text = normalizer.normalize_str(text)
        return text


def _compile_fast_path_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with each Unicode class expanded to the fast-path characters it matches."""

    def expand_class(unicode_class: re.Match) -> str:
        return (
            f"[{re.escape(''.join(regex.findall(unicode_class[0], _FAST_PATH_CHARS)))}]"
        )

    return re.compile(re.sub(r"\[.*?\]|\\p\{\w+\}|\\[sS]", expand_class, pattern))


class Decoder:
    """Incrementally decodes one token sequence at a time from arbitrarily split chunks.

    It buffers up to three bytes of an incomplete character between chunks. Invalid UTF-8 is replaced with U+FFFD,
    and unknown IDs are skipped. If the tokenizer file specifies no decoder, the output is the token strings joined
    by spaces, unless ``readable`` is set, in which case their underlying bytes are decoded.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        if readable or vocabulary.decodes_bytes:
            self._separator = b""
            token_bytes = vocabulary.contents
        else:
            self._separator = b" "
            token_bytes = [f" {token}".encode() for token in vocabulary.spellings]
        self._pieces = pa.array(token_bytes, pa.large_binary())
        self._unfinished, self._is_at_start = b"", True

    def decode(self, ids: np.ndarray) -> str:
        chunks = [
            self.feed(ids[start : start + CHUNK_SIZE])
            for start in range(0, len(ids), CHUNK_SIZE)
        ]
        return "".join([*chunks, self.finish()])

    def decode_each(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a flattened batch of complete sequences, delimited by ``offsets``, with a single lookup."""
        is_known = (ids >= 0) & (ids < len(self._pieces))
        token_bytes = self._pieces.take(pa.array(ids, mask=~is_known)).fill_null(b"")
        data = concat_bytes(token_bytes)
        byte_offsets = lengths_to_offsets(pc.binary_length(token_bytes).to_numpy())[
            offsets
        ].tolist()
        sequences = (
            data[start:stop].removeprefix(self._separator)
            for start, stop in pairwise(byte_offsets)
        )
        return [sequence.decode(errors="replace") for sequence in sequences]

    def feed(self, ids: np.ndarray) -> str:
        """Consume more tokens and return the characters they complete."""
        data = concat_bytes(
            self._pieces.take(ids[(ids >= 0) & (ids < len(self._pieces))])
        )
        if data and self._is_at_start:
            data, self._is_at_start = data.removeprefix(self._separator), False
        data = self._unfinished + data
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer at the end of the sequence, replacing an incomplete character with U+FFFD."""
        remaining, self._unfinished, self._is_at_start = self._unfinished, b"", True
        return remaining.decode(errors="replace")
