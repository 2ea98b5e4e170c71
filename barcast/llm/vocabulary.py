"""Load byte-level BPE vocabularies from Hugging Face ``tokenizers`` JSON files."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import count, permutations
from pathlib import Path

import numpy as np

# The two supported pre-tokenization patterns: one preserves whitespace, the other drops it.
SPACE_KEEPING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next code point from U+0100."""
    fallback_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(0x100)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data for encoding and decoding. It is sent to tasks, so executors do not need the tokenizer file.

    ``merges`` has one (left ID, right ID, merged ID) row per rank. ``byte_ids`` holds the token ID of each byte, and
    ``last_byte_ids`` the ID used when that byte ends a pre-token. ``spellings`` holds the token strings as stored in
    the file, and ``contents`` their decoded bytes, with the end-of-word suffix replaced by a space.
    """

    merges: np.ndarray
    byte_ids: list[int]
    last_byte_ids: list[int]
    spellings: list[str]
    contents: list[bytes]
    special_ids: dict[str, int]
    pattern: str
    composes: bool
    lowercases: bool
    decodes_bytes: bool

    @property
    def is_lossless(self) -> bool:
        """Whether the original text can be reconstructed exactly from its tokens."""
        changes_text = (
            self.composes or self.lowercases or self.byte_ids != self.last_byte_ids
        )
        return self.pattern == SPACE_KEEPING_PATTERN and not changes_text


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file. Raise ``ValueError`` if it uses unsupported features that would affect tokenization."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    pattern = _get_pre_tokenizer_pattern(config["pre_tokenizer"])
    normalizers = _steps(config["normalizer"], "normalizers")
    if pattern == SPACE_DROPPING_PATTERN:
        normalizers = [step for step in normalizers if step != _COLLAPSE_SPACES]
    normalizer_types = [step["type"] for step in normalizers]
    decoder_types = [step["type"] for step in _steps(config["decoder"], "decoders")]
    special_ids = {token["content"]: token["id"] for token in added_tokens}

    _require_supported(model["type"] == "BPE", "model")
    _require_supported(
        not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "model option",
    )
    _require_supported(
        normalizer_types in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]),
        "normalizer",
    )
    _require_supported(decoder_types in ([], ["ByteLevel"]), "decoder")
    for token in added_tokens:
        has_match_options = (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and normalizer_types)
        )
        _require_supported(
            not has_match_options and token["content"].split() == [token["content"]],
            "added token",
        )
    _require_supported(
        not any(
            token.startswith(prefix) for token, prefix in permutations(special_ids, 2)
        ),
        "added token",
    )

    ids = model["vocab"]
    alphabet = _byte_alphabet()
    suffix = model["end_of_word_suffix"] or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    id_to_token = {token_id: token for token, token_id in (ids | special_ids).items()}
    tokens = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    _require_supported(_has_valid_merge_order(merges, len(tokens)), "order of merges")

    byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}

    def decode_token(token: str) -> bytes:
        if token in special_ids:
            return token.encode()
        stem = token.removesuffix(suffix)
        return stem.translate(byte_decoder).encode("latin-1") + (
            b"" if stem == token else b" "
        )

    return Vocabulary(
        merges=merges,
        byte_ids=[ids[character] for character in alphabet],
        last_byte_ids=[ids[character + suffix] for character in alphabet],
        spellings=tokens,
        contents=[decode_token(token) for token in tokens],
        special_ids=special_ids,
        pattern=pattern,
        composes="NFC" in normalizer_types,
        lowercases="Lowercase" in normalizer_types,
        decodes_bytes=bool(decoder_types),
    )


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"the tokenizer has an unsupported {feature}")


def _steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _get_pre_tokenizer_pattern(pre_tokenizer: dict | None) -> str:
    match _steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_KEEPING_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (SPACE_KEEPING_PATTERN, SPACE_DROPPING_PATTERN):
            return pattern
    raise ValueError("the tokenizer has an unsupported pre-tokenizer")


def _has_valid_merge_order(merges: np.ndarray, vocab_size: int) -> bool:
    """Check that all merges producing a token precede any that consume it, so merges apply in rank order."""
    ranks = np.arange(len(merges))
    last_producer_rank = np.full(vocab_size, -1)
    np.maximum.at(last_producer_rank, merges[:, 2], ranks)
    return bool((last_producer_rank[merges[:, :2]] < ranks[:, None]).all())
