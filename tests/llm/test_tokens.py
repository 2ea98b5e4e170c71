"""Tests for BPE encoding, decoding and token counting, with the ``tokenizers`` library as the reference."""

import hashlib
import json
import random
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm.batches import lengths_to_offsets
from barcast.llm.bpe import decode_tokens, encode_and_decode, encode_texts
from barcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from barcast.llm.token_counts import TokenCounter, count_tokens
from barcast.llm.transducer import Decoder, Encoder, compute_required_lookahead
from barcast.llm.vocabulary import load_vocabulary, tokenizer_path
from barcast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import to_records

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "re",
    "l",
    " ",
    "\n",
    "!",
    "9",
    "a",
    "the",
    "<|endoftext|>",
    "<|",
    "\x1f",
    "\xa0",
    "\x85",
]
EDGE_CASE_FRAGMENTS += [
    "\N{COMBINING DOT BELOW}",
    "\N{HANGUL CHOSEONG KIYEOK}",
    "\N{HANGUL JUNGSEONG A}",
    "\N{ANGSTROM SIGN}",
]
PIECES = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=4
).map("".join)
REPEATED_PIECES = st.builds(str.__mul__, PIECES, st.sampled_from([1, 1, 2, 3, 150]))
TEXTS = st.lists(REPEATED_PIECES, max_size=8).map("".join)
THOROUGH_SETTINGS = settings(max_examples=300, deadline=None, derandomize=True)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def coders(request, tokenizer_named):
    vocabulary, reference = tokenizer_named(request.param)
    return Encoder(vocabulary), Decoder(vocabulary), reference


@pytest.fixture(scope="module")
def counter(tokenizer_named):
    return TokenCounter(tokenizer_named(BYTE_TOKENIZER)[0])


def encode_with_reference(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def feed_in_chunks(coder, sequence, size):
    return [
        *(
            coder.feed(sequence[start : start + size])
            for start in range(0, len(sequence), size)
        ),
        coder.finish(),
    ]


@THOROUGH_SETTINGS
@given(text=TEXTS, size=st.sampled_from([1, 7, 300, 10_000]))
def test_streaming_matches_reference_for_any_chunk_size(coders, text, size):
    encoder, decoder, reference = coders
    ids = np.frombuffer(b"".join(feed_in_chunks(encoder, text, size)), np.int32)
    assert ids.tolist() == encode_with_reference(reference, text)
    assert "".join(feed_in_chunks(decoder, ids, size)) == reference.decode(
        ids.tolist(), skip_special_tokens=False
    )


@THOROUGH_SETTINGS
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 60_000), max_size=12))
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(coders, ids):
    _, decoder, reference = coders
    assert "".join(feed_in_chunks(decoder, np.array(ids, int), 1)) == reference.decode(
        ids, skip_special_tokens=False
    )


@THOROUGH_SETTINGS
@given(
    sequences=st.lists(
        st.lists(st.integers(90, 260) | st.integers(0, 60_000), max_size=6), max_size=5
    )
)
def test_batched_sequences_are_decoded_independently(coders, sequences):
    _, decoder, reference = coders
    actual = decoder.decode_each(
        np.array(sum(sequences, []), int),
        lengths_to_offsets([len(ids) for ids in sequences]),
    )
    assert actual == [
        reference.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, "ab", "-=", "a1'", " \n", "e\N{COMBINING ACUTE ACCENT}"],
)
def test_encoder_buffer_stays_bounded_for_long_words(coders, alphabet):
    encoder, _, reference = coders
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    tokens = b""
    for start in range(0, len(text), 100):
        tokens += encoder.feed(text[start : start + 100])
        assert encoder.pending < 600
    assert np.frombuffer(
        tokens + encoder.finish(), np.int32
    ).tolist() == encode_with_reference(reference, text)


def test_encoding_latin_characters_and_common_marks_matches_reference(coders):
    encoder, _, reference = coders
    for character in map(chr, [*range(0x370), *range(0x2000, 0x2070)]):
        text = (
            f"a{character}b !{character}! 1{character}1 {character} {character * 2} end"
        )
        assert np.frombuffer(
            encoder.encode(text), np.int32
        ).tolist() == encode_with_reference(reference, text)


def write_modified_tokenizer(output_dir, merges, **overrides):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    tokens = [*list(config["model"]["vocab"])[:256], *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (output_dir / "altered.json").write_text(
        json.dumps(config | {"added_tokens": []} | overrides)
    )
    return str(output_dir / "altered.json")


@pytest.mark.usefixtures("tokenizer_named")
def test_lookahead_covers_merge_chain_where_last_letter_determines_first_token(
    tmp_path,
):
    letters = string.ascii_lowercase
    vocabulary = load_vocabulary(
        write_modified_tokenizer(tmp_path, list(zip(letters, letters[1:]))[::-1])
    )
    encoder = Encoder(vocabulary)
    assert encoder.encode(letters)[:4] != encoder.encode(letters[:-1])[:4]
    assert compute_required_lookahead(vocabulary) == 26


@pytest.mark.usefixtures("tokenizer_named")
def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(
            write_modified_tokenizer(tmp_path, [], normalizer={"type": "NFKC"})
        )
    with pytest.raises(ValueError, match="order of merges"):
        load_vocabulary(write_modified_tokenizer(tmp_path, [("ab", "c"), ("a", "b")]))


@THOROUGH_SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_counts_match_reference_regardless_of_adjacent_texts(
    counter, tokenizer_named, texts
):
    _, reference = tokenizer_named(BYTE_TOKENIZER)
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode_with_reference(reference, text)) for text in texts
    ]


@pytest.fixture(scope="module")
def ordinary_library(tokenizer_named):
    reference = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    reference.encode_special_tokens = True
    return reference


@THOROUGH_SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_vectorized_encoding_matches_reference(counter, ordinary_library, texts):
    actual = counter.encode_ordinary(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        encode_with_reference(ordinary_library, text) for text in texts
    ]


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", random_text(random.Random(1), 30_000)]
    return add_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)]),
        "token_ids",
        "decoded",
        "n_tokens",
    )


@pytest.mark.parametrize("packed", [False, True])
def test_separate_and_fused_encode_decode_match_reference(
    odd_docs, tokenizer_named, packed
):
    vocabulary, reference = tokenizer_named(WORD_TOKENIZER)
    rows = to_records(
        decode_tokens(encode_texts(odd_docs, vocabulary, packed), vocabulary)
    )
    assert to_records(encode_and_decode(odd_docs, vocabulary, packed)) == rows
    assert len(rows) == odd_docs.count() and list(rows[0]) == odd_docs.columns
    for row in rows:
        ids = encode_with_reference(reference, row["text"])
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_round_trip_report_hashes_packed_tokens_and_decoded_text(
    spark, tmp_path, tokenizer_named
):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    _, reference = tokenizer_named(WORD_TOKENIZER)
    report = sorted(bpe_round_trip(spark, str(tmp_path)).collect())
    for (_, *actual), text in zip(report, EDGE_CASE_TEXTS, strict=True):
        ids = encode_with_reference(reference, text)
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        ]


def test_readable_decoding_skips_nulls_and_replaces_end_of_word_markers_with_spaces(
    spark, tokenizer_named
):
    vocabulary, reference = tokenizer_named(WORD_TOKENIZER)
    rows = [
        (None,),
        ([],),
        ([None, *encode_with_reference(reference, "Caf\xe9  Unmistakably"), -5],),
    ]
    decoded = decode_tokens(
        create_small_dataframe(spark, rows, "token_ids array<int>"),
        vocabulary,
        readable=True,
    )
    assert [row["decoded"] for row in to_records(decoded)] == [
        "",
        "",
        "caf\xe9 unmistakably ",
    ]


def test_counts_tokens_for_every_row(odd_docs, tokenizer_named):
    vocabulary, reference = tokenizer_named(BYTE_TOKENIZER)
    rows = to_records(count_tokens(odd_docs, vocabulary))
    assert len(rows) == odd_docs.count() and list(rows[0]) == odd_docs.columns
    assert [row["n_tokens"] for row in rows] == [
        len(encode_with_reference(reference, row["text"])) for row in rows
    ]
    with pytest.raises(ValueError, match="normalizes"):
        count_tokens(odd_docs, tokenizer_named(WORD_TOKENIZER)[0])
