"""Row-wise BPE encoding and decoding, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    to_valid_utf8,
    to_list_array,
    lengths_to_offsets,
    slice_bounds,
    iter_text_slices,
)
from barcast.llm.transducer import Decoder, Encoder
from barcast.llm.vocabulary import Vocabulary

_PACKED_DTYPE = "<u4"
_TOKEN_IDS_TYPES = {False: "array<int>", True: "binary"}


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Tokenize each text into ``ids_column``, replacing any existing column of that name.

    The output matches the ``tokenizers`` library without truncation, padding or added special tokens; a special token
    string within a text is encoded as that token. Ids are returned as an array or, if ``packed``, as the bytes of
    little-endian 32-bit integers (the training shard format). Null and empty texts produce no tokens. All rows,
    including duplicates, and all other columns are preserved.
    """

    @F.arrow_udf(_TOKEN_IDS_TYPES[packed])
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _build_token_ids_array(sequences, packed)
            for sequences in _encode_slices(batches, vocabulary)
        )

    return docs.withColumn(ids_column, encode(to_valid_utf8(text_column)))


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    readable: bool = False,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids (array or packed) into ``text_column``, replacing any existing column of that name.

    The output matches the ``tokenizers`` library, including special tokens; see ``Decoder`` for ``readable``. Null and
    unknown ids are skipped, and a null or empty array decodes to an empty string. All rows and other columns are
    preserved.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            texts
            for _, texts in _decode_slices(
                _iter_token_slices(batches), vocabulary, readable
            )
        )

    return df.withColumn(text_column, decode(ids_column))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in a single Python worker, halving memory usage.

    Adds or replaces the ``token_ids`` and ``decoded`` columns.
    """

    @F.arrow_udf(f"token_ids {_TOKEN_IDS_TYPES[packed]}, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences, texts in _decode_slices(
            _encode_slices(batches, vocabulary), vocabulary, readable=False
        ):
            yield pa.StructArray.from_arrays(
                [_build_token_ids_array(sequences, packed), texts],
                ["token_ids", "decoded"],
            )

    round_trip_df = docs.withColumn("decoded", round_trip(to_valid_utf8(text_column)))
    return round_trip_df.withColumns(
        {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
    )


def _encode_slices(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[list[np.ndarray]]:
    encoder = None
    for texts in iter_text_slices(batches):
        encoder = encoder or Encoder(vocabulary)
        yield [
            np.frombuffer(encoder.encode(text), np.int32) for text in texts.to_pylist()
        ]


def _decode_slices(
    slices: Iterator[list[np.ndarray]], vocabulary: Vocabulary, readable: bool
) -> Iterator[tuple[list[np.ndarray], pa.Array]]:
    decoder = None
    for sequences in slices:
        decoder = decoder or Decoder(vocabulary, readable)
        yield sequences, pa.array(
            [decoder.decode(ids) for ids in sequences], pa.string()
        )


def _build_token_ids_array(sequences: list[np.ndarray], packed: bool) -> pa.Array:
    if packed:
        return pa.array(
            [ids.astype(_PACKED_DTYPE).tobytes() for ids in sequences], pa.binary()
        )
    return to_list_array(
        lengths_to_offsets([len(ids) for ids in sequences]), np.concatenate(sequences)
    )


def _iter_token_slices(batches: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
    """Yield per-row token id arrays in bounded-size slices. Null rows become empty arrays and null ids become -1."""
    for batch in batches:
        if pa.types.is_list(batch.type):
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for bounds in slice_bounds(lengths):
                yield np.split(
                    batch[bounds].flatten().fill_null(-1).to_numpy(),
                    lengths_to_offsets(lengths[bounds])[1:-1],
                )
        else:
            for chunk in iter_text_slices([batch.fill_null(b"")]):
                yield [np.frombuffer(ids, _PACKED_DTYPE) for ids in chunk.to_pylist()]
