"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

Rank-based BPE and SentencePiece both merge the adjacent pair that forms the highest-priority token, leftmost first.
A SentencePiece model therefore reproduces the rank-based encoding exactly if its pieces are the tokens, written with
one character per byte and scored by negated rank.
"""

import struct
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from netweir.llm.batches import (
    WorkerCache,
    to_binary_array,
    sizes_to_offsets,
    apply_in_slices,
    flatten_bytes,
)
from netweir.llm.columns import text_or_empty, expand_struct
from netweir.llm.vocabularies import read_ranks
from netweir.llm.words import WordCache, make_batched_encoder

# Pre-tokenization pattern for byte-level BPE: contractions and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Map byte b to the character U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}
_UNKNOWN_PIECE = 2
_UNUSED_PIECE = 5
_BPE_MODEL = 2


def encode_texts(
    df: DataFrame, ranks_path: str | Path, column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column matching tiktoken's output for these ranks and `SPLIT_PATTERN`, without special tokens.

    Null or empty text yields an empty array. Texts are never truncated, duplicate rows are preserved, and empty input
    yields empty output. Other columns pass through, and an existing `token_ids` is replaced. Does not shuffle.
    """
    encoder = WorkerCache(
        df.sparkSession,
        _build_word_encoder,
        build_sentencepiece_model(read_ranks(ranks_path)),
    )

    def bpe_ids(texts: pa.Array) -> pa.Array:
        return _encode_batch(texts, encoder.get())

    return df.withColumn(
        "token_ids", apply_in_slices(bpe_ids, text_or_empty(column), "array<int>")
    )


def decode_ids(
    df: DataFrame, ranks_path: str | Path, column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary `decoded` column, which is UTF-8 unless the IDs start or end mid-character.

    A null or empty array decodes to empty bytes, and a null or out-of-vocabulary ID decodes to U+FFFD. Rows and
    other columns pass through as in `encode_texts`.
    """
    decode_table = WorkerCache(
        df.sparkSession,
        _build_decode_table,
        build_sentencepiece_model(read_ranks(ranks_path)),
    )

    def bpe_bytes(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(id_lists, decode_table.get())

    return df.withColumn("decoded", apply_in_slices(bpe_bytes, F.col(column), "binary"))


def encode_and_decode(
    df: DataFrame, ranks_path: str | Path, column: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    model = build_sentencepiece_model(read_ranks(ranks_path))
    encoder, decode_table = (
        WorkerCache(df.sparkSession, build, model)
        for build in (_build_word_encoder, _build_decode_table)
    )

    def bpe_ids_and_bytes(texts: pa.Array) -> pa.Array:
        id_lists = _encode_batch(texts, encoder.get())
        return pa.StructArray.from_arrays(
            [id_lists, _decode_batch(id_lists, decode_table.get())],
            ["token_ids", "decoded"],
        )

    round_trip = apply_in_slices(
        bpe_ids_and_bytes,
        text_or_empty(column),
        "struct<token_ids: array<int>, decoded: binary>",
    )
    return expand_struct(df, round_trip)


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Build a serialized SentencePiece model in which each token's ID is its rank. No training is involved."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    pieces = [
        (
            _encode_protobuf_field(1, _bytes_to_chars(tokens_by_rank[rank]).encode())
            + _encode_protobuf_field(2, float(-rank))
            if tokens_by_rank.get(rank)
            else _encode_protobuf_field(1, f"<unused {rank}>".encode())
            + _encode_protobuf_field(3, _UNUSED_PIECE)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    unknown_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(
        3, _UNKNOWN_PIECE
    )
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL)
    # Identity normalization: disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in [*pieces, unknown_piece])
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _get_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.get_piece_size())))


def _encode_batch(texts: pa.Array, encoder: WordCache) -> pa.Array:
    ids, offsets = encoder(texts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode_batch(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        decode_table.take(
            np.where((ids < 0) | (ids >= len(decode_table)), len(decode_table) - 1, ids)
        )
    )
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return to_binary_array(data, offsets[sizes_to_offsets(sizes)]).cast(pa.binary())


def _build_word_encoder(model: bytes) -> WordCache:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = _get_pieces(processor)
    piece_lengths = np.array([len(piece) for piece in pieces])
    # This regex engine matches the same letters and digits as tiktoken. The `regex` package uses a newer Unicode version.
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    # A pre-token that is in the vocabulary maps directly to its ID, even if no sequence of merges produces it.
    ids_by_piece = {piece: (token_id,) for token_id, piece in enumerate(pieces)}

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = [
            _bytes_to_chars(pre_token.encode())
            for text in texts
            for pre_token, _ in pre_tokenize(text)
        ]
        merged_ids = processor.encode(pre_tokens, num_threads=1)
        ids = np.fromiter(
            chain.from_iterable(map(ids_by_piece.get, pre_tokens, merged_ids)), np.int32
        )
        return ids, piece_lengths[ids]

    return WordCache(make_batched_encoder(encode))


def _build_decode_table(model: bytes) -> pa.Array:
    """Build a lookup table from token ID to bytes. The last entry is the fallback for out-of-vocabulary IDs."""
    pieces = _get_pieces(SentencePieceProcessor(model_proto=model))
    return pa.array(
        [
            (
                "\ufffd".encode()
                if piece.isascii()
                else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ],
        pa.large_binary(),
    )
