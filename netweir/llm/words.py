"""Split texts into words so that expensive work runs once per distinct word instead of once per occurrence."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from netweir.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_strings,
)

CACHE_BYTES = 64 * 1024 * 1024
# Text is only ever split before one of these characters.
CUT_BEFORE = " \n.,"
_WORDS_PER_RUN = 64
# Non-ASCII whitespace characters, each as the big-endian integer value of its two or three UTF-8 bytes.
_WIDE_SPACES = [
    int.from_bytes(char.encode())
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]

# Maps texts to a flat array of integers and the offsets of each text in that array.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WordBatch(NamedTuple):
    """Dictionary-encoded words. Text i is the concatenation of `distinct[index[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split before a space or newline that follows non-whitespace, and before a period or comma that follows a-z.

    Words keep their leading whitespace, so the split is lossless. No byte-level BPE pre-token spans these boundaries
    or depends on text beyond them.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


class WordCache:
    """A text `Encoder` that caches results per word and passes only cache misses to the word `Encoder`.

    Above `CACHE_BYTES` it evicts the newer half of the entries, since words seen first tend to be more frequent.
    """

    def __init__(self, encode_words: Encoder):
        self._encode_words = encode_words
        self._known = pa.schema(
            {"word": pa.large_binary(), "packed": pa.large_binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        words = split_words(texts)
        batch_indices = pc.index_in(self._known["word"], words.distinct)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words.distinct)), hit_indices)
        uncached_words = words.distinct.take(miss_indices)
        values, offsets = self._encode_words(uncached_words)
        packed_misses = to_binary_array(values, offsets * values.itemsize)
        packed = pa.concat_arrays(
            [
                *self._known["packed"].filter(batch_indices.is_valid()).chunks,
                packed_misses,
            ]
        )
        if len(miss_indices):
            self._known = pa.concat_tables(
                [
                    self._known,
                    pa.table({"word": uncached_words, "packed": packed_misses}),
                ]
            )
        data, offsets = flatten_bytes(
            packed.take(
                np.argsort(np.append(hit_indices, miss_indices)).take(words.index)
            )
        )
        return data.view(values.dtype), offsets[words.bounds] // values.itemsize


def make_batched_encoder(
    tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
) -> Encoder:
    """Build a word `Encoder` that reduces `tokenize` calls by concatenating words where boundaries are preserved.

    `tokenize` maps texts to a flat array of integers and the number of text bytes that each integer represents.
    """

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        is_run_boundary = ~_find_word_boundaries(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        values, byte_lengths = tokenize(
            to_strings(to_binary_array(data, offsets[is_run_boundary]))
        )
        return values, np.searchsorted(sizes_to_offsets(byte_lengths), offsets)

    return encode_words


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a word-boundary mask over byte offsets 0 to `len(data)` of UTF-8 text. Both ends are always false."""
    prev_byte, next_byte = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    is_boundary[1:-1] |= (
        ((next_byte == ord(".")) | (next_byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    lookbehind = sum(
        data[np.maximum(after_non_ascii - 1 - i, 0)].astype(np.int32) << 8 * i
        for i in range(3)
    )
    is_boundary[
        after_non_ascii[
            np.isin(lookbehind, _WIDE_SPACES)
            | np.isin(lookbehind & 0xFFFF, _WIDE_SPACES)
        ]
    ] = False
    return is_boundary
