from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from netweir.llm import words
from netweir.llm.batches import slices, to_strings
from netweir.llm.byte_bpe import SPLIT_PATTERN

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0\u2003\u3000ab's1.,é。😀", max_size=30
)


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_split_words_is_lossless_and_preserves_pre_tokens(texts):
    result = words.split_words(pa.array(["skipped", *texts])[1:])
    for text, (start, stop) in zip(texts, pairwise(result.bounds), strict=True):
        segments = to_strings(result.distinct.take(result.index[start:stop]))
        assert "".join(segments) == text
        pre_tokens = [
            match
            for segment in segments
            for match in regex.findall(SPLIT_PATTERN, segment)
        ]
        assert pre_tokens == regex.findall(SPLIT_PATTERN, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_batched_encoder_preserves_pre_token_boundaries(texts):
    def get_pre_token_sizes(text):
        return [len(match.encode()) for match in regex.findall(SPLIT_PATTERN, text)]

    encode = words.WordCache(
        words.make_batched_encoder(
            lambda chunks: [
                np.array(
                    [n for chunk in chunks for n in get_pre_token_sizes(chunk)], int
                )
            ]
            * 2
        )
    )
    actual, offsets = encode(pa.array(texts))
    assert [actual[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(get_pre_token_sizes, texts)
    )


def test_cache_encodes_each_word_once_and_evicts_newest_when_full(monkeypatch):
    cache_misses = []

    def encode_as_lengths(new_words):
        cache_misses.extend(to_strings(new_words))
        return np.array(list(map(len, to_strings(new_words))), np.int64), np.arange(
            len(new_words) + 1
        )

    cache = words.WordCache(encode_as_lengths)
    texts = pa.array(["a bb bb", "", "a"])
    for _ in range(2):
        assert [part.tolist() for part in cache(texts)] == [[1, 3, 3, 1], [0, 3, 3, 4]]
    assert cache_misses == ["a", " bb"]
    monkeypatch.setattr(words, "CACHE_BYTES", 45)
    assert cache(texts)[0].tolist() == [1, 3, 3, 1]
    assert cache_misses == ["a", " bb", " bb"]


def test_slices_respect_size_limit_without_splitting_oversized_values():
    texts = pa.array(["aa", None, "bb", "c" * 9, "", "d"])
    assert list(slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
