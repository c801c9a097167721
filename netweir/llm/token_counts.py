"""Exact token counts for byte-level BPE, without generating token ids."""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from netweir.llm.batches import WorkerCache, sizes_to_offsets, apply_in_slices
from netweir.llm.columns import text_or_empty, expand_struct
from netweir.llm.vocabularies import is_plain_byte_level, read_tokenizer_definition
from netweir.llm.words import WordCache, make_batched_encoder


def count_tokens(
    df: DataFrame, tokenizer_path: str | Path, column: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, matching the tokenizers library's count for a byte-level tokenizer.json.

    No tokens are added, no truncation or padding is applied, and a special token in the text counts as one token.
    Null or empty text has zero bytes and tokens. Text of any length is counted in full, duplicate rows are counted
    independently, and empty input gives empty output. Other columns are preserved unless an added column has the
    same name. Does not shuffle.
    """
    definition = json.loads(read_tokenizer_definition(tokenizer_path))
    if not is_plain_byte_level(definition):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in definition["model"]["merges"]
    ]
    specials = [token["content"] for token in definition.get("added_tokens", [])]
    counter = WorkerCache(df.sparkSession, _build_pre_token_counter, merges, specials)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts_per_pre_token, offsets = counter.get()(texts)
        return pa.array(np.diff(sizes_to_offsets(counts_per_pre_token)[offsets]))

    text = text_or_empty(column)
    n_bytes = F.octet_length(text).cast("long")
    n_tokens = apply_in_slices(count_batch_tokens, text, "long")
    return expand_struct(
        df, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


def count_merges(pre_token: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to `pre_token`, merging the lowest rank first and breaking ties left to right.

    Symbols are stored in a doubly linked list and candidate pairs in a heap, giving O(n log n) time for n symbols.
    Entries invalidated by a merge are deleted lazily: they are skipped when popped because their rank no longer matches.
    """
    get_rank = ranks.get
    symbols = [None, *pre_token, None]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        n_merges += 1
        for pair_start in (prev_index[left], left):
            if (
                rank := get_rank((symbols[pair_start], symbols[next_index[pair_start]]))
            ) is not None:
                heappush(heap, (rank, pair_start))
    return n_merges


def _build_pre_token_counter(
    merges: list[tuple[str, str]], specials: list[str]
) -> WordCache:
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or '(?!)'})"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def iter_counts(texts: list[str]) -> Iterator[tuple[int, int]]:
        """Yield token and byte counts per pre-token or special token. Pre-tokens start with one symbol per byte."""
        for text in texts:
            for index, part in enumerate(special_pattern.split(text)):
                if index % 2:
                    yield 1, len(part.encode())
                else:
                    for symbols, _ in pre_tokenize(part):
                        yield len(symbols) - count_merges(symbols, ranks), len(symbols)

    return WordCache(
        make_batched_encoder(
            lambda texts: np.fromiter(iter_counts(texts), (np.uint32, 2)).T.copy()
        )
    )
