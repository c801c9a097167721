"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 seeds, at least one of which must match exactly. Exact seed hits
therefore locate every candidate match, and Myers's bit-parallel algorithm (1999) computes the edit distance around them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from netweir.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    apply_in_slices,
    to_strings,
)
from netweir.llm.columns import (
    document_key,
    text_or_empty,
    temp_column_name,
    expand_struct,
)
from netweir.llm.words import WordCache
from netweir.sources.scratch import materialize

MAX_ERROR_RATE = 0.2
MIN_WORDS = 5
MAX_DOC_FREQUENCY = 0.01
BLOCK_BYTES = 16 * 1024 * 1024

_LEAK_FIELDS = ("item_id", "distance", "item_words", "first_word", "last_word")
_LEAKS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"
# A word is a run of letters and digits. In scripts written without spaces, each character is a separate word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_WORD_PATTERN = regex.compile(
    rf"[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+",
    regex.VERSION1,
)
_BYTES_PER_ITEM = 100
# Longer seeds are keyed on a prefix of this many words. This can only add candidates, and all candidates are verified.
_MAX_KEY_WORDS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    chance_share: float = MAX_DOC_FREQUENCY,
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items (`item_id`, `text`) found in each document's `text`, by ID.

    Texts are compared word by word, ignoring case, whitespace and punctuation. An item of n words matches if a span of
    the document is within floor(n * `error_rate`) word edits of it. Each leak has `item_id`, the minimum `distance`,
    `item_words`, and the span's zero-based `first_word` and `last_word`. Ties are broken by earliest end, then by
    shortest span.

    Items with fewer than `min_words` words must match exactly. They are ignored only if they are common phrases in the
    corpus, occurring in more than one document and in more than `chance_share` of all documents. A `chance_share` of
    1 disables this filter. Items with no words never match.

    Null or empty documents have no leaks, and documents are never truncated. Items are deduplicated, duplicate
    documents are preserved, and IDs may be null. An empty benchmark yields no leaks and an empty corpus yields no
    rows. Other columns pass through, and an existing `leaks` is replaced.

    Items are sent to executors in blocks of at most `block_bytes`. With a single block, no text is shuffled. With
    multiple blocks, the corpus is scanned once per block and the leaks are joined back on `doc_id` and text, with the
    same result. A block with short items needs one extra scan to compute their document frequencies.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words at least 1"
        )
    if not 0 <= chance_share <= 1:
        raise ValueError("chance_share must be between 0 and 1")
    blocks = (
        _drop_common_short_items(items, docs_df, min_words, chance_share)
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    leak_exprs = (
        _build_leaks_column(docs_df.sparkSession, items, error_rate, min_words)
        for items in blocks
    )
    first_two = list(islice(leak_exprs, 2))
    if len(first_two) == 1:
        return expand_struct(
            docs_df, F.struct(F.sort_array(first_two[0]).alias("leaks"))
        )
    join_key = temp_column_name()
    leaks_col = temp_column_name()
    keyed_df = docs_df.withColumn(join_key, document_key())
    block_dfs = [
        materialize(keyed_df.select(join_key, F.explode(expr).alias(leaks_col)))
        for expr in chain(first_two, leak_exprs)
    ]
    leaks_df = (
        reduce(DataFrame.union, block_dfs)
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_set(leaks_col)).alias(leaks_col))
    )
    return (
        keyed_df.join(leaks_df, join_key, "left")
        .withColumn("leaks", F.coalesce(leaks_col, F.array()))
        .drop(join_key, leaks_col)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak and return the rest unchanged."""
    annotated_df = find_leaks(
        docs_df.select("doc_id", "text", F.struct("*").alias("document")),
        benchmark_df,
        **options,
    )
    return annotated_df.filter(F.size("leaks") == 0).select("document.*")


def find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the end index of the first such span.

    Each column of the distance matrix is stored as two bit vectors of positive and negative vertical deltas (`vp` and
    `vn`). `hp` and `hn` are the corresponding horizontal deltas.
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, -1
    for end, symbol in enumerate(text):
        match_mask = match_masks.get(symbol, 0)
        diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        if hp & last_row_mask:
            distance += 1
        elif hn & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vp = (hn << 1 | ~(diagonal | hp << 1)) & full_mask
        vn = hp << 1 & diagonal & full_mask
    return best


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield deduplicated benchmark items in size-bounded blocks. Always yields at least one block."""
    items = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty("text")
    ).distinct()
    block, used_bytes = [], 0
    for item_id, text in items.toLocalIterator(prefetchPartitions=True):
        item_bytes = _BYTES_PER_ITEM + len(text.encode())
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += item_bytes
    yield block


def _drop_common_short_items(
    items: list[tuple[int | None, str]],
    docs_df: DataFrame,
    min_words: int,
    chance_share: float,
) -> list[tuple[int | None, str]]:
    """Drop short items whose document frequency is high enough to indicate chance matches."""
    phrases = [_get_words_if_short(text, min_words) for _, text in items]
    short_texts = {phrase: text for phrase, (_, text) in zip(phrases, items) if phrase}
    if not short_texts:
        return items
    matched_ids = _build_leaks_column(
        docs_df.sparkSession, list(enumerate(short_texts.values())), 0, min_words
    )["item_id"]
    # Append a sentinel ID to every document to get the corpus size in the same pass.
    phrase_ids_df = docs_df.select(
        F.explode(F.array_append(matched_ids, len(short_texts))).alias("number")
    )
    doc_counts = dict(phrase_ids_df.groupBy("number").count().collect())
    max_doc_count = max(round(chance_share * doc_counts.get(len(short_texts), 0), 9), 1)
    common_phrases = {
        phrase
        for phrase_id, phrase in enumerate(short_texts)
        if doc_counts.get(phrase_id, 0) > max_doc_count
    }
    return [
        item for item, phrase in zip(items, phrases) if phrase not in common_phrases
    ]


def _get_words_if_short(text: str, min_words: int) -> tuple[str, ...]:
    """Return the words of `text` if it has fewer than `min_words`, otherwise an empty tuple."""
    words = tuple(
        match[0]
        for match in islice(_WORD_PATTERN.finditer(_fold_case(text)), min_words)
    )
    return words if len(words) < min_words else ()


def _build_leaks_column(
    spark: SparkSession,
    items: list[tuple[int | None, str]],
    error_rate: float,
    min_words: int,
) -> Column:
    index = WorkerCache(spark, _NgramIndex, items, error_rate, min_words)

    def benchmark_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            index.get().leaks(texts),
            pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS])),
        )

    return apply_in_slices(benchmark_leaks, text_or_empty("text"), _LEAKS_SCHEMA)


def _fold_case(text: str) -> str:
    """Normalize and case-fold text, uppercasing first so that dotless i also matches its uppercase form."""
    return normalize("NFC", normalize("NFKD", text).upper().casefold())


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of each word, and each text's offsets into the hashes."""
    words = [_WORD_PATTERN.findall(_fold_case(text)) for text in to_strings(texts)]
    hashes = map(xxh64_intdigest, map(str.encode, chain.from_iterable(words)))
    return np.fromiter(hashes, np.uint64), sizes_to_offsets(list(map(len, words)))


def _iter_ngram_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to `max_length` with the hashes of all n-grams of that length."""
    hashes = word_hashes
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


class _NgramIndex:
    """Hash-sorted index of the seeds in a block of items, with a bitmap prefilter that rejects most positions early."""

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_words: int
    ):
        self._words = WordCache(_hash_words)
        self._ids = [item_id for item_id, _ in items]
        self._symbols, item_offsets = self._words(
            pa.array([text for _, text in items], pa.large_string())
        )
        self._starts = item_offsets[:-1]
        self._sizes = np.diff(item_offsets)
        self._budgets = np.minimum(
            np.round(self._sizes * error_rate, 9).astype(np.int64), self._sizes - 1
        )
        self._budgets[self._sizes < min_words] = 0

        seed_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), seed_counts)
        seed_idx = np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx)
        seed_starts, seed_stops = (
            self._sizes[item_idx] * boundary // seed_counts[item_idx]
            for boundary in (seed_idx, seed_idx + 1)
        )
        key_lengths = np.minimum(seed_stops - seed_starts, _MAX_KEY_WORDS)
        keys = np.zeros(len(item_idx), np.uint64)
        for length, hashes in _iter_ngram_hashes(
            self._symbols, key_lengths.max(initial=0)
        ):
            keys[key_lengths == length] = hashes[
                (self._starts[item_idx] + seed_starts)[key_lengths == length]
            ]

        order = np.argsort(keys)
        self._keys = keys[order]
        self._item = item_idx[order]
        self._offset = seed_starts[order]
        self._lengths = set(key_lengths.tolist())
        prefix_bits = len(keys).bit_length() + 6
        self._shift = np.uint64(64 - prefix_bits)
        self._maybe = np.zeros(1 << prefix_bits, bool)
        self._maybe[keys >> self._shift] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        word_hashes, doc_offsets = self._words(texts)
        hits = self._hits(word_hashes, doc_offsets)
        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc_idx, (start, stop) in enumerate(
            pairwise(np.searchsorted(hits[0], doc_offsets).tolist())
        ):
            if start < stop:
                positions, lows, highs = hits[:, start:stop]
                windows = self._windows(positions - doc_offsets[doc_idx], lows, highs)
                leaks_by_doc[doc_idx] = list(
                    set(
                        self._verified(
                            word_hashes[
                                doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]
                            ],
                            windows,
                        )
                    )
                )
        return leaks_by_doc

    def _hits(self, word_hashes: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return seed hits as three rows: ascending positions, and the start and stop of each hit's index range."""
        hits = [np.zeros((3, 0), np.int64)]
        for length, hashes in _iter_ngram_hashes(
            word_hashes, max(self._lengths, default=0)
        ):
            if length in self._lengths:
                positions = np.flatnonzero(
                    self._maybe.take((hashes >> self._shift).view(np.int64))
                )
                low, high = (
                    np.searchsorted(self._keys, hashes[positions], side)
                    for side in ("left", "right")
                )
                within_doc = (
                    positions + length
                    <= doc_offsets[np.searchsorted(doc_offsets, positions, "right")]
                )
                hits.append(
                    np.stack([positions, low, high])[:, (low < high) & within_doc]
                )
        merged = np.concatenate(hits, axis=1)
        return merged[:, np.argsort(merged[0])]

    def _windows(
        self, positions: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> list[list[int]]:
        """Convert one document's hits to candidate windows of [item index, start, stop], merging overlaps per item."""
        alignments = set()
        for position, low, high in zip(
            positions.tolist(), lows.tolist(), highs.tolist()
        ):
            alignments.update(
                zip(
                    self._item[low:high].tolist(),
                    (position - self._offset[low:high]).tolist(),
                )
            )
        windows = []
        for item_idx, start in sorted(alignments):
            start, stop = (
                max(start - self._budgets[item_idx], 0),
                start + self._sizes[item_idx] + self._budgets[item_idx],
            )
            if windows and windows[-1][0] == item_idx and start <= windows[-1][2]:
                windows[-1][2] = stop
            else:
                windows.append([item_idx, start, stop])
        return windows

    def _verified(
        self, word_hashes: np.ndarray, windows: list[list[int]]
    ) -> Iterator[tuple]:
        for item_idx, item_windows in groupby(windows, itemgetter(0)):
            pattern = self._symbols[
                self._starts[item_idx] : self._starts[item_idx] + self._sizes[item_idx]
            ].tolist()
            matches = (
                (find_best_match_end(pattern, word_hashes[start:stop].tolist()), start)
                for _, start, stop in item_windows
            )
            distance, last_word = min(
                (distance, start + end) for (distance, end), start in matches
            )
            if distance <= self._budgets[item_idx]:
                _, reverse_end = find_best_match_end(
                    pattern[::-1],
                    word_hashes[last_word::-1][: len(pattern) + distance].tolist(),
                )
                yield self._ids[item_idx], distance, len(
                    pattern
                ), last_word - reverse_end, last_word
