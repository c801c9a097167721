"""Classify pages by URL using explicit rules, falling back to a model of the words in the host and path.

Host names concatenate words, as in "bestonlinecasino". A unigram model segments them with the Viterbi algorithm, and
multinomial naive Bayes scores the host and path words.
"""

import math
import re
from collections import ChainMap
from collections.abc import Collection, Iterable
from copy import copy
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.llm.batches import WorkerCache
from netweir.llm.columns import (
    ascii_lower,
    text_or_empty,
    temp_column_name,
    expand_struct,
)
from netweir.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_COMMON_WORDS = 200_000
# Words that indicate gambling, adult, pharmacy, advertising and spam hosts.
SEED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder"),
    *("phishing", "spam", "warez"),
)

_MAX_WORD_LENGTH = 24
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_UNKNOWN_LETTER_COST = math.log(26)
# Unigram probabilities: the base value for an unknown word (before per-letter costs) and the floor for a seed word.
_UNKNOWN_SHARE = 0.001
_MIN_SEED_SHARE = 0.001
_NUM_HASH_BUCKETS = 1 << 20
_SMOOTHING = 0.1
_SEGMENT_CACHE_SIZE = 100_000


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class WordCounts:
    """A unigram model. `common` words are broadcast to executors, and the rest stay in `rare` (`word`, `count`).

    `seeds` are always in the vocabulary, even if they were never observed.
    """

    common: dict[str, int]
    rare: DataFrame | None = None
    rare_uses: int = 0
    seeds: Collection[str] = SEED_WORDS


@dataclass(frozen=True)
class UrlModel:
    """Word counts for segmentation, plus the log-odds of blocking as a prior and a weight per hash bucket."""

    word_counts: WordCounts
    prior: float
    weights: np.ndarray


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first "://" and "/", "?" or "#". Empty if there is no "://"."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to "?" or "#"."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def delimited_url_parts(url: Column) -> Column:
    """Return the URL parts with explicit word delimiters: hyphenated host labels and the path."""
    hyphenated_labels = F.filter(
        F.split(url_host(url), r"\."), lambda label: label.contains("-")
    )
    return F.concat_ws(
        " ",
        hyphenated_labels,
        F.coalesce(F.try_url_decode(url_path(url)), url_path(url)),
    )


def count_words(
    df: DataFrame,
    text: Column,
    known: Collection[str] = SEED_WORDS,
    common_words: int = MAX_COMMON_WORDS,
) -> WordCounts:
    """Build a unigram model of `text` over all rows, giving each `known` word a probability of at least 0.001.

    Runs of more than 24 letters are skipped as concatenated words. `common_words` limits how many words are broadcast
    in addition to `known`. It affects only the query plan, since rarer words are joined to the URLs that contain them.
    """
    if common_words < 1:
        raise ValueError("common_words must be at least 1")
    word = F.col("word")
    count = F.col("count")
    broadcast_limit = common_words + len(known)
    words_df = df.select(
        F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)).alias(
            "word"
        )
    )
    counts_df = materialize(
        words_df.filter(F.length(word) <= _MAX_WORD_LENGTH).groupBy(word).count()
    )
    top_words = counts_df.orderBy(~word.isin(*known), count.desc(), word).take(
        broadcast_limit + 1
    )
    common_counts = dict(top_words[:broadcast_limit])
    seeds = tuple(known)
    if len(top_words) <= broadcast_limit:
        return WordCounts(common_counts, seeds=seeds)
    cutoff_word, cutoff_count = top_words[broadcast_limit]
    rare_df = counts_df.filter(
        ~word.isin(*known)
        & ((count < cutoff_count) | ((count == cutoff_count) & (word >= cutoff_word)))
    )
    return WordCounts(
        common_counts, rare_df, rare_df.agg(F.sum(count)).first()[0], seeds
    )


def split_urls(
    df: DataFrame, word_counts: WordCounts, url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path` and their segmented words, `host_words` and `path_words`. Null URLs are treated as empty."""
    segmenter = WorkerCache(
        df.sparkSession,
        Segmenter,
        word_counts.common,
        word_counts.rare_uses,
        word_counts.seeds,
    )

    @F.arrow_udf("array<string>")
    def segment_parts(parts: pa.Array, rare_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(segmenter.get().words, parts.to_pylist(), rare_counts.to_pylist()),
            pa.list_(pa.string()),
        )

    parts = {
        "host": url_host(text_or_empty(url_col)),
        "path": url_path(text_or_empty(url_col)),
    }
    rare_col = temp_column_name()
    enriched_df = _join_rare_word_counts(
        df.withColumns(parts), word_counts.rare, rare_col
    )
    return enriched_df.withColumns(
        {f"{name}_words": segment_parts(name, rare_col) for name in parts}
    ).drop(rare_col)


def has_seed_word(seeds: Collection[str] = SEED_WORDS) -> Column:
    """Check whether `host_words` contains a seed word. Serves as a weak label for `fit_url_model` on unlabelled URLs."""
    return F.exists("host_words", lambda word: word.isin(list(seeds)))


def fit_url_model(
    df: DataFrame, word_counts: WordCounts, is_bad: Column, url_col: str = "url"
) -> UrlModel:
    """Train naive Bayes on rows where `is_bad` is not null. `is_bad` may reference columns added by `split_urls`.

    Rows are not deduplicated. If one class is empty, the model always predicts the other; if both are, it allows all.
    """
    labelled_df = split_urls(df, word_counts, url_col).select(
        is_bad.alias("bad"), "host_words", "path_words"
    )
    # Count each row once in an extra bucket to get the class sizes in the same pass.
    buckets = F.concat(
        _hash_word_features("host"),
        _hash_word_features("path"),
        F.array(F.lit(_NUM_HASH_BUCKETS)),
    )
    by_bucket = labelled_df.select("bad", F.explode(buckets).alias("bucket")).groupBy(
        "bucket"
    )
    totals = by_bucket.agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    ).toArrow()
    counts = np.zeros((2, _NUM_HASH_BUCKETS + 1))
    counts[:, totals["bucket"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    (n_bad, n_good), weights = counts[:, -1], np.zeros(_NUM_HASH_BUCKETS, np.float32)
    if not (n_bad and n_good):
        return UrlModel(word_counts, math.inf if n_bad else -math.inf, weights)
    observed_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
    smoothed_counts = counts[:, observed_buckets] + _SMOOTHING
    log_prob_bad, log_prob_good = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    weights[observed_buckets] = log_prob_bad - log_prob_good
    return UrlModel(word_counts, math.log(n_bad / n_good), weights)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `rule`, `block_probability` and `verdict`, along with the columns from `split_urls`.

    `rule` is the host and path of the longest matching rule, or null if none matches; block rules win ties. A
    matching rule determines the verdict. Otherwise, a URL is blocked if the model's probability exceeds `threshold`.
    Words not seen in training are ignored.

    A URL that is null or has no "://" has an empty host and path, so it gets the model's prior probability. URLs are
    never truncated, duplicate rows are preserved, and empty input gives empty output. Other columns pass through
    unless an added column overwrites them. The input is shuffled once if the model has rare words, otherwise never.
    """
    rules_by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict!r}")
        rules_by_host.setdefault(host.encode().lower().decode(), []).append(
            (path, verdict)
        )
    max_host_length = max(map(len, rules_by_host), default=0)
    prior = model.prior
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        (rules_by_host, model.weights)
    )

    def classify_url(
        host: str, path: str, host_words: list[str], path_words: list[str]
    ) -> tuple[str | None, float, str]:
        host_rules, weights = broadcast_state.value
        buckets = [
            *(_bucket("host", word) for word in host_words),
            *(_bucket("path", word) for word in path_words),
        ]
        probability = 0.5 + 0.5 * math.tanh(
            (prior + sum(map(weights.item, buckets))) / 2
        )
        host_suffix = host[-max_host_length - 1 :]
        matching_rules = (
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for domain in (
                host,
                *(
                    host_suffix[i + 1 :]
                    for i, char in enumerate(host_suffix)
                    if char == "."
                ),
            )
            for path_prefix, verdict in host_rules.get(domain, ())
            if path.startswith(path_prefix)
        )
        _, verdict, rule = max(
            matching_rules,
            default=(0, BLOCK if probability > threshold else ALLOW, None),
        )
        return rule, probability, verdict

    @F.arrow_udf("struct<rule: string, block_probability: double, verdict: string>")
    def classify_batch(urls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "rule": pa.string(),
                "block_probability": pa.float64(),
                "verdict": pa.string(),
            }
        )
        return pa.array(
            map(classify_url, *(field.to_pylist() for field in urls.flatten())),
            result_type,
        )

    parts = F.struct("host", "path", "host_words", "path_words")
    return expand_struct(
        split_urls(df, model.word_counts, url_col), classify_batch(parts)
    )


class Segmenter:
    """Segments concatenated text into its most likely sequence of words.

    A known word costs its negative log-probability. An entirely unknown string costs `unknown_cost` plus a uniform
    per-letter cost, while an unknown fragment within a string incurs `unknown_cost` twice. A string is therefore split
    only when known words cover much of it, so "roads" does not become "ro" and "ads".

    Every cost is constant or derived from a word's relative frequency, with a floor for `seeds`. Segmentation thus
    depends on the word distribution, not on the size of the dataset.
    """

    unknown_cost = -math.log(_UNKNOWN_SHARE)

    def __init__(
        self,
        word_counts: dict[str, int],
        rare_total: int = 0,
        seeds: Collection[str] = SEED_WORDS,
    ):
        self._all_uses = sum(word_counts.values()) + rare_total
        self.costs = self._costs_of(word_counts.items())
        self.costs |= {
            word: min(self.costs.get(word, math.inf), -math.log(_MIN_SEED_SHARE))
            for word in seeds
        }
        self._lengths = set(map(len, self.costs)) - {0}
        self._remembered = lru_cache(_SEGMENT_CACHE_SIZE)(self.split)

    def words(
        self, part: str, rare_counts: Collection[tuple[str, int]] | None = None
    ) -> list[str]:
        """Segment each run of letters in a host or path, using `rare_counts` for any rare words it contains."""
        if rare_counts:
            segmenter = copy(self)
            segmenter.costs = ChainMap(self.costs, self._costs_of(rare_counts))
            segmenter._lengths = self._lengths.union(
                len(word) for word, _ in rare_counts
            )
            return [
                word
                for run in _extract_letter_runs(part)
                for word in segmenter.split(run)
            ]
        return [
            word
            for run in _extract_letter_runs(part)
            for word in (self._remembered if len(run) < 64 else self.split)(run)
        ]

    def split(self, text: str) -> list[str]:
        """Segment `text` with Viterbi, tracking the minimum cost and the start of the last word at each position."""
        best = [(0.0, 0)]
        best_unknown = (math.inf, 0)
        for end in range(1, len(text) + 1):
            cost, start = min(
                best_unknown, (best[-1][0] + 2 * self.unknown_cost, end - 1)
            )
            best_unknown = cost + _UNKNOWN_LETTER_COST, start
            starts = (end - length for length in self._lengths if length <= end)
            candidates = [
                (best[i][0] + self.costs[text[i:end]], i)
                for i in starts
                if text[i:end] in self.costs
            ]
            best.append(min([best_unknown, *candidates]))
        if best[-1][0] > self.unknown_cost + len(text) * _UNKNOWN_LETTER_COST:
            return [text]
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def _costs_of(self, counts: Iterable[tuple[str, int]]) -> dict[str, float]:
        return {word: math.log(self._all_uses / count) for word, count in counts}


def _extract_letter_runs(part: str) -> list[str]:
    return _LETTERS_PATTERN.findall(unquote(part).lower())


def _extract_url_windows(url: str) -> set[str]:
    """Return overlapping windows over a URL's letter runs. Every word starts in the first half of some window."""
    return {
        run[i : i + 2 * _MAX_WORD_LENGTH]
        for run in _extract_letter_runs(url)
        for i in range(0, len(run), _MAX_WORD_LENGTH)
    }


def _join_rare_word_counts(
    df: DataFrame, rare_df: DataFrame | None, output_col: str
) -> DataFrame:
    """Add `output_col`, mapping each rare word in a row's host or path to its count, or null if there are none.

    Each distinct window is searched once. Join inputs are materialized so adaptive execution can split skewed keys.
    """
    if rare_df is None:
        return df.withColumn(output_col, F.lit(None).cast("map<string, long>"))
    url = F.concat_ws(" ", "host", "path")
    join_key = temp_column_name()
    window = F.col("stretch")

    @F.arrow_udf("array<string>")
    def extract_windows(urls: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_url_windows, urls.to_pylist()), pa.list_(pa.string())
        )

    def capped_sequence(length: Column) -> Column:
        return F.sequence(F.lit(1), F.least(length, F.lit(_MAX_WORD_LENGTH)))

    def substrings_from(start: Column) -> Column:
        return F.transform(
            capped_sequence(F.length(window) - start + 1),
            lambda length: window.substr(start, length),
        )

    urls_df = df.select(url.alias("url")).distinct()
    windows_df = materialize(
        urls_df.select(
            F.xxhash64("url").alias(join_key),
            F.explode(extract_windows("url")).alias("stretch"),
        )
    )
    substrings = F.explode(
        F.flatten(F.transform(capped_sequence(F.length(window)), substrings_from))
    )
    matches_df = materialize(
        windows_df.select(window)
        .distinct()
        .withColumn("word", substrings)
        .join(rare_df, "word")
    )
    counts = F.map_from_entries(F.collect_set(F.struct("word", "count")))
    url_counts_df = materialize(
        windows_df.join(matches_df, "stretch")
        .groupBy(join_key)
        .agg(counts.alias(output_col))
    )
    return (
        df.withColumn(join_key, F.xxhash64(url))
        .join(url_counts_df, join_key, "left")
        .drop(join_key)
    )


def _bucket(part: str, word: str) -> int:
    return crc32(f"{part} {word}".encode()) % _NUM_HASH_BUCKETS


def _hash_word_features(part: str) -> Column:
    """Hash each host or path word to its feature bucket, matching `_bucket`."""
    return F.transform(
        f"{part}_words",
        lambda word: F.crc32(F.concat(F.lit(f"{part} "), word)) % _NUM_HASH_BUCKETS,
    )
