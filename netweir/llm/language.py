"""Language identification for multilingual texts, based on Lui, Lau and Baldwin (2014).

Each word is assumed to come from one language, and its likelihood under each language is computed from its character
n-grams. Expectation-maximization (EM) estimates each text's mixture weights, and a language is selected only if it
improves the log-likelihood by more than a penalty. A background component with a uniform n-gram distribution accounts
for words that match no trained language.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    apply_in_slices,
    slices,
    to_strings,
)
from netweir.llm.columns import text_or_empty, expand_struct
from netweir.llm.words import split_words

UNDETERMINED = "und"
BUCKET_BITS = 17
LANGUAGE_PENALTY = 4.0
MIN_SHARE = 0.5
# Limit on languages times buckets. Each cell takes four bytes in the broadcast model and eight during counting.
MAX_CELLS = 1 << 25

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Cap, in nats, on how much a single word can count against a language.
_MAX_LOG_LIKELIHOOD_RATIO = 30.0
_CONVERGENCE_TOLERANCE = 0.01
_LETTER = regex.compile(r"\p{L}")
_MARK = regex.compile(r"\p{M}")
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, letters: long, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram hash buckets, with one row per language and a final background row."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    labeled_df: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LanguageModel:
    """Fit a model by counting the n-grams of each full `text` by `lang`. Tasks pre-aggregate by language and bucket.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are each counted. With no usable rows, the
    model has no languages. Raises `ValueError` instead of dropping languages if there are more than `MAX_CELLS` allows.
    """
    labeled_df = labeled_df.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty("text").alias("text")
    ).dropna()
    num_buckets = 1 << bucket_bits
    max_languages = MAX_CELLS >> bucket_bits
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer bucket_bits")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), num_buckets))
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                bucket_counts = counts[languages.index(lang.as_py())]
                for text_slice in slices(texts):
                    words = split_words(texts[text_slice])
                    ngrams = _hash_ngrams(to_strings(words.distinct), bucket_bits)
                    weights = np.repeat(
                        np.bincount(words.index), np.diff(ngrams.bounds)
                    ).astype(float)
                    bucket_counts += sum(
                        np.bincount(row, weights, num_buckets + 1)
                        for row in ngrams.buckets
                    )[:num_buckets]
        for lang_idx, bucket_counts in enumerate(counts):
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": lang_idx * num_buckets + nonzero_buckets,
                    "uses": bucket_counts[nonzero_buckets],
                }
            )

    partial_counts_df = labeled_df.mapInArrow(count_ngrams, "cell long, uses double")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    ngram_counts = np.zeros((len(languages), num_buckets), np.float32)
    ngram_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    nonzero_rows = np.flatnonzero(ngram_counts.any(axis=1))
    smoothed = (1 - _SMOOTHING) * ngram_counts[nonzero_rows] / ngram_counts[
        nonzero_rows
    ].sum(axis=1, keepdims=True) + _SMOOTHING / num_buckets
    probabilities = np.vstack(
        [smoothed, np.full((1, num_buckets), 1 / num_buckets, np.float32)]
    )
    return LanguageModel(
        tuple(languages[row] for row in nonzero_rows), np.log(probabilities)
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    column: str = "text",
    penalty: float = LANGUAGE_PENALTY,
) -> DataFrame:
    """Add `lang_pred`, `score`, `letters` and `mixture` columns, based only on each row's full text. Does not shuffle.

    `mixture` lists the detected languages by descending `share` of the letters. Any remainder matches no trained
    language. Each language after the first must improve the log-likelihood by `penalty` plus half the log of the word
    count. `lang_pred` is the top language in the mixture, or the most likely language if the mixture is empty, with
    ties broken by name. `score` is its share times the probability that the words assigned to it are in that language.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Duplicate
    rows are preserved, and empty input yields empty output. Other columns pass through unless an output column
    replaces them.
    """
    log_probs_broadcast = df.sparkSession.sparkContext.broadcast(
        np.pad(model.log_probabilities, [(0, 0), (0, 1)])
    )
    labels = [*model.languages, UNDETERMINED]

    def language_mixtures(texts: pa.Array) -> pa.Array:
        return _identify_batch(
            texts, log_probs_broadcast.value, pa.array(labels), penalty
        )

    # Each slice stores a likelihood per word and language, so use smaller slices when there are more languages.
    max_slice_bytes = SLICE_BYTES * 4 // max(len(labels), 4)
    return expand_struct(
        df,
        apply_in_slices(
            language_mixtures, text_or_empty(column), _RESULT_SCHEMA, max_slice_bytes
        ),
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return, unchanged, the documents with at least `min_share` of their letters in the `wanted` languages combined.

    `wanted` defaults to all languages in the model. Documents with null text or no letters are always dropped. If the
    model has no languages, all other documents are kept.
    """
    wanted = list(model.languages if wanted is None else wanted)
    predictions_df = identify_languages(
        docs_df.select("text", F.struct("*").alias("document")), model
    )
    wanted_entries = F.filter("mixture", lambda entry: entry["lang"].isin(wanted))
    wanted_share = F.aggregate(
        wanted_entries, F.lit(0.0), lambda acc, entry: acc + entry["share"]
    )
    return predictions_df.filter(
        (F.col("letters") > 0) & (wanted_share >= (min_share if model.languages else 0))
    ).select("document.*")


class _Ngrams(NamedTuple):
    """Hashed n-grams, where `buckets[n - 1, bounds[w]:bounds[w + 1]]` holds the n-grams of word w.

    The index one past the last bucket is a sentinel for positions with no n-gram.
    """

    buckets: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray


def _hash_ngrams(words: list[str], bucket_bits: int) -> _Ngrams:
    """Hash the n-grams of lowercased letters. Other characters are boundaries that can only start or end an n-gram."""
    code_points = np.frombuffer(
        f" {' '.join(words)}{' ' * _MAX_NGRAM_LENGTH}".encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    lowercase_table = np.zeros(code_points.max() + 1, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for char in map(chr, np.flatnonzero(np.bincount(code_points))):
        is_letter[ord(char)] = bool(_LETTER.match(char))
        if is_letter[ord(char)] or _MARK.match(char):
            lowercase_table[ord(char)] = ord(char.lower()[0])
    symbols = lowercase_table.take(code_points)
    size = offsets[-1]
    is_word_char = symbols > 0
    buckets = np.empty((_MAX_NGRAM_LENGTH, size), np.int32)
    hashes = np.zeros(size, np.uint32)
    is_valid = np.zeros(size, bool)
    for last in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + symbols[last : last + size] + 1) * _HASH_MULTIPLIER
        # Unigrams and bigrams must contain a letter. In longer n-grams, all interior characters must be letters.
        is_valid = (
            is_valid | is_word_char[last : last + size]
            if last < 2
            else is_valid & is_word_char[last - 1 : last - 1 + size]
        )
        buckets[last] = np.where(is_valid, hashes >> 32 - bucket_bits, 1 << bucket_bits)
    return _Ngrams(
        buckets,
        offsets,
        np.diff(sizes_to_offsets(is_letter.take(code_points))[offsets]),
    )


@dataclass(frozen=True)
class _BagsOfWords:
    """The distinct words of each text in a batch, concatenated, with one row of `likelihoods` per component."""

    likelihoods: np.ndarray
    uses: np.ndarray
    sizes: np.ndarray

    def only(self, wanted: np.ndarray) -> Self:
        if wanted.all():
            return self
        word_mask = np.repeat(wanted, self.sizes)
        return _BagsOfWords(
            self.likelihoods.compress(word_mask, axis=1),
            self.uses[word_mask],
            self.sizes[wanted],
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, sizes_to_offsets(self.sizes)[:-1], axis=-1)

    def expect(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step, returning each word's expected count per component and each text's log-likelihood."""
        joint = np.repeat(weights, self.sizes, axis=1)
        joint *= self.likelihoods
        marginal = joint.sum(axis=0)
        joint *= self.uses / marginal
        return joint, self.totals(self.uses * np.log(marginal))

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's `allowed` components, returning the mixture weights and their log-likelihood."""
        weights = allowed / allowed.sum(axis=0)
        log_likelihood = np.full(len(self.sizes), -np.inf)
        bags = self
        active_idx = np.arange(len(self.sizes))
        while len(active_idx):
            expected_counts, new_log_likelihood = bags.expect(weights[:, active_idx])
            component_counts = bags.totals(expected_counts)
            improved = (
                new_log_likelihood - log_likelihood[active_idx] > _CONVERGENCE_TOLERANCE
            )
            weights[:, active_idx], log_likelihood[active_idx] = (
                component_counts / component_counts.sum(axis=0),
                new_log_likelihood,
            )
            bags = bags.only(improved)
            active_idx = active_idx[improved]
        return weights, log_likelihood


def _select_languages(
    bags: _BagsOfWords, component_log_likelihoods: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages, starting from the best single component, and return the mixture weights.

    Candidates are tried in descending order of their weight in the full mixture. The full mixture's log-likelihood is
    an upper bound for any subset, so the search stops once a text is within one penalty of it. Most stop immediately.
    """
    text_idx = np.arange(component_log_likelihoods.shape[1])
    min_gain = penalty + 0.5 * np.log(bags.totals(bags.uses))
    full_weights, upper_bound = bags.fit(np.ones(component_log_likelihoods.shape, bool))
    weights = np.zeros(component_log_likelihoods.shape)
    log_likelihood = component_log_likelihoods.max(axis=0)
    weights[component_log_likelihoods.argmax(axis=0), text_idx] = 1
    for candidates in np.argsort(-full_weights, axis=0, kind="stable"):
        is_active = (upper_bound - log_likelihood > min_gain) & (
            weights[candidates, text_idx] == 0
        )
        if is_active.any():
            allowed = weights > 0
            allowed[candidates, text_idx] = True
            new_weights, new_log_likelihood = bags.only(is_active).fit(
                allowed[:, is_active]
            )
            accepted = (
                new_log_likelihood - log_likelihood[is_active] > min_gain[is_active]
            )
            accepted_idx = text_idx[is_active][accepted]
            weights[:, accepted_idx], log_likelihood[accepted_idx] = (
                new_weights[:, accepted],
                new_log_likelihood[accepted],
            )
    return weights


def _identify_batch(
    texts: pa.Array, log_probs: np.ndarray, labels: pa.Array, penalty: float
) -> pa.Array:
    words = split_words(texts)
    ngrams = _hash_ngrams(
        to_strings(words.distinct), log_probs.shape[1].bit_length() - 1
    )
    letter_counts = np.diff(sizes_to_offsets(ngrams.letters[words.index])[words.bounds])
    best_lang = np.full(len(texts), len(labels) - 1)
    score = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(labels) - 1))
    if len(labels) > 1 and letter_counts.any():
        text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        text_word_keys, word_counts = np.unique(
            (text_idx << 32 | words.index)[ngrams.letters[words.index] > 0],
            return_counts=True,
        )
        word_idx = text_word_keys & 0xFFFFFFFF
        has_letters = letter_counts > 0
        word_log_likelihoods = _compute_word_log_likelihoods(ngrams, log_probs)
        sizes = np.bincount(text_word_keys >> 32, minlength=len(texts))[has_letters]
        bags = _BagsOfWords(
            np.exp(word_log_likelihoods).take(word_idx, axis=1),
            word_counts.astype(float),
            sizes,
        )
        predictions = _predict_languages(
            bags,
            word_log_likelihoods.take(word_idx, axis=1),
            ngrams.letters[word_idx],
            penalty,
        )
        best_lang[has_letters], score[has_letters], shares[has_letters] = predictions
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    entries = pa.StructArray.from_arrays(
        [labels.take(order[sorted_shares > 0]), sorted_shares[sorted_shares > 0]],
        ["lang", "share"],
    )
    mixture = pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets((sorted_shares > 0).sum(axis=1)), pa.int32()), entries
    )
    fields = {
        "lang_pred": labels.take(best_lang),
        "score": score,
        "letters": letter_counts,
        "mixture": mixture,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _compute_word_log_likelihoods(ngrams: _Ngrams, log_probs: np.ndarray) -> np.ndarray:
    """Compute each word's log-likelihood per component, relative to the best component.

    Values are divided by the number of n-gram lengths so that overlapping n-grams are not overcounted.
    """
    sums = [
        np.add.reduceat(
            row.take(ngrams.buckets).sum(axis=0), ngrams.bounds[:-1], dtype=float
        )
        for row in log_probs
    ]
    log_likelihoods = np.array(sums) / _MAX_NGRAM_LENGTH
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO
    )


def _predict_languages(
    bags: _BagsOfWords,
    word_log_likelihoods: np.ndarray,
    letter_counts: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, ...]:
    """Return each text's primary language, its score, and every language's share of the letters."""
    text_idx = np.arange(len(bags.sizes))
    component_log_likelihoods = bags.totals(word_log_likelihoods * bags.uses)
    expected_counts, _ = bags.expect(
        _select_languages(bags, component_log_likelihoods, penalty)
    )
    shares = bags.totals(expected_counts * letter_counts)
    shares = np.round(shares[:-1] / shares.sum(axis=0), 6)
    best_lang = np.where(
        shares.any(axis=0),
        shares.argmax(axis=0),
        component_log_likelihoods[:-1].argmax(axis=0),
    )
    odds = bags.totals(
        word_log_likelihoods
        * expected_counts[
            np.repeat(best_lang, bags.sizes), np.arange(len(letter_counts))
        ]
    )
    odds = np.exp(odds - odds.max(axis=0))
    return (
        best_lang,
        np.round(
            shares[best_lang, text_idx] * odds[best_lang, text_idx] / odds.sum(axis=0),
            6,
        ),
        shares.T,
    )
