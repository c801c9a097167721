"""Licence notice detection with a positional index of rare words, using built-in Spark functions and no shuffle.

Each template is indexed by two anchors, with their offsets: the words of its first key phrase that are rarest in the
corpus. Each anchor found in a document yields a candidate start position, and positions that both anchors agree on
are verified. Every match must contain both anchors, so none is missed regardless of the corpus's word frequencies.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.llm.columns import (
    ascii_lower,
    nested_lit,
    evaluate_once,
    text_or_empty,
    expand_struct,
)
from netweir.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
MIN_SCORE = 0.6
SLACK_WORDS = 8
# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_SCHEMA = "map<string, array<struct<template: int, anchor: int, offset: int>>>"
_CATALOGUE_SCHEMA = (
    "array<struct<label: string, size: int, lead: array<string>, lead_offset: int, phrases: array<string>, "
    "words: array<string>, weights: map<string, double>>>"
)


def compute_word_idf(
    df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    column: str = "text",
) -> dict[str, float]:
    """Compute the inverse document frequency (IDF) of each template word over all rows, including duplicates."""
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    matched_words = F.array_intersect(
        _extract_words(column), nested_lit(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to each document to get the document count in the same pass.
    words = df.select(F.explode(F.array_append(matched_words, "")).alias("word"))
    doc_freq = dict(words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    column: str = "text",
    min_score: float = MIN_SCORE,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add `n_words` and `notices`, an array of all template matches ordered by position.

    Words are matches of `WORD_PATTERN` after ASCII lowercasing. A template matches when its first key phrase appears
    verbatim, its other key phrases occur within the template's span padded by `SLACK_WORDS`, and its `score` is at
    least `min_score`. The score is the IDF-weighted fraction of the template's words found in that span. Each notice
    has `first_word` (0-based position of the first key phrase), `template` (index in `templates`), `label` and `score`.
    Pass a precomputed `compute_word_idf` result as `idf` to skip one of the two passes over the data.

    Null or empty text has no words and no notices, and long text is never truncated. Overlapping matches are all
    reported, duplicate rows are scanned independently, and empty input gives empty output. Other columns are
    preserved unless an added column has the same name.
    """
    idf = compute_word_idf(df, templates, column) if idf is None else idf
    entries = [_build_catalogue_entry(template, idf) for template in templates]
    postings = _postings(entries, idf)
    index = nested_lit(postings, _INDEX_SCHEMA)
    catalogue = nested_lit(entries, _CATALOGUE_SCHEMA)
    anchor_words = nested_lit(sorted(postings), "array<string>")

    def scan(words: Column) -> Column:
        candidates = _find_candidate_positions(
            words, index, list(postings), len(entries)
        )
        verified = F.transform(
            candidates,
            lambda candidate: _verified(words, candidate, catalogue, len(entries)),
        )
        notices = F.sort_array(
            F.filter(verified, lambda notice: notice["score"] >= min_score)
        )
        notices_or_empty = F.when(
            F.arrays_overlap(words, anchor_words), notices
        ).otherwise(F.array())
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            notices_or_empty.alias("notices"),
        )

    return expand_struct(df, evaluate_once(_extract_words(column), scan))


def _find_candidate_positions(
    words: Column, index: Column, anchor_words: list[str], n_templates: int
) -> Column:
    """Return positions where both anchors of a template align, encoded as `first_word * n_templates + template`."""

    def lookup_candidates(position: Column) -> Column:
        def build_candidate(posting: Column) -> Column:
            encoded_position = (position - posting["offset"]).cast(
                "long"
            ) * n_templates + posting["template"]
            return F.struct(
                posting["anchor"].alias("anchor"), encoded_position.alias("place")
            )

        return F.transform(
            F.filter(
                index[F.get(words, position)],
                lambda posting: posting["offset"] <= position,
            ),
            build_candidate,
        )

    def intersect_anchors(candidates: Column) -> Column:
        def get_anchor_positions(anchor: int) -> Column:
            return F.filter(
                candidates, lambda candidate: candidate["anchor"] == anchor
            )["place"]

        return F.array_intersect(get_anchor_positions(0), get_anchor_positions(1))

    positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(anchor_words), position)
        )
    )
    return evaluate_once(
        F.flatten(F.transform(positions, lookup_candidates)), intersect_anchors
    )


def _verified(
    words: Column, candidate: Column, catalogue: Column, n_templates: int
) -> Column:
    """Verify a candidate position and return its notice struct. The score is null if any key phrase is missing."""
    first_word = (candidate / max(n_templates, 1)).cast("int")
    template_id = (candidate % max(n_templates, 1)).cast("int")
    template = F.get(catalogue, template_id)
    start = F.greatest(first_word - template["lead_offset"] - SLACK_WORDS, F.lit(0))
    stop = first_word - template["lead_offset"] + template["size"] + SLACK_WORDS

    def score_span(span: Column) -> Column:
        padded_text = F.concat_ws(" ", F.lit(""), span, F.lit(""))
        matched_words = F.array_intersect(template["words"], span)
        score = F.aggregate(
            matched_words,
            F.lit(0.0),
            lambda total, word: total + template["weights"][word],
        )
        return F.when(
            F.forall(template["phrases"], lambda phrase: padded_text.contains(phrase)),
            F.round(score, 6),
        )

    has_first_phrase = (
        F.slice(words, first_word + 1, F.size(template["lead"])) == template["lead"]
    )
    return F.struct(
        first_word.cast("long").alias("first_word"),
        template_id.alias("template"),
        template["label"].alias("label"),
        F.when(
            has_first_phrase,
            evaluate_once(F.slice(words, start + 1, stop - start), score_span),
        ).alias("score"),
    )


def _build_catalogue_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    """Convert a template to the catalogue entry used to verify candidates."""
    words = _words(template.text)
    phrases = [_words(phrase) for phrase in template.key_phrases or [template.text]]
    padded_text = f" {' '.join(words)} "
    padded_phrases = [f" {' '.join(phrase)} " for phrase in phrases]
    if not all(phrases) or not all(phrase in padded_text for phrase in padded_phrases):
        raise ValueError(
            f"each key phrase of {template.label} must be words of its text"
        )
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "size": len(words),
        "lead": phrases[0],
        "lead_offset": padded_text[: padded_text.index(padded_phrases[0])].count(" "),
        "phrases": padded_phrases[1:],
        "words": distinct_words,
        "weights": {word: idf[word] / total_idf for word in distinct_words},
    }


def _postings(entries: list[dict], idf: Mapping[str, float]) -> dict[str, list[dict]]:
    """Build posting lists that index each template by its two anchors. A single-word key phrase serves as both."""
    postings: dict[str, list[dict]] = {}
    for template_id, entry in enumerate(entries):
        words_by_idf = sorted(
            (-idf[word], offset, word) for offset, word in enumerate(entry["lead"])
        )
        for anchor, (_, offset, word) in enumerate((words_by_idf * 2)[:2]):
            postings.setdefault(word, []).append(
                {"template": template_id, "anchor": anchor, "offset": offset}
            )
    return postings


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _extract_words(column: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty(column)), F.lit(WORD_PATTERN), 0
    )
