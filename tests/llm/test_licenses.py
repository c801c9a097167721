"""Tests for license detection. The documents and license notices defined here are synthetic."""

import random
import re

import pytest

from netweir.llm.license_templates import LicenseTemplate
from netweir.llm.licenses import TEMPLATES, scan_licenses, compute_word_idf
from netweir.llm.queries import license_labels
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_corpus_table,
    get_executed_plan,
)

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
LICENSE_GRANT_TEMPLATE = (
    "// Permission is hereby granted, free of charge, to {} obtaining a copy\n"
    '// of this software and associated documentation files (the "Software"), to deal in the Software {} restriction'
)


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(words, phrase):
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def reference_license_mentions(text):
    words = reference_words(text)
    mentions = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos in find_phrase_positions(words, name.split())
    ]
    starts = [pos for pos, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_labels_match_reference_on_corpus_edge_case_and_long_texts(
    spark, corpus_dir, tmp_path
):
    texts = [
        doc["text"] for doc in read_corpus_table(corpus_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "MIT\n-- LICENSE",
        "mit_license mit license",
        "license mit",
        "mit licenses",
        "émit license",
    ]
    texts += [
        "public license",
        "general public",
        "Apache License; general general Public License",
        "mit\u00a0license",
    ]
    texts += ["MİT License", f"{LONG_TEXT} mit license", "apache license " * 30_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labelled_df = license_labels(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange|from_json", get_executed_plan(labelled_df)
    )
    for text, row in zip(texts, sorted(labelled_df.collect()), strict=True):
        assert row[1:6] == reference_license_mentions(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) == bool(
            find_phrase_positions(reference_words(text), ["cc", "by", "nc"])
        )
        assert row.score == (1 if row.labels else 0)


def test_every_template_matches_its_own_text(spark):
    notices_per_doc = collect_by_doc_id(
        scan_licenses(documents(spark, [template.text for template in TEMPLATES])),
        "notices",
    )
    for template_index, notices in enumerate(notices_per_doc):
        assert (template_index, 1.0) in [
            (notice["template"], notice["score"]) for notice in notices
        ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    texts = [
        LICENSE_GRANT_TEMPLATE.format("any person", "without"),
        LICENSE_GRANT_TEMPLATE.format("each and every one of the readers", "without"),
        LICENSE_GRANT_TEMPLATE.format("any person", "with one"),
        LICENSE_GRANT_TEMPLATE.format("any person" + " far" * 30, "without"),
        "hereby granted, free of charge, and without restriction",
    ]
    exact, reworded, *others = collect_by_doc_id(
        scan_licenses(documents(spark, texts)), "notices"
    )
    assert [
        (notice["label"], notice["first_word"], notice["score"]) for notice in exact
    ] == [("mit", 2, 1.0)]
    assert [notice["label"] for notice in reworded] == ["mit"] and 0.8 < reworded[0][
        "score"
    ] < 1
    assert others == [[], [], []]


def test_finds_all_occurrences_regardless_of_word_frequency(spark):
    rng = random.Random(5)
    templates = [
        LicenseTemplate(str(i), " ".join(rng.choices("abcd", k=1 + i % 5)))
        for i in range(15)
    ]
    texts = [
        " ".join(rng.choices("abcdx", [9, 5, 2, 1, 1], k=rng.randint(0, 60)))
        for _ in range(60)
    ]
    for text, notices in zip(
        texts,
        collect_by_doc_id(scan_licenses(documents(spark, texts), templates), "notices"),
        strict=True,
    ):
        expected = [
            (pos, int(label))
            for label, phrase, _ in templates
            for pos in find_phrase_positions(text.split(), phrase.split())
        ]
        assert [
            (notice["first_word"], notice["template"]) for notice in notices
        ] == sorted(expected)


def test_idf_is_higher_for_rarer_words(spark):
    idf = compute_word_idf(
        documents(spark, ["mit dir mit mir", "komm mit", "a license", None])
    )
    assert idf["mit"] < idf["license"] < idf["apache"]


def test_handles_duplicates_column_name_collisions_and_empty_tables(spark):
    docs_df = documents(
        spark,
        ["MIT License"] * 2,
        [None] * 2,
        n_words=["x"] * 2,
        notices=[1] * 2,
        word=[7] * 2,
    )
    scanned_df = scan_licenses(docs_df)
    assert (
        scanned_df.select("doc_id", "n_words", "notices.label", "word").collect()
        == [(None, 2, ["mit"], 7)] * 2
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []
    assert scan_licenses(docs_df, templates=[]).first().notices == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("odd", "some words", ("other words",))],
        )
