from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netweir.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from netweir.llm.queries import document_languages, read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_corpus_table,
    get_executed_plan,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi te ur sa",
    "bb": "zé ño qu wi ch ka",
    "cc": "да ни ко ше ру ля",
}


def generate_language_text(lang, n_words, seed=99):
    return generate_text(n_words, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 400, seed), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]
    texts, langs = zip(
        *rows,
        rows[0],
        (None, "aa"),
        ("123", "digits"),
        (generate_language_text("aa", 50), None),
    )
    return fit_language_model(documents(spark, texts, lang=langs))


def test_trains_only_on_labelled_documents_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 300},
        {"bb": 210, "aa": 90},
        {"cc": 300, "aa": 200, "bb": 100},
        {"aa": 480, "cc": 20},
    ]
    texts = [
        " ".join(
            generate_language_text(lang, n_words)
            for lang, n_words in word_counts.items()
        )
        for word_counts in mixtures
    ]
    for word_counts, row in zip(
        mixtures,
        sorted(identify_languages(documents(spark, texts), model).collect()),
        strict=True,
    ):
        assert [component.lang for component in row.mixture] == list(word_counts)
        expected_shares = [
            n_words / sum(word_counts.values()) for n_words in word_counts.values()
        ]
        assert [component.share for component in row.mixture] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert (row.lang_pred, row.score) == (
            next(iter(word_counts)),
            pytest.approx(expected_shares[0], abs=0.03),
        )


def test_penalty_controls_detection_of_short_language_spans(spark, model):
    docs_df = documents(
        spark,
        [f"{generate_language_text('aa', 200)} {generate_language_text('bb', 8)}"],
    )
    mixtures = [
        identify_languages(docs_df, model, penalty=penalty).first().mixture
        for penalty in (4.0, 500.0)
    ]
    assert [[component.lang for component in mixture] for mixture in mixtures] == [
        ["aa", "bb"],
        ["aa"],
    ]


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        "ελληνικά γράμματα",
        generate_language_text("aa", 5000)
        + f" {generate_language_text('cc', 20_000)}" * 20,
    ]
    rows = sorted(
        identify_languages(documents(spark, texts), model).drop("text").collect()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.letters == sum(map(str.isalpha, text or ""))
        assert row.lang_pred in (model.languages if row.letters else ["und"])
        assert 0 <= row.score <= (1 if row.letters else 0)
    assert (rows[-2].score, rows[-2].mixture) == (0, [])
    assert rows[-1].lang_pred == "cc"


def test_tied_languages_resolve_alphabetically_with_half_the_score(spark):
    text = generate_language_text("aa", 50)
    tied_model = fit_language_model(documents(spark, [text, text], lang=["y", "x"]))
    row = identify_languages(documents(spark, [text]), tied_model).first()
    assert (row.lang_pred, row.score) == ("x", 0.5)


def test_filter_returns_matching_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 40) for lang in SYLLABLES)
    texts = [
        generate_language_text("aa", 9),
        generate_language_text("aa", 9),
        generate_language_text("bb", 9),
        mixed_text,
        "ελληνικά γράμματα",
        "12 34",
        None,
    ]
    colliding_columns = dict.fromkeys(["score", "letters", "document"], [0] * 7)
    docs_df = documents(spark, texts, [None, None, 2, 3, 4, 5, 6], **colliding_columns)
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.collect() == docs_df.collect()[:4]
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert (
        filter_by_language(docs_df, model, wanted=["bb"]).collect()
        == docs_df.collect()[2:3]
    )


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = fit_language_model(
        documents(spark, [], lang=pa.array([], pa.string()))
    )
    docs_df = documents(spark, ["some words", "12"])
    assert collect_by_doc_id(identify_languages(docs_df, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_by_doc_id(filter_by_language(docs_df, empty_model), "text") == [
        "some words"
    ]
    assert identify_languages(docs_df.limit(0), empty_model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            documents(spark, ["a", "b", "c"], lang=["x", "y", "z"]), bucket_bits=24
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_corpus_table(corpus_dir, "documents")
    }
    rows = sorted(document_languages(spark, corpus_dir).collect())
    held_out = [row for row in rows if row.held_out]
    assert [row.doc_id for row in held_out] == [
        doc_id for doc_id in sorted(true_labels) if crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)

    corrupted_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), "xx"
    ).otherwise(F.col("lang"))
    docs_df = read_table(spark, corpus_dir, "documents")
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == rows
