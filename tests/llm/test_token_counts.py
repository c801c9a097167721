import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import BPE

from netweir.llm.queries import TOKENIZER, document_lengths
from netweir.llm.token_counts import count_merges, count_tokens
from netweir.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_table,
    get_executed_plan,
)

MERGES = [
    ("a", "a"),
    ("b", "a"),
    ("aa", "b"),
    ("a", "b"),
    ("aa", "aa"),
    ("ab", "ba"),
    ("b", "b"),
    ("aa", "a"),
]


@settings(max_examples=300, deadline=None)
@for_all(st.text("ab", max_size=40))
def test_merge_count_matches_library_on_overlapping_pairs(word):
    model = BPE(
        {
            token: token_id
            for token_id, token in enumerate(["a", "b", *map("".join, MERGES)])
        },
        MERGES,
    )
    assert len(word) - count_merges(
        word, {pair: rank for rank, pair in enumerate(MERGES)}
    ) == len(model.tokenize(word))


def test_token_counts_match_library_on_edge_case_and_long_texts(spark, library_ids):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 100_000]
    result = count_tokens(documents(spark, texts), resolve_tokenizer_path(TOKENIZER))
    actual = [
        (row.n_bytes, row.n_tokens) for row in sorted(result.drop("text").collect())
    ]
    assert actual == [
        (len((text or "").encode()), len(library_ids(text))) for text in texts
    ]


def test_preserves_rows_and_columns_without_shuffle(spark):
    docs = documents(
        spark, ["a b", "a b", "c"], [1, 1, None], n_tokens=["x"] * 3, **{"a.b": [7] * 3}
    )
    result = count_tokens(docs, resolve_tokenizer_path(TOKENIZER))
    assert result.columns == ["doc_id", "text", "n_tokens", "a.b", "n_bytes"]
    assert [tuple(row) for row in result.collect()] == [
        (1, "a b", 2, 7, 3),
        (1, "a b", 2, 7, 3),
        (None, "c", 1, 7, 1),
    ]
    plan = get_executed_plan(result.filter("n_tokens > 1"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert (
        count_tokens(docs.limit(0), resolve_tokenizer_path(TOKENIZER)).collect() == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.lit(b"a\xff b").cast("string").alias("text"))
    assert count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER)
    ).first().n_tokens == len(library_ids("a\ufffd b"))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_document_lengths(spark, corpus_dir, library_ids):
    counts = [
        (doc, len(library_ids(doc["text"])))
        for doc in read_corpus_table(corpus_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc, count in counts
    ]
    assert sorted(map(tuple, document_lengths(spark, corpus_dir).collect())) == sorted(
        expected
    )
