from base64 import b64encode
from hashlib import sha256

import pytest
import tiktoken

from netweir.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    build_sentencepiece_model,
)
from netweir.llm.queries import RANKS, bpe_round_trip
from netweir.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_corpus_table,
    get_executed_plan,
)


def make_tiktoken_encoder(path):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    path = resolve_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 20_000, "▁ <unk> <s> </s> Āā"]
    result = (
        decode_ids(encode_texts(documents(spark, texts), path), path)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == list(
        map(make_tiktoken_encoder(path), texts)
    )
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_splitting_matches_tiktoken_for_recent_unicode_letters_and_digits(spark):
    code_points = [
        0x088F,
        0x1C89,
        0xA7CE,
        0x105C0,
        0x10940,
        0x10D40,
        0x11DE0,
        0x2EBF0,
        0x323B0,
    ]
    path = resolve_tokenizer_path(RANKS)
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert collect_by_doc_id(
        encode_texts(documents(spark, texts), path), "token_ids"
    ) == list(map(make_tiktoken_encoder(path), texts))


def test_vocabulary_allows_rank_gaps_and_tokens_unreachable_by_merges(spark, tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 300}
    path = tmp_path / "made-up.tiktoken"
    path.write_text(
        "".join(
            f"{b64encode(token).decode()} {rank}\n" for token, rank in ranks.items()
        )
    )
    texts = ["xyz", "xyzab xyz"]
    assert collect_by_doc_id(
        encode_texts(documents(spark, texts), path), "token_ids"
    ) == list(map(make_tiktoken_encoder(path), texts))
    with pytest.raises(ValueError, match="256 bytes"):
        build_sentencepiece_model({b"a": 0})


def test_invalid_ids_decode_to_replacement_characters(spark):
    df = spark.createDataFrame(
        enumerate([None, [], [64, None, -5, 10**6, 65]]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_doc_id(
        decode_ids(df, resolve_tokenizer_path(RANKS)), "decoded"
    ) == [b"", b"", "a\ufffd\ufffd\ufffdb".encode()]


def test_rows_and_columns_pass_through_without_a_shuffle(spark):
    path = resolve_tokenizer_path(RANKS)
    docs_df = documents(
        spark,
        ["a", "a"],
        [None, None],
        token_ids=["x"] * 2,
        decoded=[1] * 2,
        extra=[7] * 2,
    )
    decoded_df = decode_ids(encode_texts(docs_df, path), path)
    assert [tuple(row) for row in decoded_df.collect()] == [
        (None, "a", [64], b"a", 7)
    ] * 2
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert decode_ids(encode_texts(docs_df.limit(0), path), path).collect() == []


def test_bpe_round_trip(spark, corpus_dir):
    encode = make_tiktoken_encoder(resolve_tokenizer_path(RANKS))

    def build_expected_row(doc):
        ids = encode(doc["text"])
        serialized_ids = " ".join(map(str, ids))
        return (
            doc["doc_id"],
            len(ids),
            sha256(serialized_ids.encode()).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )

    actual = bpe_round_trip(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(build_expected_row, read_corpus_table(corpus_dir, "documents"))
    )
