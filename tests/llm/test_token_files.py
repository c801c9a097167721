import struct
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from netweir.llm import varbyte
from netweir.llm.queries import TOKENIZER, stored_tokens
from netweir.llm.token_files import read_token_files, write_token_files
from netweir.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, documents, read_corpus_table


def stored(spark, path):
    return read_token_files(spark, path).toArrow().sort_by("start").to_pydict()


@for_all(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_varbyte_round_trip(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values
    assert len(data) == sum(max(1, (value.bit_length() + 7) // 8) for value in values)


def test_varbyte_separates_control_and_data_bytes():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control, data) == (bytes([0b11100100, 0]), bytes(range(1, 12)))


def test_edge_case_and_long_texts_round_trip_in_id_order(spark, tmp_path, library_ids):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    doc_ids = [2**62 - index * 2**59 for index in range(len(texts))]
    docs = documents(
        spark, texts, doc_ids, key=[0] * len(texts), start=["x"] * len(texts)
    )
    manifest = write_token_files(
        docs, tmp_path, resolve_tokenizer_path(TOKENIZER), end_id=2, files=3
    )
    expected = [[*library_ids(text), 2] for text in reversed(texts)]
    offsets = list(accumulate(map(len, expected), initial=0))[:-1]
    assert stored(spark, tmp_path) == {
        "doc_id": doc_ids[::-1],
        "start": offsets,
        "token_ids": expected,
    }
    token_counts = Counter(token for ids in expected for token in ids)
    assert manifest["ids_by_rank"] == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert len(manifest["files"]) == 3
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.svb"))
        < 1.5 * token_counts.total()
    )


def test_stores_rows_with_duplicate_and_null_ids(spark, tmp_path):
    write_token_files(
        documents(spark, ["a", "b", "b", "c"], [None, 5, 5, 1]),
        tmp_path,
        resolve_tokenizer_path(TOKENIZER),
        9,
    )
    ids = [[66, 9], [65, 9], [65, 9], [64, 9]]
    assert stored(spark, tmp_path) == {
        "doc_id": [1, 5, 5, None],
        "start": [0, 2, 4, 6],
        "token_ids": ids,
    }


def test_empty_corpus_writes_no_token_files_and_overwrite_fails(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), tmp_path, resolve_tokenizer_path(TOKENIZER), 2
        )["files"]
        == []
    )
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), tmp_path, resolve_tokenizer_path(TOKENIZER), 2
        )


def test_cross_word_tokenizer_encodes_unsplit_texts(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_files(documents(spark, EDGE_CASE_TEXTS), tmp_path, path, 70_000)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert stored(spark, tmp_path)["token_ids"] == [
        [*encoding.ids, 70_000] for encoding in encodings
    ]


def test_reader_ignores_orphan_files_and_detects_truncation(spark, tmp_path):
    write_token_files(
        documents(spark, ["a b"]), tmp_path, resolve_tokenizer_path(TOKENIZER), 2
    )
    (token_file,) = tmp_path.glob("*.svb")
    (tmp_path / "part-00000000-999999.svb").write_bytes(token_file.read_bytes()[:-1])
    assert stored(spark, tmp_path)["doc_id"] == [0]
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, tmp_path).collect()


def test_stored_tokens(spark, corpus_dir, library_ids):
    expected, offset = [], 0
    for doc in sorted(
        read_corpus_table(corpus_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*library_ids(doc["text"]), 2]
        expected.append(
            (doc["doc_id"], offset, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, corpus_dir).collect())) == expected
