import random
import re
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from netweir.llm import simhash
from netweir.llm.queries import near_duplicate_groups
from netweir.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    group_by_simhash,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_table,
    generate_text,
)


def plain_fingerprint(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
            )
        )
    )


def reference_groups(doc_ids, texts, max_distance=2):
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = list(doc_ids)
    pairs = brute_force_close_pairs(fingerprints, max_distance)
    while any(component_ids[a] != component_ids[b] for a, b in pairs):
        for a, b in pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(zip(doc_ids, fingerprints, component_ids))


def make_skewed_fingerprints():
    """Generate a dense cluster of fingerprints, many that share their low bits, and uniformly random ones."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [
        reduce(
            xor, (1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))), centre
        )
        for _ in range(900)
    ]
    shared_low_bits = [rng.getrandbits(12) << 52 | 77 for _ in range(500)]
    values = {
        *cluster,
        *shared_low_bits,
        *(rng.getrandbits(64) for _ in range(300)),
        0,
        1 << 63,
        2**64 - 1,
        2**63 - 1,
    }
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprint_matches_reference(width):
    for text in [*EDGE_CASE_TEXTS, "a tie of four", generate_text(70_000, 1)]:
        assert fingerprint((text or "").encode(), width) % 2**64 == plain_fingerprint(
            text, width
        )


@pytest.mark.parametrize(
    "max_distance, probes_per_bucket",
    [(0, 512), (1, 16), (2, 16), (2, 10**6), (3, 256), (4, 256)],
)
def test_finds_all_near_duplicate_pairs_without_join_key_skew(
    spark, monkeypatch, max_distance, probes_per_bucket
):
    values = make_skewed_fingerprints()
    original_verified = simhash._verified
    max_bucket_sizes = []

    def verified_spy(entries, probes, distance):
        max_bucket_sizes.append(
            entries.groupBy("mask", "bits").count().agg({"count": "max"}).first()[0]
            or 0
        )
        return original_verified(entries, probes, distance)

    monkeypatch.setattr(simhash, "_verified", verified_spy)
    actual = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": values})),
        max_distance,
        probes_per_bucket,
    )
    expected = {
        frozenset((values[a], values[b]))
        for a, b in brute_force_close_pairs(values, max_distance)
    }
    assert set(map(frozenset, zip(*actual.toArrow().to_pydict().values()))) == expected
    assert max(max_bucket_sizes) <= probes_per_bucket


def test_groups_include_transitive_matches(spark):
    words = generate_text(1500, 2).split()
    sliding_windows = [
        " ".join(words[offset : offset + 1200]) for offset in range(0, 240, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:900_000],
        *sliding_windows,
        *[generate_text(30, 3)] * 70,
    ]
    doc_ids = random.Random(4).sample(range(-500, 500), len(texts))
    groups = group_by_simhash(documents(spark, texts, doc_ids)).collect()
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == reference_groups(doc_ids, texts)
    fingerprints = {doc_id: value for doc_id, value, _ in actual}
    assert any(
        (value ^ fingerprints[component_id]).bit_count() > 2
        for _, value, component_id in actual
    )


def test_handles_duplicate_ids_null_ids_and_column_name_conflicts(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (7, "d e f"),
        (9, "D  E F"),
        (None, "d e f"),
        (None, "g h i"),
    ]
    doc_ids, texts = zip(*rows, (3, None), (2, ""))
    docs = documents(
        spark,
        texts,
        doc_ids,
        **dict.fromkeys(["key", "leader", "fingerprint", "salt"], ["x"] * 8),
    )
    groups = [
        (row.doc_id, row.component_id) for row in group_by_simhash(docs).collect()
    ]
    assert sorted(groups, key=str) == [
        (2, 2),
        (3, 2),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 7),
        (None, 7),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, ""), (7, "a b c"), (7, "d e f"), (None, "g h i")]
    assert sorted(map(tuple, deduplicated.collect()), key=str) == [
        (*row, "x", "x", "x", "x") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups(spark, corpus_dir):
    docs = read_corpus_table(corpus_dir, "documents")
    expected = reference_groups(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    actual = near_duplicate_groups(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
