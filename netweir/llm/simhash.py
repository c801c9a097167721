"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are deduplicated before comparison. The 64 bits are split into two equal segments, each the key of a hash
table. Two similar fingerprints are within half their Hamming distance in at least one segment, so probing a small
Hamming ball around each segment finds all neighbours. Skewed buckets, which receive too many probes, are recursively
re-indexed on the bits outside their key before being joined. This bounds the number of rows per join key without
missing any pair.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from netweir.llm.batches import apply_in_slices
from netweir.llm.columns import (
    nested_lit,
    document_key,
    text_or_empty,
    temp_column_name,
)
from netweir.operators.graphs import connected_components
from netweir.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PROBES_PER_BUCKET = 512
_SEED = 42
# Long texts are hashed in chunks that end on word boundaries.
_STRETCH = re.compile(rb"(?s).{1,250000}\S*")
_SALTS = 1024
_BUCKET = ["mask", "bits"]
_STEPS_TYPE = "map<string, array<struct<finer: long, flips: long>>>"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half the shingles, including duplicates. Text with too few words forms one shingle; text with none hashes to 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    probes_per_bucket: int = PROBES_PER_BUCKET,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `fingerprint`, `component_id`, `key` and `leader` for each document.

    Fingerprints that differ in at most `max_distance` bits are connected. `component_id` is the minimum `doc_id` in
    the document's connected component. `key` is the document's `document_key`, and `leader` is the minimum key in its
    group. `probes_per_bucket` affects only the execution plan.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long text is never truncated. Duplicate
    rows are all returned, and sharing a `doc_id` does not connect documents. Rows with a null `doc_id` are included,
    but `component_id` is null only if the group has no other id. Empty input gives empty output. Columns other than
    `doc_id` and `text` are ignored.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be at least 1 and max_distance at least 0")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = apply_in_slices(
        compute_fingerprints, text_or_empty("text"), "long"
    )
    members = materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    fingerprint_groups = materialize(_get_group_leaders(members, "fingerprint"))
    edges = find_near_duplicate_pairs(
        fingerprint_groups, max_distance, probes_per_bucket
    )
    components = connected_components(edges, []).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes = materialize(
        components.join(
            fingerprint_groups.select("fingerprint", F.col("leader").alias("key")),
            "fingerprint",
        )
    )
    merged = _join_group_leaders(
        nodes, _get_group_leaders(nodes, "component"), "component"
    )
    leaders = fingerprint_groups.join(
        merged.select("fingerprint", F.col("leader").alias("merged")),
        "fingerprint",
        "left",
    )
    leaders = leaders.select(
        "fingerprint", "salts", F.coalesce("merged", "leader").alias("leader")
    )
    return _join_group_leaders(members, leaders, "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "key",
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum `doc_id` from each `group_by_simhash` group, preserving all columns.

    Ties are broken by text hash, then arbitrarily. Only the keys of rows to drop are joined back, so the documents
    are shuffled at most once unless a retained row has duplicates.
    """
    key_col = temp_column_name()
    groups = group_by_simhash(docs, shingle_words, max_distance).groupBy(
        F.col("key").alias(key_col)
    )
    key_stats = groups.agg(
        F.count("*").alias("rows"),
        F.bool_or(F.col("key") == F.col("leader")).alias("leads"),
    )
    duplicate_keys = materialize(
        key_stats.filter(~F.col("leads") | (F.col("rows") > 1))
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    duplicate_leaders = duplicate_keys.filter("leads")
    deduplicated = keyed_docs.join(duplicate_keys, key_col, "left_anti")
    if not duplicate_leaders.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_leaders, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    probes_per_bucket: int = PROBES_PER_BUCKET,
) -> DataFrame:
    """Return each pair `a`, `b` within `max_distance` bits at least once. `fingerprint` values must be distinct."""
    entries = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    probes = entries.withColumn("target", F.col("fingerprint"))
    masks, pair_dfs = [0], []
    while True:
        entries, probes, masks = _split_tables(entries, probes, masks, max_distance)
        # With so few unmasked bits left, a bucket cannot hold many distinct fingerprints.
        if 2 ** (64 - masks[0].bit_count()) <= max(probes_per_bucket, 2):
            break
        probe_counts = probes.groupBy(*_BUCKET).count()
        skewed_buckets = materialize(
            probe_counts.filter(F.col("count") > probes_per_bucket).select(*_BUCKET)
        )
        if skewed_buckets.isEmpty():
            break
        unskewed_dfs = (
            df.join(skewed_buckets, _BUCKET, "left_anti") for df in (entries, probes)
        )
        pair_dfs.append(_verified(*unskewed_dfs, max_distance))
        entries, probes = (
            materialize(df.join(skewed_buckets, _BUCKET, "left_semi"))
            for df in (entries, probes)
        )
    return reduce(DataFrame.union, pair_dfs, _verified(entries, probes, max_distance))


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text, one chunk at a time."""
    overlap, is_short = [], True
    for chunk in _STRETCH.finditer(text):
        words = overlap + chunk[0].lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        overlap = words[max(len(words) - width + 1, 0) :]
        is_short = is_short and len(words) < width
    if is_short and overlap:
        yield [b" ".join(overlap)]


def _split_tables(
    entries: DataFrame, probes: DataFrame, masks: list[int], max_distance: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Split each hash table, identified by its key `mask`, into two that each add half the unmasked bits to the key.

    A probe looks up its `target`: its own fingerprint with the bit flips made so far applied.
    """
    splits = {
        mask: [(mask | sum(half), half) for half in _split_unmasked_bits(mask)]
        for mask in masks
    }
    child_masks = {
        _to_signed_long(mask): [_to_signed_long(child_mask) for child_mask, _ in halves]
        for mask, halves in splits.items()
    }
    # If d bits may still differ, the first half has at most d // 2 of them or the second at most (d - 1) // 2.
    steps = {
        f"{_to_signed_long(mask)} {n_flipped}": [
            {"finer": _to_signed_long(child_mask), "flips": _to_signed_long(flips)}
            for half_index, (child_mask, half) in enumerate(halves)
            for flips in _iter_hamming_ball(
                half, (max_distance - n_flipped - half_index) // 2
            )
        ]
        for mask, halves in splits.items()
        for n_flipped in range(max_distance + 1 if mask else 1)
    }
    source = F.col("fingerprint")
    new_mask = F.col("finer")
    target = F.col("target")
    entry_masks = nested_lit(child_masks, "map<string, array<long>>")[
        F.col("mask").cast("string")
    ]
    probe_steps = nested_lit(steps, _STEPS_TYPE)[
        F.concat_ws(" ", "mask", _hamming_distance(source, target))
    ]
    new_target = target.bitwiseXOR(F.col("flips"))
    entries = entries.withColumn("finer", F.explode(entry_masks))
    # Both fingerprints of a pair probe the same buckets until they first differ, so only the larger needs to continue.
    probes = probes.select("*", F.inline(probe_steps)).filter(
        (target != source) | (new_target <= source)
    )
    return (
        entries.select(
            new_mask.alias("mask"), source.bitwiseAND(new_mask).alias("bits"), source
        ),
        probes.select(
            new_mask.alias("mask"),
            new_target.bitwiseAND(new_mask).alias("bits"),
            source,
            new_target.alias("target"),
        ),
        [child_mask for halves in splits.values() for child_mask, _ in halves],
    )


def _verified(entries: DataFrame, probes: DataFrame, max_distance: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    build_side = entries.withColumnRenamed("fingerprint", "b").hint("shuffle_hash")
    candidates = probes.withColumnRenamed("fingerprint", "a").join(build_side, _BUCKET)
    return candidates.filter(
        ((F.col("target") != a) | (b < a)) & (_hamming_distance(a, b) <= max_distance)
    ).select(a, b)


def _split_unmasked_bits(mask: int) -> tuple[list[int], list[int]]:
    bits = [1 << position for position in range(64) if not mask >> position & 1]
    return bits[: len(bits) // 2], bits[len(bits) // 2 :]


def _iter_hamming_ball(bits: list[int], radius: int) -> Iterator[int]:
    return (
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    )


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _hamming_distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _salt() -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(_SALTS)).cast("int")


def _get_group_leaders(members: DataFrame, group_col: str) -> DataFrame:
    """Return each group's minimum key as `leader`, along with its members' distinct salts."""
    return members.groupBy(group_col).agg(
        F.min("key").alias("leader"), F.collect_set(_salt()).alias("salts")
    )


def _join_group_leaders(
    members: DataFrame, leaders: DataFrame, group_col: str
) -> DataFrame:
    """Join members to their group's leader, salting to avoid skew. Leaders are replicated only for salts in use."""
    salted = leaders.select(group_col, "leader", F.explode("salts").alias("salt"))
    return members.withColumn("salt", _salt()).join(salted, [group_col, "salt"])
