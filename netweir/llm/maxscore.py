"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

A vector's non-zero components are its terms, and weights may be negative. The corpus is partitioned into shards and
the queries into blocks, both of bounded size. Each (shard, block) pair is processed in one task, which indexes the
shard and keeps k results per query; the partial results are then merged. Nothing is broadcast, so the query set can
be as large as the corpus.

A vector is "wide" if its norm is large enough that its scores could overflow a long. Wide vectors use the same
algorithm with Python's arbitrary-precision integers.
"""

from itertools import accumulate, pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from netweir.llm.batches import sizes_to_offsets
from netweir.session import run_concurrently
from netweir.sources.scratch import materialize

# Target average number of vector components per corpus shard and per query block.
CELL_COMPONENTS = 1 << 21
# Below this squared norm, neither an inner product nor any of its partial sums can overflow a long.
_MOST_SQUARED_LENGTH = 2.0**62
_FIRST_WINDOW, _WINDOW_GROWTH = 1024, 32
_LONG = np.iinfo(np.int64)
# `overflow` is 1 for a score above the range of a long and -1 for one below it; `score` is then clamped to that range.
_FOUND = ["query_id", "query_hash", "vec_id", "copies", "score", "overflow"]


def quantize(vector: Column, scale: int, as_doubles: bool = False) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, non-finite or overflows the output type.

    The output type is long, or double if `as_doubles` is set. A double holds the exact result for every finite float.
    """

    def safe_floor(x: Column) -> Column:
        floored = F.when(F.abs(x) < 2.0**63, F.floor(x))
        return floored.when(F.abs(x) < inf, x) if as_doubles else floored

    return F.transform(
        F.transform(vector, lambda x: x.cast("double") * scale), safe_floor
    )


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    cell_components: int = CELL_COMPONENTS,
) -> DataFrame:
    """Return up to k highest-scoring vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `vector`, an array of integer values that may be stored as doubles; other columns are
    ignored. Rows with the query's own id are excluded, and ties are broken by the smaller id. `cell_components` affects
    only the execution plan. Scores are exact for components of any magnitude, and the job fails only if a score in the
    final result overflows a long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Missing components are treated
    as 0, so an empty vector scores 0. Duplicate corpus rows are separate candidates. Duplicate queries are searched
    once, while different queries sharing an id are searched separately. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    (corpus, corpus_size), (queries, queries_size) = run_concurrently(
        spark,
        [lambda: _deduplicate_vectors(corpus), lambda: _deduplicate_vectors(queries)],
    )
    n_shards = max(ceil(corpus_size / cell_components), 1)
    n_blocks = max(
        ceil(queries_size / cell_components),
        ceil(spark.sparkContext.defaultParallelism / n_shards),
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        wide_flags = shard["wide"].unique().to_pylist()
        results = [np.zeros((len(_FOUND), 0), np.int64)]
        indexes = [
            _InvertedIndex(
                shard.filter(pc.equal(shard["wide"], wide)).sort_by("vec_id"), wide
            )
            for wide in wide_flags
        ]
        weights, offsets = _flatten_vectors(block)
        query_rows = zip(
            *(block[name].to_numpy() for name in ("vec_id", "row_hash", "wide")),
            pairwise(offsets),
        )
        for query_id, query_hash, wide, (start, stop) in query_rows:
            query = _to_integer_array(weights[start:stop], wide)
            for index in indexes:
                rows, scores = index.search(query, query_id, k)
                hits = index.ids[rows], index.copies[rows], *_clamp_to_long(scores)
                results.append(np.broadcast_arrays(query_id, query_hash, *hits))
        return pa.table(list(np.hstack(results)), _FOUND)

    cells = _replicate_to_grid(corpus, "shard", n_shards, "block", n_blocks).cogroup(
        _replicate_to_grid(queries, "block", n_blocks, "shard", n_shards)
    )
    candidates = cells.applyInArrow(
        search, ", ".join(f"{name} long" for name in _FOUND)
    )
    exploded = candidates.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), F.desc("overflow"), "vec_id"
    )
    ranked = exploded.withColumn("rank", F.row_number().over(rank_window))
    is_top_k = F.col("rank") <= k
    error_message = F.format_string(
        "the score of vector %d for query %d does not fit a long", "vec_id", "query_id"
    )
    overflow_check = F.when(
        is_top_k & (F.col("overflow") != 0), F.raise_error(error_message)
    ).otherwise(True)
    return ranked.filter(is_top_k & overflow_check).select(
        "query_id", "rank", "vec_id", "score"
    )


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct valid rows and their total size. Duplicates become a `copies` count to avoid hash skew."""
    element_type = (
        "double"
        if isinstance(
            rows.schema["vector"].dataType.elementType, DoubleType | FloatType
        )
        else "long"
    )
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    valid = rows.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < inf)
    )
    counted = valid.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
    distinct = materialize(
        counted.withColumn("wide", squared_norm >= _MOST_SQUARED_LENGTH)
    )
    (size,) = distinct.agg(F.sum(F.size("vector") + 1)).first()
    return distinct.withColumn("row_hash", F.xxhash64("vec_id", "vector")), size or 0


def _replicate_to_grid(
    rows: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition rows along `partition_col`, replicate them along `replica_col`, and group by grid cell."""
    partition_id = F.pmod("row_hash", F.lit(n_partitions)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return (
        rows.withColumn(partition_col, partition_id)
        .withColumn(replica_col, replica_id)
        .groupBy("shard", "block")
    )


def _flatten_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    return vectors.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(vectors).to_numpy()
    )


def _to_integer_array(weights: np.ndarray, wide: bool) -> np.ndarray:
    """Convert integer-valued weights to int64 or, if `wide`, to Python integers, which cannot overflow."""
    return (
        np.frompyfunc(int, 1, 1)(weights)
        if wide
        else weights.astype(np.int64, copy=False)
    )


def _clamp_to_long(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray | int]:
    """Return the scores clamped to the range of a long, and the sign of any overflow."""
    if scores.dtype == np.int64:
        return scores, 0
    clamped = scores.clip(_LONG.min, _LONG.max)
    return clamped.astype(np.int64), np.sign(scores - clamped).astype(np.int64)


class _InvertedIndex:
    """Posting lists for either the wide or the non-wide rows of a shard. Rows are numbered in id order."""

    def __init__(self, shard: pa.Table, wide: bool = False):
        self.ids = shard["vec_id"].to_numpy()
        self.copies = shard["copies"].to_numpy()
        weights, offsets = _flatten_vectors(shard)
        nonzero_indices = np.flatnonzero(weights)
        rows = np.repeat(np.arange(len(shard)), np.diff(offsets))[nonzero_indices]
        terms = nonzero_indices - offsets[rows]
        term_order = np.argsort(
            terms.astype(np.min_scalar_type(terms.max(initial=0))), kind="stable"
        )
        self._rows = rows[term_order]
        self._weights = _to_integer_array(weights[nonzero_indices[term_order]], wide)
        # Search rows in growing windows, so the small first window sets a pruning threshold for the larger ones.
        self._edges = [0]
        while self._edges[-1] < len(shard):
            self._edges.append(
                min(max(self._edges[-1] * _WINDOW_GROWTH, _FIRST_WINDOW), len(shard))
            )
        term_spans = [
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(np.bincount(terms)))
        ]
        self._cuts = [
            (span.start + np.searchsorted(self._rows[span], self._edges)).tolist()
            for span in term_spans
        ]
        self._least = np.array(
            [self._weights[span].min(initial=0) for span in term_spans],
            self._weights.dtype,
        )
        self._most = np.array(
            [self._weights[span].max(initial=0) for span in term_spans],
            self._weights.dtype,
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k rows and scores, excluding `query_id`. Scores are Python integers if either side is wide."""
        dtype = np.result_type(query, self._weights)
        terms = np.flatnonzero(query[: len(self._cuts)])
        upper_bounds = np.maximum(
            query[terms] * self._least[terms], query[terms] * self._most[terms]
        )
        terms = terms[np.argsort(upper_bounds)]
        weighted = list(zip(terms.tolist(), query[terms].tolist()))
        # prefix_bounds[n] is the maximum total score contribution of the n terms with the lowest upper bounds.
        prefix_bounds = list(accumulate(sorted(upper_bounds.tolist()), initial=0))
        best_rows = np.zeros(0, np.int64)
        best_scores = np.zeros(0, dtype)
        for window in range(len(self._edges) - 1):
            threshold = int(best_scores[-1]) if len(best_scores) == k else -inf
            rows, scores = self._rows_above(
                threshold, window, weighted, prefix_bounds, dtype
            )
            is_candidate = self.ids[rows] != query_id
            rows = np.append(best_rows, rows[is_candidate])
            scores = np.append(best_scores, scores[is_candidate])
            best_indices = np.argsort(-scores, kind="stable")[:k]
            best_rows = rows[best_indices]
            best_scores = scores[best_indices]
        return best_rows, best_scores

    def _rows_above(
        self,
        threshold: int | float,
        window: int,
        weighted: list[tuple[int, int]],
        prefix_bounds: list[int],
        dtype: np.dtype,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's rows and scores above `threshold`. Ties are excluded because an earlier row would win.

        Terms with the lowest upper bounds are non-essential if together they cannot exceed the threshold. Essential
        posting lists are fully traversed. Non-essential lists are only probed, in descending order of upper bound,
        for rows that can still exceed the threshold.
        """
        n_nonessential = sum(bound <= threshold for bound in prefix_bounds[1:])
        partial_scores = np.zeros(self._edges[window + 1], dtype)
        for term, query_weight in weighted[n_nonessential:]:
            posting_rows, weights = self._postings(term, window)
            np.add.at(
                partial_scores,
                posting_rows,
                query_weight * weights.astype(dtype, copy=False),
            )
        rows = self._edges[window] + np.flatnonzero(
            partial_scores[self._edges[window] :]
            > threshold - prefix_bounds[n_nonessential]
        )
        scores = partial_scores[rows]
        while n_nonessential and len(rows):
            n_nonessential -= 1
            term, query_weight = weighted[n_nonessential]
            posting_rows, weights = self._postings(term, window)
            if len(posting_rows):
                positions = posting_rows[:-1].searchsorted(rows)
                scores += (
                    query_weight
                    * weights[positions].astype(dtype, copy=False)
                    * (posting_rows[positions] == rows)
                )
            competitive = np.flatnonzero(
                scores > threshold - prefix_bounds[n_nonessential]
            )
            rows = rows[competitive]
            scores = scores[competitive]
        return rows, scores

    def _postings(self, term: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        start, stop = self._cuts[term][window : window + 2]
        return self._rows[start:stop], self._weights[start:stop]
