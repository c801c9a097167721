import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netweir.llm import maxscore
from netweir.llm.maxscore import quantize, top_k
from netweir.llm.queries import nearest_vectors
from netweir.llm.queries_sql import NEAREST_VECTORS_SQL


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def made_up(kind, n_vectors):
    rng = np.random.default_rng(n_vectors)
    matrix = rng.integers(-300, 300, (n_vectors, 24))
    return {
        "dense": matrix,
        "sparse": abs(matrix) * (rng.random(matrix.shape) < 0.15),
        "ties": np.where(
            np.arange(n_vectors)[:, None] % 3 == 0, matrix[0] // 150, matrix // 150
        ),
    }[kind]


def brute_force_top_k(matrix, query, query_id, k):
    ranked = sorted(
        (-score, vec_id)
        for vec_id, score in enumerate((matrix @ query).tolist())
        if vec_id != query_id
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


def build_index(matrix):
    shard = pa.table(
        {
            "vec_id": range(len(matrix)),
            "vector": list(matrix),
            "copies": [1] * len(matrix),
        }
    )
    return maxscore._InvertedIndex(shard)


@pytest.mark.parametrize("kind", ["dense", "sparse", "ties"])
@pytest.mark.parametrize("k", [1, 10, 700])
def test_pruned_search_matches_brute_force(monkeypatch, kind, k):
    monkeypatch.setattr(maxscore, "_FIRST_WINDOW", 4)
    monkeypatch.setattr(maxscore, "_WINDOW_GROWTH", 2)
    matrix = made_up(kind, 600)
    index = build_index(matrix)
    for query_id, query in enumerate(
        [*matrix[:15], *-matrix[:15], 0 * matrix[0], 0 * matrix[0] - 1]
    ):
        assert list(zip(*index.search(query, query_id, k))) == brute_force_top_k(
            matrix, query, query_id, k
        )


def test_skips_postings_of_non_essential_terms(monkeypatch):
    matrix = np.ones((5000, 2), np.int64)
    matrix[:, 0] = np.where(np.arange(5000) < 10, 100, 0)
    index, calls = build_index(matrix), []
    original_postings = index._postings
    monkeypatch.setattr(
        index, "_postings", lambda *args: calls.append(args) or original_postings(*args)
    )
    assert index.search(np.array([1, 1]), -1, 10)[0].tolist() == list(range(10))
    assert {window for _, window in calls} == {0}


@pytest.mark.parametrize("kind, cell_components", [("dense", 40_000), ("ties", 500)])
def test_shards_and_blocks_merge_to_the_exact_result(spark, kind, cell_components):
    matrix = made_up(kind, 3000)
    corpus_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "vector": list(matrix)})
    )
    top_k_df = top_k(corpus_df, corpus_df.filter("vec_id % 50 = 0"), 5, cell_components)
    assert sorted(map(tuple, top_k_df.collect())) == [
        (query_id, rank, *hit)
        for query_id in range(0, len(matrix), 50)
        for rank, hit in enumerate(
            brute_force_top_k(matrix, matrix[query_id], query_id, 5), 1
        )
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (1, [9, 9]),
        (2, [1]),
        (2, [1]),
        (3, []),
        (4, [-1, 0, 5]),
        (5, [2**30] + [0] * 50_000),
    ]
    rows += [(None, [9, 9]), (6, None), (7, [9, None]), (8, [2**40, 0])]
    corpus_df = make_vectors_df(spark, rows).withColumns(
        dict.fromkeys(["score", "rank", "shard", "copies"], F.lit("x"))
    )
    queries_df = make_vectors_df(
        spark, [(1, [2, 1]), (1, [2, 1]), (6, None), (None, [1])]
    )
    expected = [
        (1, 1, 8, 2**41),
        (1, 2, 5, 2**31),
        (1, 3, 2, 2),
        (1, 4, 2, 2),
        (1, 5, 3, 0),
        (1, 6, 4, -2),
    ]
    assert sorted(map(tuple, top_k(corpus_df, queries_df).collect())) == expected
    assert (
        top_k(corpus_df.limit(0), queries_df).collect()
        == top_k(corpus_df, queries_df.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize(
    "wide_rows, wide_query", [(True, False), (False, True), (True, True)]
)
def test_pruning_is_exact_beyond_int64_range(monkeypatch, wide_rows, wide_query):
    monkeypatch.setattr(maxscore, "_FIRST_WINDOW", 4)
    monkeypatch.setattr(maxscore, "_WINDOW_GROWTH", 2)
    base_matrix = made_up("dense", 200)
    matrix = base_matrix * 2**54 + 1 if wide_rows else base_matrix
    index = maxscore._InvertedIndex(
        pa.table({"vec_id": range(200), "vector": list(matrix), "copies": [1] * 200}),
        wide_rows,
    )
    for query_id, query in enumerate(
        base_matrix[:10].astype(object) * 2**70 + 1 if wide_query else base_matrix[:10]
    ):
        assert list(zip(*index.search(query, query_id, 5))) == brute_force_top_k(
            matrix.astype(object), query, query_id, 5
        )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    corpus_df = make_vectors_df(
        spark,
        [(1, [-(2**62), 0]), (2, [2**62 + 1, -(2**62)]), (3, [2, 1]), (4, [-(2**23)])],
    )
    queries_df = make_vectors_df(spark, [(0, [2**40, 2**40])])
    assert sorted(top_k(corpus_df, queries_df, 3).collect()) == [
        (0, 1, 3, 3 * 2**40),
        (0, 2, 2, 2**40),
        (0, 3, 4, -(2**63)),
    ]
    with pytest.raises(Exception, match="vector 1 for query 0 does not fit a long"):
        top_k(corpus_df, queries_df, 4).collect()
    with pytest.raises(Exception, match="vector 1 for query 0 does not fit a long"):
        top_k(corpus_df, make_vectors_df(spark, [(0, [-2])]), 1).select(
            "vec_id"
        ).collect()


def test_search_includes_all_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (100, [2.0**22, 0.0]),
        (1, [0.5, 1e30]),
        (2, [9.0, float("inf")]),
        (3, [float("nan")]),
    ]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [
        (0, 1, 100, 2**42),
        (0, 2, 1, 2**19),
        (100, 1, 0, 2**42),
        (100, 2, 1, 2**41),
    ]
    assert sorted(nearest_vectors(spark, str(tmp_path)).collect()) == expected


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.0001, None, float("nan"), float("-inf"), 1e30],)], "x array<float>"
    )
    assert df.select(quantize(F.col("x"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
    )
    actual_df = nearest_vectors(spark, corpus_dir)
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        connection.execute(NEAREST_VECTORS_SQL).fetchall()
    )
