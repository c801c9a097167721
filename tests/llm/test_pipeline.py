import pytest

from corpus_pipeline import STAGES, run
from tests.llm.samples import LONG_TEXT, documents, generate_text

# Synthetic benchmark question.
QUESTION = generate_text(20, 11)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_pipeline_outputs_only_clean_documents(spark, folder, library_ids):
    clean = [generate_text(4000, seed) for seed in range(20, 26)]
    unknown_language = ["123 456", None, "ελληνικά γράμματα"]
    duplicates = [clean[0], clean[1].upper(), f"{clean[2]} ka"]
    texts = [
        *clean,
        *unknown_language,
        *duplicates,
        f"{generate_text(50, 30)} {QUESTION.replace(' ', ' no ', 2)}",
    ]
    langs = ["xx"] * len(clean) + [None] * (len(texts) - len(clean))
    documents(spark, texts, lang=langs).write.parquet(f"{folder}/documents.parquet")
    expected = [
        (doc_id, "xx", ids, len(ids), True)
        for doc_id, ids in enumerate(map(library_ids, clean))
    ]
    assert sorted(map(tuple, run(spark, folder).collect())) == expected


@pytest.mark.parametrize(
    "stage, kept",
    list(
        zip(STAGES, [[2, 3, 3, 4], [0, 2, 3, 4], [0, 1, 2, 3, 3], [0, 1, 2, 3, 3, 4]])
    ),
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, stage, kept):
    _, transform = stage
    texts = [None, "", LONG_TEXT, generate_text(9, 1), generate_text(9, 1), QUESTION]
    row_ids = [0, 1, 2, 3, 3, 4]
    conflicting_columns = dict.fromkeys(
        ["score", "mixture", "fingerprint", "key", "leaks", "document", "token_ids"],
        row_ids,
    )
    docs = documents(
        spark,
        texts,
        [0, 1, None, 3, 3, 3],
        lang=[None, "xx", "xx", None, None, "xx"],
        **conflicting_columns,
    )
    result = transform(spark, docs, folder)
    assert sorted(row.key for row in result.select("key").collect()) == kept
    assert stage == STAGES[-1] or result.dtypes == docs.dtypes
    assert transform(spark, docs.limit(0), folder).collect() == []
