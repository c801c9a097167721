"""Sample data and helpers for the corpus tests. All texts here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "Hello, world! It's 2024; we'll see: they're 'quoted' and I'VE shouted.",
    "two  spaces   three \n\n blank lines \n\tindent  ",
    "no\u00a0 break\u3000 wide\u2028 line \x85 next \x1c separator\x00 nul",
    "ÉCOLE Straße İstanbul ıslak \u212aelvin e\u0301 ǅ",
    "日本語の文章。\n次の行 中文，文本 😀👩‍👩‍👧 𝒳",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext",
    "12345 67.89 ٣٤ ½ -- !!! \\ \\\\",
    "a" * 3001,
    "same text",
    "same text",
]


def generate_text(
    n_words: int, seed: int, syllables: str = "ka lo mi ten ur sha bel no pra vi dus e"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Longer than a single batch slice.
LONG_TEXT = (generate_text(40_000, 0) + ".\n") * 16


def documents(spark, texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
                **columns,
            }
        )
    )


def read_corpus_table(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def collect_by_doc_id(df, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).toArrow().to_pylist(), key=_get_doc_id
        )
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_doc_id(row: dict) -> int:
    return row["doc_id"]
