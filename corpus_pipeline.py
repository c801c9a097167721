"""Corpus preprocessing pipeline: language filtering, near-deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet in the cluster's
shared checkpoint directory, so losing an executor requires recomputing at most one stage.

Every stage processes texts of any length without truncation and returns empty output for empty input. The first three
preserve all input columns, regardless of their names. To reduce executor memory usage, each stage lowers the session's
Arrow batch size unless it is already configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweir.llm.batches import configure_arrow_batch_size
from netweir.llm.byte_bpe import encode_and_decode
from netweir.llm.columns import text_or_empty
from netweir.llm.decontamination import drop_contaminated
from netweir.llm.language import fit_language_model, filter_by_language
from netweir.llm.queries import RANKS, read_documents, read_table
from netweir.llm.simhash import drop_near_duplicates
from netweir.llm.vocabularies import resolve_tokenizer_path
from netweir.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the `lang` labels and keep documents written mostly in one or more known languages.

    Null texts and texts without letters are dropped. `lang` is only used for training and may be null; if no document
    is labeled, every text containing a letter is kept. Duplicate rows are kept or dropped together, and retained rows
    are unchanged.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the lowest `doc_id` in each near-duplicate cluster.

    Null and blank texts form a single cluster, duplicate rows collapse to one, and a null `doc_id` sorts last.
    Retained rows are unchanged.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item, allowing edits to up to 20% of the item's words.

    Items shorter than five words require an exact match, and are ignored if they occur in multiple documents and in
    over 1% of this stage's input. Null and empty texts are kept, duplicate rows are kept or dropped together, and
    retained rows are unchanged.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    All rows are kept, null text produces no tokens, and output columns overwrite input columns of the same name.
    """
    configure_arrow_batch_size(spark)
    round_trip = F.col("decoded") == text_or_empty("text").cast("binary")
    encoded_df = encode_and_decode(docs, resolve_tokenizer_path(RANKS))
    result_df = encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trip": round_trip}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
