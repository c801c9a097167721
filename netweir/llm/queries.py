"""Queries that apply each operator to a full table in a corpus directory and return easily audited results.

The directory contains `documents`, `benchmark`, `pages` and `embeddings` as `<name>.parquet`. Tokenizer files are
loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netweir.llm import url_filter
from netweir.llm.byte_bpe import encode_and_decode
from netweir.llm.columns import text_or_empty
from netweir.llm.decontamination import find_leaks
from netweir.llm.language import fit_language_model, identify_languages
from netweir.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from netweir.llm.licenses import scan_licenses
from netweir.llm.maxscore import quantize, top_k
from netweir.llm.simhash import group_by_simhash
from netweir.llm.token_counts import count_tokens
from netweir.llm.token_files import read_token_files, write_token_files
from netweir.llm.url_filter import ALLOW, BLOCK, UrlRule
from netweir.llm.vocabularies import resolve_tokenizer_path
from netweir.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 1024
_SMALL_TABLE_BYTES = 256 * 1024 * 1024
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is small and has too few files to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _SMALL_TABLE_BYTES
    )
    return (
        docs.repartition(cores) if is_small and len(docs.inputFiles()) < cores else docs
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, token count and CRC-32."""
    path = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, path, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return encode_and_decode(
        read_documents(spark, data_dir), resolve_tokenizer_path(RANKS)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a model trained on page URLs labelled by seed words."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    word_counts = url_filter.count_words(
        pages, url_filter.delimited_url_parts(text_or_empty("url"))
    )
    model = url_filter.fit_url_model(pages, word_counts, url_filter.has_seed_word())
    classified = url_filter.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", "host_words"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product (10-bit scale) of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    corpus = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024, as_doubles=True).alias("vector")
    )
    return top_k(corpus, corpus.filter(F.col("vec_id") % 100 == 0), 10)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and highest score. The `base` columns cover only `LICENSE_NAMES`."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(LICENSE_NAMES)
    )
    return scan_licenses(
        read_documents(spark, data_dir), LICENSE_NAMES + LICENSE_NOTICES
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["first_word"]).alias("first_word"),
        F.array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. Training excludes the `held_out` fold (1 of 4) and rows with a null id."""
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(fold != 2))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "mixture"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, with the benchmark items it contains and their positions."""
    docs_with_leaks = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return docs_with_leaks.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_by_simhash(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
