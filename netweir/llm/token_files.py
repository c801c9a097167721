"""Read and write a tokenized corpus as compact binary files, ordered by document id.

Each token id is stored as its frequency rank in the corpus, so the 256 most frequent take one data byte. A directory
contains one file per range partition and `manifest.json`, which lists the ids by rank and the files in order. A file
is a sequence of blocks with this little-endian layout:

    "SVB1", documents, tokens, data bytes   4 bytes and three uint64
    doc_id, has_id, tokens                  int64, uint8 and uint32 for each document
    control bytes, then data bytes          see `varbyte`

Each task attempt writes its own file. The manifest is written last and lists only files from successful attempts,
so executor loss and speculative execution cannot corrupt the output. A directory without a manifest is incomplete.
"""

import json
import os
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netweir.llm import varbyte
from netweir.llm.batches import (
    WorkerCache,
    to_binary_array,
    sizes_to_offsets,
    slices,
    to_strings,
)
from netweir.llm.columns import document_key, text_or_empty
from netweir.llm.vocabularies import is_plain_byte_level, read_tokenizer_definition
from netweir.llm.words import Encoder, WordCache, make_batched_encoder
from netweir.sources.files import Folder

MANIFEST_FILENAME = "manifest.json"
_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sQQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    files: int | None = None,
) -> dict:
    """Tokenize `text` with a tokenizer.json, append `end_id` to each document and write to the new directory `path`.

    Returns the manifest. `path` must be accessible through pyarrow from every executor. At most `files` files are
    written, by default one per shuffle partition. The corpus is tokenized twice (to count token frequencies, then
    to write) and shuffled once.

    Null or empty text is stored as just `end_id`. Text is never truncated and duplicate rows are preserved.
    Rows sharing a `doc_id` are stored consecutively, ordered by text hash, and rows with a null `doc_id` come last.
    Empty input produces a manifest with no files. Columns other than `doc_id` and `text` are ignored.
    """
    spark, path = docs_df.sparkSession, str(path)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    encoder = WorkerCache(
        spark, _build_encoder, read_tokenizer_definition(tokenizer_path)
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder.get()(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    docs_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )
    ids_by_rank = _rank_ids_by_frequency(docs_df, encode)
    folder.make("")
    keyed_df = docs_df.withColumn("key", document_key())
    partitioned_df = (
        keyed_df.repartitionByRange(files, "key")
        if files
        else keyed_df.repartitionByRange("key")
    )
    file_entries = _write_files(
        partitioned_df.sortWithinPartitions("key").drop("key"),
        path,
        encode,
        ids_by_rank,
    )
    manifest = {
        "end_id": end_id,
        "files": file_entries,
        "ids_by_rank": ids_by_rank.tolist(),
    }
    folder.publish_text(MANIFEST_FILENAME, json.dumps(manifest))
    return manifest


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (its token offset in the corpus) and `token_ids`.

    `token_ids` is an array or, if `packed`, little-endian uint32 bytes, which are much cheaper for Spark to transfer.
    """
    path = str(path)
    manifest = json.loads(Folder(spark, path).read_text(MANIFEST_FILENAME))
    files = [(entry["name"], entry["start"]) for entry in manifest["files"]]
    ids_by_rank = np.array(manifest["ids_by_rank"], "<i4")

    def to_token_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if packed:
            return to_binary_array(ids, offsets * ids.itemsize).cast(pa.binary())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(path)
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            name, start = files[file_index]
            with filesystem.open_input_stream(f"{root}/{name}") as source:
                for documents, ranks in _read_blocks(source):
                    offsets = sizes_to_offsets(documents["tokens"])
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    ids = to_token_array(ids_by_rank.take(ranks), offsets)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + offsets[:-1],
                            "token_ids": ids,
                        }
                    )
                    start += len(ranks)

    file_index_df = spark.range(len(files), numPartitions=max(len(files), 1))
    return file_index_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _build_encoder(definition: str) -> Encoder:
    """Build an encoder from a tokenizer definition, with a per-word cache if words are tokenized independently."""
    # Spark allocates one core per task, so stop the library from starting a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        id_lists = pa.array(ids_per_text, pa.large_list(pa.uint32()))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    if not is_plain_byte_level(json.loads(definition)):
        return lambda texts: encode(to_strings(texts))

    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    byte_lengths = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode_with_byte_lengths(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = encode(texts)
        return ids, byte_lengths[ids]

    return WordCache(make_batched_encoder(encode_with_byte_lengths))


def _rank_ids_by_frequency(docs_df: DataFrame, encode: Encoder) -> np.ndarray:
    """Return observed token ids by descending frequency, then ascending id. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                counts = np.bincount(encode(batch["text"][row_slice])[0])
                yield pa.record_batch(
                    {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
                )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_tokens, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return totals.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _write_files(
    sorted_df: DataFrame, path: str, encode: Encoder, ids_by_rank: np.ndarray
) -> list[dict]:
    """Write one file per non-empty partition and return each file's name, counts and starting token offset."""
    rank_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        )
        if (first_block := next(blocks, None)) is None:
            return
        task = TaskContext.get()
        name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}.svb"
        filesystem, root = _resolve_filesystem(path)
        entry = {"name": name, "documents": 0, "tokens": 0, "bytes": 0}
        with filesystem.open_output_stream(f"{root}/{name}") as sink:
            for block in chain([first_block], blocks):
                ids, offsets = encode(block["text"])
                entry["bytes"] += sink.write(
                    _serialize_block(
                        block["doc_id"], np.diff(offsets), rank_by_id.take(ids)
                    )
                )
                entry["documents"] += len(block)
                entry["tokens"] += len(ids)
        yield pa.RecordBatch.from_pylist([entry])

    entries = sorted(
        sorted_df.mapInArrow(
            write_partition, "name string, documents long, tokens long, bytes long"
        ).collect()
    )
    starts = sizes_to_offsets([entry.tokens for entry in entries]).tolist()
    return [{**entry.asDict(), "start": start} for entry, start in zip(entries, starts)]


def _serialize_block(
    doc_ids: pa.Array, token_counts: np.ndarray, ranks: np.ndarray
) -> bytes:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        token_counts,
    ]
    control, data = varbyte.encode(ranks)
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), len(ranks), len(data))
    return b"".join(
        [
            header,
            np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes(),
            control,
            data,
        ]
    )


def _read_blocks(source: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while header := source.read(struct.calcsize(_HEADER_FORMAT)):
        magic, n_documents, n_tokens, n_bytes = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        documents = source.read(n_documents * _DOCUMENT_DTYPE.itemsize)
        control = source.read(varbyte.control_size(n_tokens))
        data = source.read(n_bytes)
        if len(data) < n_bytes:
            raise ValueError("a token file is cut short")
        yield np.frombuffer(documents, _DOCUMENT_DTYPE), varbyte.decode(
            control, data, n_tokens
        )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a pyarrow file system and directory."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(), parts.path
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
