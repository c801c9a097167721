"""Read pretrained tokenizer files. Only the driver needs the files; their contents are sent to tasks."""

import os
from base64 import b64decode
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

from netweir.llm.words import CUT_BEFORE

# Vocabularies are sent to every executor. The largest public ones are about 35 MB.
MAX_FILE_BYTES = 128 * 1024 * 1024


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_definition(path: str | Path) -> str:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return Path(path).read_text(encoding="utf-8")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in read_tokenizer_definition(path).splitlines() if line
    )
    return {b64decode(token): int(rank) for token, rank in lines}


def is_plain_byte_level(definition: dict) -> bool:
    """Check whether a tokenizer.json is byte-level BPE with the default split pattern and no cross-word behaviour."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(CUT_BEFORE) & set(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
