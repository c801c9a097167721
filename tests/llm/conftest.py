import pytest
from tokenizers import Tokenizer

from netweir.llm.queries import TOKENIZER
from netweir.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a whole text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
