"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from rooftally.llm.jobs import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from rooftally.llm.tables import get_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return get_tokenizer_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def sample_texts(small_tables) -> dict[int, str]:
    table = pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
