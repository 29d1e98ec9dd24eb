"""Fixtures for the tokenizer files and the sample corpus."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from monthwise.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from monthwise.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_folder: str) -> list[dict]:
    return pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
