"""Shared tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from showtally.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(None))


@pytest.fixture(scope="session")
def word_tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
