import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from barcast.llm import frames
from barcast.llm.vocabulary import load_vocabulary, tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_named():
    """Return a function that loads a vocabulary and its reference Hugging Face tokenizer by name."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")

    @cache
    def load(name):
        return load_vocabulary(tokenizer_path(name)), Tokenizer.from_file(
            tokenizer_path(name)
        )

    return load


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the large-corpus join strategy: disable broadcast joins and salt hot keys."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 10)
