"""Additional fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Directory of the tokenizer files. Skips dependent tests if TOKENIZER_DIR is unset."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
