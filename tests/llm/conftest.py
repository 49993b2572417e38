"""Fixtures for the corpus tables and the tokenizer."""

import os

import pytest

from pointscope.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    """Return the sf0.01 directory, since sf0.001 has too few labels to evaluate a model."""
    return os.path.join(os.path.dirname(data_dir), "sf0.01")


@pytest.fixture(scope="session")
def vocabulary_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(vocabulary_dir):
    return Tokenizer()
