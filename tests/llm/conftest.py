"""Shared fixtures for the corpus tests."""

import random

import pytest

from marketlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from marketlake.llm.tokenizing import load_tokenizer


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return load_tokenizer(COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return load_tokenizer(PACKING_TOKENIZER)
