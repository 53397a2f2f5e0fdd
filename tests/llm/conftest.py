"""Tokenizer fixtures shared by the operator tests."""

import pytest
from tokenizers import Tokenizer

from tillworks.llm.queries import TOKENIZER_FILE
from tillworks.llm.word_bpe import read_tokenizer_file


@pytest.fixture(scope="session")
def definition():
    return read_tokenizer_file(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_tokenizer(definition):
    return Tokenizer.from_str(definition)
