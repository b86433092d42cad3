"""Shared fixtures for both tokenizer implementations."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rowtide.llm.byte_bpe import DEFAULT_TOKENIZER
from rowtide.llm.tokenization import Codec, load_codec

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def codec(spark) -> Codec:
    return load_codec(spark)
