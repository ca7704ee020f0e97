import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hourbook.llm.tokens import load_tokenizer_definition


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path to the sample corpus.

    It holds 200 documents, including duplicates, low-quality text and benchmark passages, plus
    some web pages.
    """
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
