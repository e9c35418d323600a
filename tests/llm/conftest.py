import os

import pytest
from tokenizers import Tokenizer

from martworks.llm.tokenization import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that calls the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
