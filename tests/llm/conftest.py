import pytest
from tokenizers import Tokenizer

from plangap.llm.queries import TOKENIZER
from plangap.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that tokenizes a full text directly to get reference token IDs."""
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
