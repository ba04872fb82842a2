import os

import pytest

from loanlens.llm.chunks import TOKENIZER_DIR_ENV_VAR, resolve_tokenizer_path
from loanlens.llm.queries import TOKENIZER_FILENAME


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get(TOKENIZER_DIR_ENV_VAR) or pytest.skip(
        f"{TOKENIZER_DIR_ENV_VAR} is not set"
    )


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_dir: str) -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
