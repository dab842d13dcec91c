import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """The folder of vocabulary files."""
    return os.environ["TOKENIZER_DIR"]
