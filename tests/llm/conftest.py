import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
