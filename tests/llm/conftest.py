import os

import pytest

from geotally.session import share_package


@pytest.fixture(autouse=True)
def workers(spark):
    share_package(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
