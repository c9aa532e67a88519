"""Sample corpus fixture for testing the predefined queries."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"
