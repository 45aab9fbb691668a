import os

import pytest

ROWS = "doc_id long, text string, id string, kept string, component int, stay int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names operators
    use themselves."""

    def make(rows):
        return spark.createDataFrame([(doc, text, "x", "y", 1, 2) for doc, text in rows], ROWS)

    return make


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int) -> str:
    """Made-up words that look like no other seed's."""
    return " ".join(f"w{(seed * 7919 + k * 104729) % 1000003:x}" for k in range(n))
