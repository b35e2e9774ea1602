import os

import pytest

DOCS = "doc_id long, text string, score string, N_TOKENS int"


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated, very long, and columns named like results."""
    texts = [None, "", " \n\t", "one", "Five words are enough here", "Five words are enough here", "it's <|endoftext|> 日本 😀\n\n x", "ab cd " * 30_000, "x" * 3000]
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id at all", None, None)], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
