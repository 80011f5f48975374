import pytest
from pyspark.sql import functions as F

from pagesmith.llm.encoder import vocabulary_path

LONG = " ".join(f"w{i % 97} nach{i}," for i in range(9000))
ROWS = [
    (1, "It's a small Test, isn't it? It's a small test."),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "ΟΔΟΣ İstanbul 日本語 👍🏽 ½ <|endoftext|>tail é é"),
    (6, LONG),
    (7, "same text here for two rows"),
    (7, "same text here for two rows"),
    (8, "same text here for two rows"),
    (None, "a row without an id"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents, with columns named like those that operators add."""
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    clash = {c: F.lit("own") for c in ("lang", "source", "part", "n", "start", "signals", "kept", "known", "group", "fingerprint", "_row")}
    return rows.withColumns(clash)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="session")
def ids(tokenizer):
    """The library's ids of every odd document, by row."""
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in ROWS]
