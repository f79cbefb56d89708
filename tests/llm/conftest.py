import os

import pytest

from stratum import build_session

# Made-up texts with odd rows: null, empty, blank, repeated, tied and very long ones.
TEXTS = [
    (1, "The cat sat on the mat, and the dog looked on from the door.", "en", "a"),
    (2, "The cat  sat on the\tmat, and the dog looked on from the door.", "en", "a"),
    (3, None, None, None), (4, "", "en", "b"), (5, " \n ", None, "b"),
    (6, "Ünïcode — “quotes” é ﬁ 漢字 <|endoftext|> <|ENDOFTEXT|> it's 12½", "fr", "b"),
    (7, "word " * 30000, "en", "a"), (8, "x" * 50000, "en", None), (9, "one", "en", "c"),
    (10, "one", "en", "c"), (10, "one", "en", "c"), (None, "no key here", "en", "c"),
    (11, "1 + 1 = 2 !!!", "de", "c"), (12, "tab\tand\x1cfield\x85next\xa0line", "en", "a"),
]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The texts above, with columns whose names operators might use themselves."""
    rows = [(*r, "x", 1, "y") for r in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, id string, n int, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
