import random

import pytest

#: Made-up words for invented test texts.
WORDS = [a + b + c for a in ("ba", "ko", "li", "nu", "se") for b in ("ra", "to", "mi", "vu") for c in ("n", "s", "l", "")]


@pytest.fixture
def prose():
    """Invented prose: ``prose(seed, words)``."""

    def make(seed, words):
        return " ".join(random.Random(seed).choices(WORDS, k=words))

    return make


@pytest.fixture
def documents(spark):
    """A table of documents from texts, with the ids 0, 1, 2 and so on and a column whose name operators use themselves."""

    def make(texts):
        return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, id string")

    return make
