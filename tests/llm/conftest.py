"""Made-up documents that several test files share."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, score double, id string, words string"
SYLLABLES = {"aa": "ka lo mi tu re sa".split(), "bb": "zhe gru vok ilt und esk".split()}


def words_of(rng, lang, n):
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
