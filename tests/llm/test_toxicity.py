"""Toxicity scores: held-out accuracy and the rules of the lexicon.  All texts and insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import toxicity
from tests.llm.conftest import words_of

INSULTS = ["grobnik", "snarfel", "plotzkin"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = words_of(rng, rng.choice(["aa", "bb"]), rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(2 + len(words) // 50):
                words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "!"])
        elif i % 20 == 5:
            words[3:5] = ["grobnik", "flower"]  # a harmless phrase that holds an insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3).cache()


@pytest.fixture(scope="module")
def lexicon(labelled):
    return toxicity.fit(labelled.drop("label"), labelled.where("doc_id % 7 > 1").select("doc_id", "label"))


def test_held_out_texts_are_told_apart(labelled, lexicon):
    assert {x[:5] for x in INSULTS} <= {x[:5] for x in lexicon.entries}
    scored = toxicity.score(labelled, lexicon).join(labelled.select("doc_id", "label"), "doc_id")
    assert scored.where("doc_id % 7 <= 1 and (score >= 0.3) <> (label = 1)").count() == 0
    assert scored.where("score not between 0 and 1").count() == 0


def test_spelling_tricks_exceptions_and_length(lexicon):
    found = lexicon.automaton()
    chance = lambda text: lexicon.probability(np.array([lexicon.measures(text, found)]))[0]
    assert "grobnik flower" in lexicon.exceptions
    for text in ("you grobnik snarfel", "you GR0BN1K, snarfel", "you grоbnik snаrfel", "you ｇｒｏｂｎｉｋ snarfel"):
        assert chance(text) == chance("you grobnik snarfel") > 0.5
    assert chance("a grobnik flower") == chance("") == chance("a quiet flower") < 0.3
    assert chance("the grobnik " + "word " * 5000) < chance("the grobnik") < chance("grobnik snarfel plotzkin")


def test_odd_rows(spark, labelled, lexicon, no_docs):
    odd = spark.createDataFrame([(1, None), (1, None), (None, "grobnik snarfel"), (2, " \n"), (3, "1234 $%"), (4, "plotzkin " * 100_000)], "doc_id long, text string")
    got = [(r.doc_id, r.score > 0.3) for r in toxicity.score(odd, lexicon).collect()]
    assert sorted(got, key=str) == [(1, False), (1, False), (2, False), (3, False), (4, True), (None, True)]
    assert toxicity.score(no_docs, lexicon).count() == 0
    harmless = toxicity.fit(labelled.drop("label"), labelled.select("doc_id", F.lit(0).alias("label")))
    assert harmless is None and toxicity.score(odd, harmless).where("score = 0").count() == 6
    assert toxicity.fit(no_docs, labelled.select("doc_id", "label")) is None
