"""Rearranged texts: built directly from their rule, and exact round trips.  All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest

from clickweave.llm import fill_in_middle
from tests.llm.conftest import words_of


def direct(doc, text):
    """Form, training text and section lengths of one text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text, None, None
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    return ("spm", f"<S>{s}<P>{p}<M>{m}", a, b - a) if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}", a, b - a)


@pytest.mark.parametrize("size", [3, 50, fill_in_middle.PIECE])
def test_texts_are_rearranged_and_restored(spark, no_docs, size):
    rng = random.Random(6)
    rows = [(i, " ".join(words_of(rng, "aa", rng.randint(0, 30))) + rng.choice(["", "é🙂", "<", "<P", "\n"])) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "a <M> mark"), (203, "x"), (204, "<P" * 40), (205, "word " * 40_000), (None, "no id"), (None, "none either"),
             (206, "repeated row"), (206, "repeated row"), (206, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    output = fill_in_middle.output_pieces(docs, size=size)
    want = [(i, *direct(i, text), text or "") for i, text in rows]
    assert Counter(tuple(r) for r in fill_in_middle.training_texts(output).collect()) == Counter(x[:3] for x in want)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert Counter(tuple(r) for r in fill_in_middle.verify(output).collect()) == Counter(
        (i, len(text), form, prefix, middle, sha(out), sha(text)) for i, form, out, prefix, middle, text in want)
    assert {x[1] for x in want} == {"plain", "psm", "spm"}
    assert fill_in_middle.verify(fill_in_middle.output_pieces(no_docs)).count() == 0
