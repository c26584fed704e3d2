"""The filter audit against a direct simulation of every order.  All texts are made up."""

import random
import re
from itertools import permutations

from clickweave.llm import filter_audit
from tests.llm.conftest import words_of


def fails(rows, i):
    text = rows[i][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, bad in {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any((r[1] or "") == text and r[0] is not None and (rows[i][0] is None or r[0] < rows[i][0]) for r in rows),
    }.items() if bad}


def test_every_order_matches_a_simulation(spark, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(150):
        text = " ".join(words_of(rng, "bb", rng.choice([5, 99, 100, 130])))
        text = rng.choice([text, text.upper(), text + " #", text.replace("u", "é"), "same words here " * 40, text + "\x0b\x1c\x85x"])
        rows.append((i, rows[rng.randrange(i)][1] if i % 5 == 4 else text, rng.choice(["en", "de", None, ""])))
    rows += [(150, None, "fr"), (151, "", "fr"), (152, "own text", "fr"), (152, "own text", "fr"), (None, "own text", "fr"), (None, "lost", "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(None, 1, 1), (152, 1, 0), (152, 0, 1)]
    good, toxic = ({x[0] for x in labels if x[k] == 1 and x[0] is not None} for k in (1, 2))
    failed = [fails(rows, i) for i in range(len(rows))]
    want, shares = {}, {}
    for part in ("en", "de", "fr", ""):
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            alive = own
            for step, name in enumerate(order, 1):
                gone = [i for i in alive if name in failed[i]]
                alive = [i for i in alive if name not in failed[i]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(alive), len(gone), sum(name in failed[i] for i in own) - len(gone), sum(failed[i] == {name} for i in own),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone))
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want
    assert len(got) == len(want) == 4 * 600
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.audit_filters(no_docs.withColumnRenamed("lang", "part"), marks).count() == 0
