"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts are made up for these tests.
"""

import functools
import hashlib
import math
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.llm import (backoff_lm, byte_bpe, decontamination, fingerprints, language, licenses, near_duplicates,
                            quality, repeated_text, sharding, texts)
from clickweave.llm.components import components
from clickweave.llm.license_templates import TEMPLATES
from clickweave.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, score double, id string, words string"
SYLLABLES = {"aa": "ka lo mi tu re sa".split(), "bb": "zhe gru vok ilt und esk".split()}


def words_of(rng, lang, n):
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def corpus(n=120):
    """Made-up documents of two invented languages with copies, edited copies, and odd rows."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        text = ", ".join(" ".join(words_of(rng, lang, 7)) for _ in range(rng.randint(1, 12))) + "."
        if i % 6 == 5:
            lang, words = rows[i - 1][2], rows[i - 1][1].split()
            words[rng.randrange(len(words))] = "edited"
            text = " ".join(words)
        if i % 10 == 9:
            text, lang = rows[i - 3][1], rows[i - 3][2]
        rows.append((i, text, lang, f"s{i % 3}" if i % 2 else "hot"))
    rows += [(n, None, None, None), (n + 1, "", "aa", None), (n + 2, "  \n ", None, "hot"), (n + 3, "Ç É", None, "hot"),
             (n + 4, "word " * 5000, "aa", "hot")]
    return [(*r, 0.5, "x", "y") for r in rows]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    sets = {r[0]: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := tokens(r[1])) else set() for r in rows}
    smallest = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}
    assert near_duplicates.remove_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_of_a_large_family_match_all_pairs(spark):
    rng = random.Random(5)
    base = words_of(rng, "aa", 80)
    rows = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(80), rng.randint(0, 9)):
            words[at] = f"own{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_links_at_exactly_the_limit_between_components(spark):
    reference = [*range(1, 10)]
    small = [*range(20, 29)]
    sets = {1: reference, 2: [*reference, 99], 3: small, 4: [*small, 1, 2, 3]}  # 3 and 4 share 9 of 12; what only 4 has comes first by rarity
    made = spark.createDataFrame([(i, bytearray(np.array(x, np.uint64).tobytes())) for i, x in sets.items()], "doc_id long, shingles binary")
    members = spark.createDataFrame([(7, i, len(x)) for i, x in sets.items()], "key long, id long, n long")
    links = near_duplicates._links_between_components(
        members, spark.createDataFrame([(1, 2)], "a long, b long"), spark.createDataFrame([(1, 1), (2, 1)], "node long, component long"), made)
    assert [tuple(r) for r in links.collect()] == [(3, 4)]


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 40: 30}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_match_a_direct_model(docs, rows, order):
    train = {r[0]: r[0] % 7 != 2 for r in rows}
    texts = {r[0]: ["<start>"] * (order - 1) + [*tokens(r[1]), "<end>"] for r in rows}
    ngrams = lambda t, n: [tuple(t[k - n + 1:k + 1]) for k in range(order - 1, len(t))]
    counts = [Counter(g for i, t in texts.items() if train[i] for g in ngrams(t, n)) for n in range(1, order + 1)]
    kept = [backoff_lm.discounts([sum(c == r for c in x.values()) for r in range(1, 7)]) for x in counts]
    keep = lambda c, n: c - 0.5 if c > 5 else c * kept[n - 1][c - 1]
    total, vocabulary = sum(counts[0].values()), len(counts[0])
    unknown = 1 - sum(keep(c, 1) for c in counts[0].values()) / total
    after = {}
    for x in counts[1:]:
        for g in x:
            after.setdefault(g[:-1], []).append(g[-1])
    uses = {h: sum(counts[len(h)][(*h, w)] for w in ws) for h, ws in after.items()}

    @functools.cache
    def backoff(h):
        if h not in after:
            return 1
        return (1 - sum(keep(counts[len(h)][(*h, w)], len(h) + 1) for w in after[h]) / uses[h]) / (1 - sum(chance((*h[1:], w)) for w in after[h]))

    @functools.cache
    def chance(g):
        count = counts[len(g) - 1][g]
        if len(g) == 1:
            return keep(count, 1) / total if count else unknown
        return keep(count, len(g)) / uses[g[:-1]] if count else backoff(g[:-1]) * chance(g[1:])

    longest = [h for h in after if len(h) == order - 1]
    for h in longest[:20]:  # each history's probabilities, unknown word included, sum to one
        assert math.isclose(sum(chance((*h, *w)) for w in [*counts[0], ("<unknown>",)]), 1, abs_tol=1e-9)
    got = {r.doc_id: r for r in backoff_lm.log_probabilities(docs.withColumn("train", F.col("doc_id") % 7 != 2), order).collect()}
    assert len(got) == len(rows)
    for i, t in texts.items():
        own = ngrams(t, 1)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts[0] for w in own), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[0][w] + 1) / (total + vocabulary + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(got[i].score, sum(math.log10(chance(g)) for g in ngrams(t, order)), rel_tol=1e-6)


def test_backoff_scores_odd_tables(spark, empty):
    assert backoff_lm.log_probabilities(empty.withColumn("train", F.lit(True))).count() == 0
    made = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None), (1, "")], "doc_id long, text string")
    untrained = backoff_lm.log_probabilities(made.withColumn("train", F.lit(False))).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.score) for r in untrained) == Counter({(None, 3, 0, 0.0): 2, (1, 1, 0, 0.0): 2})


def test_backoff_scores_do_not_depend_on_blocks_and_parts(docs, monkeypatch):
    marked = docs.withColumn("train", F.col("doc_id") % 7 != 2)
    whole = {r.doc_id: r for r in backoff_lm.log_probabilities(marked.coalesce(1)).collect()}
    monkeypatch.setattr(backoff_lm, "PART_TOKENS", 1000)
    for r in backoff_lm.log_probabilities(marked.repartition(5)).collect():
        assert r[:4] == whole[r.doc_id][:4] and math.isclose(r.score, whole[r.doc_id].score, rel_tol=1e-9)


def test_backoff_tables_stay_small(spark):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"word{x}" for x in draw.integers(0, 3000, 300)) for _ in range(400)]  # made up for the test
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(x.stat().st_size for x in folder.rglob("*.parquet"))
    before = size()
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("train", F.col("doc_id") % 7 != 2)
    assert backoff_lm.log_probabilities(made).count() == 400
    assert size() - before < 2 * sum(map(len, texts))


def test_benchmark_hits_match_a_direct_search(spark, docs, rows, empty):
    item = lambda i, a, b: re.findall(r"[a-z0-9]+", rows[i][1])[a:b]
    items = [(1, " ".join(item(0, 0, 6)).upper()), (2, " ".join(item(6, 0, 30))), (2, " ".join(item(6, 0, 30))), (3, None), (4, "..."), (None, "word word")]
    found, windows = {}, {}
    for i, text in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    for r in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r[1]))
        hit, names = set(), set()
        for x, ids in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k:k + len(x)]) == x:
                    hit.update(range(k, k + len(x)))
                    names |= {str(i) for i in ids if i is not None}
        found[r[0]] = (len(w), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert got == found
    assert sum(bool(x[1]) for x in found.values()) > 2
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0


def test_contaminated_rows_go_alone(spark):
    rng = random.Random(11)
    item, clean, other = (" ".join(words_of(rng, "aa", 20)) for _ in range(3))
    made = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, other), (2, clean), (None, None)], "doc_id long, text string")
    left = decontamination.remove_contaminated(made, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(None, clean), (1, other), (2, clean), (None, None)])


def test_repeated_passages_keep_their_first_occurrence(spark, docs, empty):
    rng = random.Random(9)
    passage = ". ".join(" ".join(words_of(rng, "aa", 9)) for _ in range(7))
    texts = [f"{' '.join(words_of(rng, 'bb', 20))}. {passage}. {' '.join(words_of(rng, 'bb', 15))}" for _ in range(3)]
    made = spark.createDataFrame([*enumerate(texts), (7, None), (None, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_text.remove_repeats(made).collect()}
    assert got[0].text == texts[0] and got[None].text == texts[0] and got[7].text is None
    for i in (1, 2):
        cut = got[i].removed[0]
        assert texts[i][cut.start:cut.end] == passage
        assert got[i].text == texts[i][:cut.start] + texts[i][cut.end:]
    assert repeated_text.remove_repeats(docs).select(docs.columns).count() == docs.count()
    assert repeated_text.remove_repeats(empty).count() == 0


def test_repeats_without_long_clauses_are_cut(spark):
    rng = random.Random(12)
    menu = " | ".join(words_of(rng, "aa", 60))
    made = spark.createDataFrame([(1, menu), (2, f"own {menu}!! words"), (2, "same id | other text"), (3, "BUY!! now!! " * 100)], "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in repeated_text.remove_repeats(made).select("doc_id", "text").collect()}
    assert {x for x in got if x[0] < 3} == {(1, menu), (2, "own !! words"), (2, "same id | other text")}
    assert 25 <= len(next(t for i, t in got if i == 3).split()) < 50  # one whole occurrence stays


def test_repeats_inside_clauses_match_a_direct_search(spark):
    rng = random.Random(13)
    pool = words_of(rng, "aa", 400)
    texts = []
    for i in range(60):
        parts = [words_of(rng, "bb", rng.randint(0, 9))]
        for _ in range(rng.randint(1, 4)):
            a = rng.randrange(380)
            parts += [pool[a:a + rng.randint(10, 90)], words_of(rng, "bb", rng.randint(0, 9)), pool[:rng.randint(1, 9)] * rng.choice([0, 0, 12])]
        texts.append(" ".join(w + rng.choice(["", "", "", "", ","]) for part in parts for w in part))
    first, want = {}, {}
    for i, text in enumerate(texts):
        spans = [m.span() for m in re.finditer(r"[a-z]+", text)]
        words, cut = [text[a:b] for a, b in spans], set()
        for k in range(len(words) - 24):
            doc, at = first.setdefault(tuple(words[k:k + 25]), (i, k))
            if doc != i or k - at >= 25:
                cut.update(range(k, k + 25))
        want[i] = [(spans[k][0], spans[next(e for e in range(k, len(words)) if e + 1 not in cut)][1]) for k in sorted(cut) if k - 1 not in cut]
    made = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: [(x.start, x.end) for x in r.removed] for r in repeated_text.remove_repeats(made).collect()} == want
    assert sum(map(len, want.values())) > 50


def test_shards_match_the_mixture(docs, rows, empty):
    got = sharding.interleave(docs, 5, range_rows=7).collect()
    shards = [[r for r in got if r.shard == i] for i in range(5)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards)
    source = {r[0]: r[3] for r in rows}
    for name in set(source.values()):
        counts = [sum(source[r.doc_id] == name for r in own) for own in shards]
        assert max(counts) - min(counts) <= 3
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {
        r[0]: (len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert sharding.interleave(empty, 5).count() == 0


def test_language_of_held_out_texts(docs, rows, empty):
    model = language.fit(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    known = [r for r in rows[:120] if r[0] % 4 == 2]
    assert sum(got[r[0]].lang_pred == r[2] for r in known) >= 0.9 * len(known)
    assert [got[i].lang_pred for i in (120, 121, 122)] == ["und"] * 3 and got[123].lang_pred in ("aa", "bb")
    assert language.identify(docs, language.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_quality_of_held_out_texts(spark, docs, empty):
    rng = random.Random(4)
    made = [(i, " ".join(["Buy!!"] * rng.randint(20, 90)) if i % 3 == 0 else ". ".join(
        " ".join(words_of(rng, "aa", 9)) for _ in range(rng.randint(2, 20)))) for i in range(200)]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = quality.fit(texts, labels.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r.score for r in quality.score(texts, model).collect()}
    assert all((got[i] >= 0.7) == (i % 3 != 0) for i in range(2, 200, 4))
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())
    assert quality.keep_good(docs, model, 0.0).columns == docs.columns
    assert quality.score(docs, quality.fit(empty, labels)).where("score <> 0.5").count() == 0


def test_quality_moments_take_one_python_step(spark, docs, rows, capsys):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).where("doc_id is not null").distinct()
    sums = quality.moments(docs, labels)
    capsys.readouterr()
    sums.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    got = {r["label"]: r for r in sums.collect()}
    for label in (0, 1):
        own = np.array([[1.0, *quality.statistics(r.text or "")] for r in docs.where(f"doc_id % 2 = {label}").collect()])
        want = own.T @ own
        assert got[label]["0_0"] == len(own)
        assert np.allclose([got[label][f"{i}_{j}"] for i, j in zip(*np.triu_indices(len(want)), strict=True)], want[np.triu_indices(len(want))])


def test_quality_statistics_of_odd_texts():
    """Doubled words and letters are counted as a plain loop counts them; the texts are made up."""
    for text in ("", " \n\u3000", "one", "so so so it it is", "Ça ça\u00a0ça ÉTÉ ÉTÉ", "$$ $$ 12 12, 12, \x00 \x00", "a.b a.b\ta.b " * 40):
        words, n = text.split(), len(text.split())
        doubled = sum(1 for i in range(1, n) if words[i] == words[i - 1])
        marks = sum(c in (quality._SYMBOLS + quality._PUNCTUATION).decode() for c in text)
        letters = max(0, sum(1 for word in words for _ in word) - marks)
        got = dict(zip(quality.FEATURES, quality.statistics(text), strict=True))
        assert np.isclose(got["repeats"], np.log((doubled + 0.5) / (max(n - 1, 0) - doubled + 0.5)))
        assert np.isclose(got["letters"], np.log((letters + 0.5) / (len(text) - letters + 0.5)))


def test_quality_scores_read_the_texts_once(spark, docs, tmp_path, capsys):
    """Repeated ids, rows without an id and rows without words are scored from the stored statistics as from their texts."""
    odd = spark.createDataFrame([(None, "A made-up text."), (1, "Another one."), (1, None)], "doc_id long, text string")
    docs.select("doc_id", "text").union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None), (5, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = quality.quality_scores(spark, str(tmp_path))
    capsys.readouterr()
    found.explain()
    assert "text:string" not in capsys.readouterr().out
    texts = spark.read.parquet(f"{tmp_path}/documents.parquet")
    want = quality.score(texts, quality.fit_from_tables(spark, texts, str(tmp_path)))
    got, want = (sorted((r.doc_id or -1, r.score) for r in x.collect()) for x in (found, want))
    assert [i for i, _ in got] == [i for i, _ in want] and len(got) == docs.count() + 3
    assert np.allclose([x for _, x in got], [x for _, x in want], rtol=1e-9)


def test_hashing_a_batch_takes_little_memory(monkeypatch):
    monkeypatch.setattr(texts, "_powers", [])
    batch = pa.record_batch([pa.array(["some made-up words " * 50] * 4000)], ["text"])
    tracemalloc.start()
    try:
        for piece in texts.pieces(batch):
            near_duplicates.shingle_sets(texts.strings(piece.column("text")))
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_fingerprints_estimate_weighted_similarity(docs, rows, empty):
    got = {r.doc_id: r for r in fingerprints.follow_edits(docs).collect()}
    order = sorted((r[0] for r in rows), reverse=True)
    text = {r[0]: r[1] or "" for r in rows}
    errors = []
    for here, after in zip(order, [*order[1:], order[0]], strict=True):
        half = len(text[here]) // 2
        changed = text[here][:len(text[here]) - half] + text[after][:half]
        assert got[here].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        a, b = ({w: n * len(w.encode()) ** 2 for w, n in Counter(tokens(x)).items()} for x in (text[here], changed))
        if a and b:
            errors.append(got[here].near_edited - sum(min(a.get(w, 0), b.get(w, 0)) for w in a | b) / sum(max(a.get(w, 0), b.get(w, 0)) for w in a | b))
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.35
    assert got[9].fingerprint == got[6].fingerprint
    assert fingerprints.follow_edits(empty).count() == 0


def test_licence_lines(spark, docs, empty):
    made = spark.createDataFrame([(1, "Some text here.\nReleased under the MIT License."), (2, "licensed under the apache license version 2.0"),
                                  (3, "Released into the wild."), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: [(x.line, x.license) for x in r.licenses] for r in licenses.scan_licenses(made).collect()}
    assert got == {1: [(1, "MIT")], 2: [(0, "Apache-2.0")], 3: [], 4: [], 5: []}
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(empty).count() == 0


def test_licence_lines_match_a_direct_search(spark):
    rng = random.Random(14)
    split = lambda text: "".join(c.lower() if c.isalnum() else " " for c in text).split()
    pairs = lambda words: set(zip(words, [*words[1:], ""], strict=True)) if len(words) == 1 else set(zip(words, words[1:], strict=False))
    templates = [(name, pairs(split(text))) for name, texts in sorted(TEMPLATES.items()) for text in texts]
    lines = []
    for name, texts in TEMPLATES.items():
        for text in texts:
            words = text.split()
            for _ in range(4):  # drop, change and add words around the limit
                own = [rng.choice([w, w, w, w, w, w, w, "", "licence", f"{w} the"]) for w in words] if rng.random() < 0.8 else words[:rng.randint(1, len(words))]
                lines.append(" ".join(own))
    want = {}
    for i, line in enumerate(lines):
        own = pairs(split(line))
        score, name = max(((2 * len(own & t) / (len(own) + len(t)), name) for name, t in templates), key=lambda x: (x[0], [-ord(c) for c in x[1]]), default=(0, ""))
        if own and score >= licenses.THRESHOLD:
            want[i] = (name, round(score, 9))
    made = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id: (r.license, round(r.score, 9)) for r in licenses.license_lines(made).collect()} == want
    assert len(lines) / 5 < len(want) < len(lines)


def test_long_texts_full_of_licence_words(spark):
    made = [(1, "license " * 130_000), (2, "software\nis provided " * 10_000 + TEMPLATES["ISC"][0]), (3, "mit license apache " * 20_000)]
    got = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got[1] == [] and got[2] == ["ISC"]


def test_wrapped_licence_paragraphs(spark):
    long = [(name, text) for name, texts in sorted(TEMPLATES.items()) for text in texts if len(text) > 120]
    made = [(i, "Some text here.\n" + "\n".join(f"# {x}" for x in textwrap.wrap(text, 76)) + "\n\nint x = 1;") for i, (_, text) in enumerate(long)]
    made.append((100, "\n\n".join(textwrap.fill(text, 60) for name, text in long if name == "MIT")))
    got = {r.doc_id: [(x.line, x.license) for x in r.licenses] for r in licenses.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert all(got[i][0] == (1, name) for i, (name, _) in enumerate(long))
    assert [x[1] for x in got[100]] == ["MIT"] * sum(name == "MIT" for name, _ in long)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer folder")
def test_tokens_equal_the_reference_encoder_and_decode_back(spark, docs, rows, empty):
    import tiktoken
    path = byte_bpe.vocabulary_path()
    direct = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    extra = spark.createDataFrame([(1000, "naïve 🙂🙂 日本語   x'll 12\x00")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(extra)
    for r in byte_bpe.decode(byte_bpe.encode(both, path), path).join(both, "doc_id").collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == direct.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    for r in byte_bpe.encode(extra, path, offsets=True).collect():
        starts = np.frombuffer(r.offsets, "<u4")
        assert len(starts) * 4 == len(r.ids) and (np.diff(starts.astype(int)) >= 0).all() and starts[-1] < 24
    assert byte_bpe.encode(empty, path).count() == 0
