"""The corpus pipeline from raw documents to tokens, and the digests that corpus jobs report.  All texts are made up."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from clickweave.llm import decontamination, quality

from .conftest import words_of

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return ". ".join(" ".join(words_of(rng, "aa", 9)).capitalize() for _ in range(words // 9)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and junk, with a copy, an edited copy, a shared passage, a contaminated text and odd rows."""
    rng = random.Random(21)
    texts = {i: prose(rng, 90) for i in range(150)}
    texts |= {i: " ".join(rng.choice(["$$$", "##", "!!", "0x9", "|||", "CLICK"]) for _ in range(60)) for i in range(150, 230)}
    labels = [(i, int(i < 150), 0) for i in range(230) if i % 2]
    item, passage = prose(rng, 36), " ".join(words_of(rng, "aa", 60))
    texts[300] = texts[10]
    texts[301] = texts[11].replace(texts[11].split()[40], "edited", 1)
    texts[302], texts[303] = (f"{prose(rng, 63)} {passage} {prose(rng, 63)}" for _ in range(2))
    texts[304] = f"{prose(rng, 27)} {item} {prose(rng, 27)}"
    texts |= {305: None, 306: ""}
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "aa", "hot", len(t or "")) for i, t in texts.items()], COLUMNS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, passage


def test_each_stage_removes_what_it_is_for(spark, corpus):
    root, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), f"test-{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good = set(range(150)) | {300, 301, 302, 303, 304}
    assert good <= set(kept["quality"]) and not set(range(150, 230)) & set(kept["quality"])
    assert set(kept["quality"]) - set(kept["near_duplicates"]) == {300, 301}
    cut = kept["repeated_passages"]
    assert passage in cut[302] and len(cut[303].split()) <= len(texts[303].split()) - 60
    assert all(cut[i] == texts[i] for i in range(150))
    assert set(cut) - set(kept["decontamination"]) == {304}

    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(tokens) == set(kept["decontamination"])
    for i, text in kept["decontamination"].items():
        assert tokens[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert len(tokens[i].ids) == 4 * tokens[i].n_tokens


def test_reported_columns_follow_from_the_operators(spark, corpus):
    root, texts, _ = corpus
    scores = {r.doc_id: r for r in quality.quality_scores(spark, root).collect()}
    assert set(scores) == set(texts)
    for i, r in scores.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    hits = {r.doc_id: r for r in decontamination.contaminated_documents(spark, root).collect()}
    for i, r in hits.items():
        assert r.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[i] or "").lower()))
        assert r.items_sha256 == hashlib.sha256(b"1" if i == 304 else b"").hexdigest()
        assert r.contaminated == (i == 304)
