"""Language identification with one Bloom filter that answers for all languages at once.

Every position of the filter holds one bit per language.  An n-gram (three
letters, with a blank at word edges) reads a few positions; the AND of their
masks names every language whose filter holds it.  A text's n-grams are counted
per language, each count is corrected for the share of false positives expected
at that language's filter load, and the highest corrected share decides.

An n-gram enters a language's filter if it makes up at least ``min_share`` of
that language's n-grams.  The filter therefore holds at most 1 / min_share
entries per language, whatever the size of the corpus, and rare noise stays
out.  So does an n-gram that some other language uses ten times as often, as
most of those come from quotations and wrong labels.  N-gram counts are summed inside each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.quality import in_fold
from clickweave.llm.storage import stored
from clickweave.llm.texts import mix, pieces, strings

POSITIONS = 1 << 18
HASHES = 3
UNKNOWN = "und"


_LETTER = np.zeros(0x110000, dtype=bool)
for _first, _last in ((0, 0xD800), (0xE000, 0x33480)):  # every assigned letter lies in these ranges
    _LETTER[_first:_last] = [chr(i).isalpha() for i in range(_first, _last)]
_LOWER = np.arange(0x110000, dtype=np.uint32)
_LOWER[:0x600] = [ord(chr(i).lower()[0]) for i in range(0x600)]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter trigrams of all texts as 64-bit keys, and the text each belongs to.

    Anything but letters counts as one blank; a trigram with a blank in its
    middle spans two words and is left out.
    """
    codes = np.frombuffer((" " + "  ".join(texts) + " ").encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(x) + 2 for x in texts])
    codes = np.where(_LETTER[codes], _LOWER[codes], 0)
    kept = (codes != 0) | np.concatenate([[True], codes[:-1] != 0])
    codes, owner = codes[kept].astype(np.uint64), owner[kept]
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    middle = codes[1:-1] != 0
    keys = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    return keys[middle], owner[1:-1][middle]


def filter_positions(keys: np.ndarray) -> np.ndarray:
    """The positions each key reads, one row per hash function."""
    spread = mix(keys)
    return np.stack([(spread >> np.uint64(20 * i)) & np.uint64(POSITIONS - 1) for i in range(HASHES)]).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """The shared filter: one 64-bit mask per position and group of 64 languages."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that an n-gram it lacks passes all positions."""
        load = [((self.masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(load) ** HASHES

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and its part of the corrected shares; ``und`` without letters."""
        keys, owner = trigrams(texts)
        total = np.bincount(owner, minlength=len(texts))
        shares = np.zeros((len(texts), max(len(self.languages), 1)))
        where = filter_positions(keys)
        for group, masks in enumerate(self.masks):
            found = masks[where[0]]
            for row in where[1:]:
                found &= masks[row]
            for i in range(group * 64, min(group * 64 + 64, len(self.languages))):
                held = ((found >> np.uint64(i % 64)) & np.uint64(1)).astype(bool)
                shares[:, i] = np.bincount(owner[held], minlength=len(texts))
        if self.languages:
            wrong = self.false_positives()
            shares = np.clip((shares / np.maximum(total, 1)[:, None] - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)
        best = shares.argmax(axis=1)
        top = shares[np.arange(len(texts)), best]
        score = np.where(top > 0, top / np.maximum(shares.sum(axis=1), 1e-9), 0.0)
        names = [self.languages[b] if n and self.languages else UNKNOWN for b, n in zip(best, total, strict=True)]
        return names, np.where([x == UNKNOWN for x in names], 0.0, score).tolist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each language's trigrams over many batches before anything is shuffled."""
    def rows() -> pa.RecordBatch:
        langs = [lang for lang, (keys, _) in held.items() for _ in range(len(keys))]
        keys = np.concatenate([k for k, _ in held.values()] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([c for _, c in held.values()] or [np.zeros(0, np.int64)])
        return pa.record_batch([pa.array(langs, pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                               ["lang", "ngram", "n"])

    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece in pieces(batch):
            texts, langs = np.array(strings(piece.column("text")), dtype=object), np.array(piece.column("lang").to_pylist(), dtype=object)
            for lang in set(langs.tolist()):
                keys, counts = np.unique(trigrams(texts[langs == lang].tolist())[0], return_counts=True)
                if lang in held:
                    old, n = held[lang]
                    keys, back = np.unique(np.concatenate([old, keys]), return_inverse=True)
                    counts = np.bincount(back, weights=np.concatenate([n, counts]), minlength=len(keys)).astype(np.int64)
                held[lang] = keys, counts.astype(np.int64)
        if sum(len(k) for k, _ in held.values()) > 1_000_000:
            yield rows()
            held = {}
    yield rows()


def fit(docs: DataFrame, min_share: float = 1e-4, min_ratio: float = 0.1) -> LanguageFilter:
    """Learn the filter from documents with ``text`` and ``lang``; rows without a language teach nothing."""
    parts = docs.where("lang is not null").select("text", "lang").mapInArrow(_count, "lang string, ngram long, n long")
    counts = stored(parts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "language-counts")
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(total, "lang").select("lang", "ngram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= min_share)
    most = F.max("share").over(Window.partitionBy("ngram"))  # one row per language
    kept = shares.withColumn("most", most).where(F.col("share") >= min_ratio * F.col("most")).select("lang", "ngram").collect()
    languages = tuple(sorted({row.lang for row in kept}))
    masks = np.zeros((max(1, -(-len(languages) // 64)), POSITIONS), dtype=np.uint64)
    for i, lang in enumerate(languages):
        where = filter_positions(np.array([row.ngram for row in kept if row.lang == lang], dtype=np.int64).view(np.uint64))
        masks[i // 64, where.ravel()] |= np.uint64(1 << (i % 64))
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Every document with its language: ``doc_id, lang_pred, score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # POSITIONS masks of 8 bytes per 64 languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                names, scores = shared.value.predict(strings(piece.column("text")))
                yield pa.record_batch([piece.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                      ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents after learning from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
