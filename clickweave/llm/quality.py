"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every text is described by a few statistics of its whole length (word variety,
repetition, letter case, symbols, sentence shape), transformed so that each
class is roughly bell-shaped.  Each class gets a mean and a covariance shrunk
towards the pooled covariance and its diagonal; a text's score comes from the
difference of the two log densities, with Mahalanobis distances taken through
Cholesky factors that are computed once and sent with the tasks.

Moments are summed over all labelled rows where the rows are, so training
moves a few numbers per task.  Nulls, empty texts and texts without words have
defined statistics and get a score like any other; rows without a label or an
id never train.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.storage import stored
from clickweave.llm.texts import pieces, strings

FEATURES = ("length", "variety", "top_word", "repeats", "repeated_pairs", "word_length", "letters", "capitals",
            "capital_words", "symbols", "commas_stops", "sentence", "lines")
_PUNCTUATION = b".,;:-_/()\"'?+`0123456789"
_SYMBOLS = b"!#$%&*|@=<>[]{}~^\\"


def _logit(share: float, n: int) -> float:
    """Log odds of a share seen in n cases, pulled towards even odds for small n."""
    hits = share * n
    return math.log((hits + 0.5) / (n - hits + 0.5))


def statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text, in the order of FEATURES."""
    words, data = text.split(), text.encode()
    n, chars = len(words), len(text)
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    marks = len(data) - len(data.translate(None, _PUNCTUATION))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    letters = len("".join(words)) - symbols - marks
    stops = text.count(".")
    capitals = sum(map(str.isupper, words))
    return [
        math.log1p(n),
        math.log((len(counts) + 1) / (n + 1)) / math.log(n + 2),
        _logit(max(counts.values(), default=0) / max(n, 1), n),
        _logit(sum(map(operator.eq, words, words[1:])) / max(n - 1, 1), max(n - 1, 0)),
        _logit(1 - pairs / max(n - 1, 1) if n > 1 else 0, max(n - 1, 0)),
        math.log((chars + 1) / (n + 1)),
        _logit(max(letters, 0) / max(chars, 1), chars),
        _logit(capitals / max(n, 1), n),
        _logit(sum(map(str.istitle, words)) / max(n, 1), n),
        _logit(min(1, symbols / max(n, 1)), n),
        _logit(min(1, (stops + text.count(",")) / max(n, 1)), n),
        math.log((n + 1) / (stops + 1)),
        math.log((n + 1) / (text.count("\n") + 1)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Class priors, means and inverse Cholesky factors of the two classes."""

    log_weight: tuple[float, float]
    means: np.ndarray
    whiten: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row of statistics."""
        density = [w - 0.5 * (((rows - m) @ inverse.T) ** 2).sum(axis=1)
                   for w, m, inverse in zip(self.log_weight, self.means, self.whiten, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ``doc_id`` and ``text`` into ``doc_id`` and ``statistics``."""
    for piece in (x for batch in batches for x in pieces(batch)):
        found = [statistics(x) for x in strings(piece.column("text"))]
        yield pa.record_batch([piece.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its ``statistics``; a frame without texts holds them already."""
    if "text" not in docs.columns:
        return docs.select("doc_id", "statistics")
    return docs.select("doc_id", "text").mapInArrow(
        _described, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


def moments(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``label`` the sums of products of the statistics of its documents.

    Column ``i_j`` belongs to the statistics ``i`` and ``j``, counted from 1; number 0 is the constant 1, so ``0_0``
    is the number of documents.  Spark sums them itself: a second Python step in the same task would take a second
    process, which stays and holds memory for as long as the executor is busy.
    """
    size = len(FEATURES) + 1
    joined = document_statistics(docs).join(labels, "doc_id").select(
        "label", F.lit(1.0).alias("0"), *[F.col("statistics")[i].alias(str(i + 1)) for i in range(size - 1)])
    return joined.groupBy("label").agg(*[F.sum(F.col(str(i)) * F.col(str(j))).alias(f"{i}_{j}") for i in range(size) for j in range(i, size)])


def fit(docs: DataFrame, labels: DataFrame, pooled: float = 0.3, diagonal: float = 0.05) -> Discriminant:
    """Learn from all documents that ``labels`` (doc_id, label 0 or 1) marks.

    ``pooled`` and ``diagonal`` are the shares of each class covariance taken
    from the pooled covariance and from its diagonal.  A class without rows
    gets the pooled moments; without any labelled row every text scores 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).select("doc_id", "label")
    size = len(FEATURES) + 1
    total = np.zeros((2, size, size))
    for row in moments(docs, known).collect():  # one row per class
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = row[1:]
        total[int(row["label"])] = upper + np.triu(upper, 1).T
    both = total.sum(axis=0)
    counts = total[:, 0, 0]
    means = np.array([(t if t[0, 0] else both)[0, 1:] / max((t if t[0, 0] else both)[0, 0], 1) for t in total])
    scatter = [t[1:, 1:] - t[0, 0] * np.outer(m, m) for t, m in zip(total, means, strict=True)]
    within = sum(scatter) / max(both[0, 0], 1) + 1e-6 * np.eye(size - 1)
    weights, whiten = [], []
    for n, s in zip(counts, scatter, strict=True):
        own = s / n if n else within
        factor = np.linalg.cholesky((1 - pooled - diagonal) * own + pooled * within + diagonal * np.diag(np.diag(within)))
        weights.append(math.log((n + 1) / (both[0, 0] + 2)) - np.log(np.diag(factor)).sum())
        whiten.append(np.linalg.inv(factor))
    return Discriminant((weights[0], weights[1]), means, np.array(whiten))


def score(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Every document with its probability of being good: ``doc_id, score``.

    ``docs`` has the texts or, where they were described before, the rows of ``document_statistics``.
    """
    source = "text" if "text" in docs.columns else "statistics"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _described(batches) if source == "text" else batches:
            rows = piece.column("statistics").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch([piece.column("doc_id"), pa.array(model.probability(rows))], ["doc_id", "score"])

    return docs.select("doc_id", source).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Discriminant, threshold: float) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns, filtered where they are read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (x for batch in batches for x in pieces(batch)):
            rows = np.array([statistics(x) for x in strings(piece.column("text"))], dtype=float)
            yield piece.filter(pa.array(model.probability(rows.reshape(-1, len(FEATURES))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` equal folds, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_from_tables(spark: SparkSession, docs: DataFrame, root: str) -> Discriminant:
    """Learn from the table ``labels`` under ``root``, leaving out the held-out quarter."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~in_fold(F.col("doc_id"), 4, 2))
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score all documents; ``held_out`` marks the quarter whose labels were not used.

    Describing the texts is nearly all of the work, so training and scoring share one stored table of statistics.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    described = stored(document_statistics(docs), "document-statistics")
    scored = score(described, fit_from_tables(spark, described, root))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
