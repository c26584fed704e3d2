"""Toxicity scores from a weighted lexicon.

The lexicon holds beginnings of words, each with a weight.  Texts are folded
first, so that look-alike letters and digits written for letters change nothing,
and are then searched for all entries at once with an Aho-Corasick automaton.
Exception phrases, words and word pairs known from harmless texts, cancel the
entries inside them.  The summed weight and its density in the text become a
probability through a logistic curve.

The lexicon is learnt from labelled texts, at most FIT_ROWS of each class.
Candidates are word beginnings that take up a far larger share of toxic texts
than of others.  From these, entries are chosen one by one: each toxic text counts
less the more entries it already holds, so that words which merely accompany the
real ones stay out.  Near copies of a text train once.

Null texts, empty texts and texts without letters hold no entry and get the
lowest score.  Rows that repeat a ``doc_id`` are scored like others; rows
without one, or without a label, never train.  Of equally strong entries the
longest, then the first by spelling is taken.  Without toxic rows in training every
text scores 0.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.near_duplicates import shingles
from clickweave.llm.quality import in_fold
from clickweave.llm.storage import stored
from clickweave.llm.texts import pieces, strings

FIT_ROWS = 5_000  # labelled texts of each class that train at most, chosen by a hash of their id
CANDIDATES = 20_000  # word beginnings that are considered as entries at most, strongest first
SHORTEST, LONGEST = 3, 12  # letters of an entry
RATIO = 8  # an entry's share of toxic texts against its share of others, at least
SMOOTHING = 20  # words added to the length of every text, so that short ones do not outweigh others

# letters of other scripts that look like Latin ones, and digits written for letters
LETTERS = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
           "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
# full-width and mathematical letters stand for plain ones
_STYLED = {c: unicodedata.normalize("NFKC", c).lower() for c in map(chr, [*range(0xFF10, 0xFF5B), *range(0x1D400, 0x1D800)])}
_FOLDED = str.maketrans({c: DIGITS.get(x, x) for c, x in (LETTERS | _STYLED).items() if x.isalnum()})
_UNUSUAL = re.compile("[\u0370-\u04ff\uff10-\uff5a\U0001d400-\U0001d7ff]")
_WORD = re.compile(r"\w+")


def folded(text: str) -> list[str]:
    """The words of a text in lower case, with look-alikes and digits as the letters they stand for."""
    text = text.lower()
    if not text.isascii() and _UNUSUAL.search(text):
        text = text.translate(_FOLDED)
    for digit, letter in DIGITS.items():
        text = text.replace(digit, letter)
    return _WORD.findall(text.replace("_", " "))


@dataclass(frozen=True)
class Lexicon:
    """Weighted word beginnings, exception phrases, and the curve from a text's two measures to a probability."""

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        """Finds entries (by their weight) and exceptions (None) in words joined by single spaces."""
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def measures(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Logarithms of the summed weight of a text's entries and of this sum per word."""
        words = folded(text)
        hits, harmless = [], []
        for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                harmless.append((end - length + 1, end))
            else:
                hits.append((end - length + 1, weight))
        if harmless:
            hits = [(at, weight) for at, weight in hits if not any(a <= at < b for a, b in harmless)]
        total = sum(weight for _, weight in hits)
        return math.log1p(total), math.log1p(1000 * total / (len(words) + SMOOTHING))

    def probability(self, measures: np.ndarray) -> np.ndarray:
        """Probability of being toxic per row of measures."""
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + measures @ np.array(self.curve[1:]), -700, 700)))


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Labelled texts to learn from, without near copies: ``text, label``."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = known.where("label = 1").orderBy(*by_hash).limit(rows).union(known.where("label = 0").orderBy(*by_hash).limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (x for batch in batches for x in pieces(batch)):
            found, begin = shingles(strings(piece.column("text")))
            least = [int(found[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(begin, begin[1:], strict=False)]
            yield piece.append_column("family", pa.array(least, pa.int64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")  # at most twice ``rows`` ids
    return stored(texts.mapInArrow(run, f"doc_id {kind}, text string, label int, family long").groupBy("family")
                  .agg(F.min_by(F.struct("text", "label"), "doc_id").alias("x")).select("x.text", "x.label"), "toxicity-sample")


def _candidates(sample: DataFrame) -> dict[str, float]:
    """Word beginnings with a far larger share of toxic texts than of others, and the logarithm of that ratio.

    A beginning that ends in a space is a whole word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: tuple[Counter, Counter] = Counter(), Counter()
        for piece in (x for batch in batches for x in pieces(batch)):
            for text, label in zip(strings(piece.column("text")), piece.column("label").to_pylist(), strict=True):
                words = folded(text)
                for word, n in Counter(words).items():
                    shares[label][word] += n / (len(words) + SMOOTHING)
        known = list(shares[0].keys() | shares[1].keys())
        yield pa.record_batch([pa.array(known, pa.string()), *(pa.array([x[w] for w in known], pa.float64()) for x in shares)], ["word", "other", "toxic"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    others, toxic = (sizes.get(x, 0) + 1 for x in (0, 1))
    length = F.explode(F.sequence(F.lit(SHORTEST), F.least(F.length("word") + 1, F.lit(LONGEST)))).alias("length")
    words = sample.mapInArrow(run, "word string, other double, toxic double").groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    starts = (words.where(F.length("word") >= SHORTEST).select("*", length).groupBy(F.expr("substring(word || ' ', 1, length)").alias("entry"))
              .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    weight = F.log((F.col("toxic") + 0.02) / toxic) - F.log((F.col("other") + 0.02) / others)
    strongest = starts.select("entry", F.round(weight, 6).alias("weight"), "toxic").where(F.col("weight") > math.log(RATIO)).orderBy(
        F.round(F.col("toxic") * F.col("weight"), 6).desc(), F.length("entry").desc(), "entry").limit(CANDIDATES)
    return {r["entry"]: r["weight"] for r in strongest.collect()}


def choose(weights: dict[str, float], texts: list[list[str]], fade: float = 0.5, least: float = 5.0) -> dict[str, float]:
    """Choose entries from candidates by the toxic texts that hold them.

    A text counts ``fade`` times as much with every entry chosen in it; entries
    that add less than ``least`` are left out.  A longer word beginning that
    explains nearly as much as a shorter one is taken instead of it, a whole
    word only where no beginning does.
    """
    places: dict[str, list[int]] = {}
    for i, own in enumerate(texts):
        for entry in own:
            places.setdefault(entry, []).append(i)
    where = {entry: np.array(own) for entry, own in places.items()}
    left, chosen = np.ones(len(texts)), {}
    gain = lambda entry: float(left[where[entry]].sum()) * weights[entry]
    queue = [(-gain(x), -len(x), x) for x in where]
    heapq.heapify(queue)
    while queue:
        _, length, entry = heapq.heappop(queue)
        if any(entry.startswith(x) or x.startswith(entry) for x in chosen):
            continue
        now = gain(entry)
        if queue and now < -queue[0][0] - 1e-9:  # worth less since it was queued
            heapq.heappush(queue, (-now, length, entry))
            continue
        if now < least:
            break
        entry = max((x for x in where if x.startswith(entry) and gain(x) >= 0.85 * now), key=lambda x: (x[-1] != " ", len(x), gain(x), x))
        chosen[entry] = weights[entry]
        left[where[entry]] *= fade
    return chosen


def _held(sample: DataFrame, lexicon: Lexicon) -> list[list[str]]:
    """The entries that each toxic text of the sample holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for entry in lexicon.entries:
            automaton.add_word(f" {entry}", entry)
        automaton.make_automaton()
        for batch in batches:
            found = [sorted({x for _, x in automaton.iter(f" {' '.join(folded(text))} ")}) for text in strings(batch.column("text"))]
            yield pa.record_batch([pa.array(found, pa.list_(pa.string()))], ["entries"])

    return [r["entries"] for r in sample.where("label = 1").mapInArrow(run, "entries array<string>").collect()]


def _harmless(sample: DataFrame, lexicon: Lexicon, uses: int = 3) -> frozenset[str]:
    """Words and word pairs that begin with an entry, known from at least ``uses`` harmless texts and no toxic one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for text, label in zip(strings(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                line, found = f" {' '.join(folded(text))} ", set()
                for end, (length, _) in automaton.iter(line):
                    start = end - length + 2
                    stop = line.index(" ", start)
                    found |= {line[start:stop], line[start:max(stop, line.find(" ", stop + 1))]}
                yield pa.record_batch([pa.array(sorted(found), pa.string()), pa.array([label] * len(found), pa.int32())], ["phrase", "label"])

    phrases = sample.mapInArrow(run, "phrase string, label int").groupBy("phrase").agg(F.max("label").alias("toxic"), F.count("*").alias("uses"))
    return frozenset(r["phrase"] for r in phrases.where(f"toxic = 0 and uses >= {uses}").orderBy(F.desc("uses"), "phrase").limit(CANDIDATES).collect())


def _curve(measures: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit the logistic curve by Newton's method, slightly regularised so that separable classes keep finite slopes."""
    rows, at = np.hstack([np.ones((len(measures), 1)), measures]), np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (chance - labels) + 0.01 * at
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(3)
        at = at - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(at.tolist())


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Lexicon | None:
    """Learn a lexicon from the documents that ``labels`` (doc_id, label 0 or 1) marks; None without toxic ones."""
    sample = _sample(docs, labels, rows)
    weights = _candidates(sample)
    entries = choose(weights, _held(sample, Lexicon(weights))) if weights else {}
    if not entries:
        return None
    lexicon = Lexicon(entries, _harmless(sample, Lexicon(entries)))
    measured = measures(sample.select("text", F.col("label").alias("doc_id")), lexicon).collect()  # at most twice ``rows``
    curve = _curve(np.array([r["measures"] for r in measured]), np.array([r["doc_id"] for r in measured]))
    return Lexicon(entries, lexicon.exceptions, curve)


def measures(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every document with the ``measures`` of its entries: ``doc_id, measures, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for piece in (x for batch in batches for x in pieces(batch)):
            found = np.array([lexicon.measures(x, automaton) for x in strings(piece.column("text"))])
            yield pa.record_batch([piece.column("doc_id"), pa.array(found.tolist(), pa.list_(pa.float64())), pa.array(lexicon.probability(found))],
                                  ["doc_id", "measures", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, measures array<double>, score double")


def score(docs: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Every document with its probability of being toxic: ``doc_id, score``."""
    if lexicon is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return measures(docs, lexicon).select("doc_id", "score")


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents; ``held_out`` marks the quarter whose labels were not used."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~in_fold(F.col("doc_id"), 4, 2))
    scored = score(docs, fit(docs, labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
