"""Score texts with a Katz backoff n-gram model counted over the whole corpus.

Counts are discounted by Good-Turing estimates; what a history loses goes to the
words never seen after it, in proportion to their probability after the history
without its first word, with a backoff weight that makes the probabilities of
each history sum to one exactly.  A text's tokens are its words, A-Z in lower
case, and one end.  All words that training lacks share one outcome of the
vocabulary.

Texts are hashed once, in blocks of a few megabytes.  For each size in turn, the
blocks send their distinct n-grams, as arrays, to the part of the hash range that
counts them, and get the counts in the whole corpus back.  With the counts of all
sizes at each position, an n-gram seen in training has its probability; only the
histories of the others need sums over their continuations, which are plain rows.
A frequent word or history is one entry of a block, so none has to fit one task.

Null and empty texts consist of the end alone.  Rows without a ``doc_id`` and
repeated rows are scored like others, each row by itself; other columns are
ignored.  An empty table gives no rows; without training texts every word has
probability one, as the only outcome known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.quality import in_fold
from clickweave.llm.texts import hash_words, mix, pieces, strings
from clickweave.session import run_dir

ORDER = 3
RELIABLE = 5  # counts above this are discounted by half a count only
BLOCK_BYTES = 4 << 20  # text whose n-grams are looked up together
PART_TOKENS = 2_000_000  # tokens of the corpus for each part of the hash range
LARGE = 127
PASSES = 6  # over the blocks, each with its share of them, to bound the shuffle files
END, WORDS = np.uint64(0), np.uint64(64)  # values between them stand for histories without words
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Model(NamedTuple):
    """What all texts share: training tokens, texts and distinct words, and what is taken off a count, by size and count."""

    tokens: int
    texts: int
    vocabulary: int
    lost: list[np.ndarray]
    unknown: float


class Level(NamedTuple):
    """The n-grams of one size that end at each position of a block."""

    history: np.ndarray
    count: np.ndarray
    total: np.ndarray  # training tokens that follow the history
    lost: np.ndarray
    chance: np.ndarray  # without the backoff weights
    tested: np.ndarray  # whether texts outside training hold the history


class Scratch:
    """Tables of one run, in a folder of its own."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, run_dir(spark, "backoff-model")

    def store(self, name: str, frames: Iterable[DataFrame]) -> DataFrame:
        """Write frames one after the other into one table, dropping the shuffle files of each at once."""
        before = self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            for frame in frames:
                frame.write.mode("append").option("compression", "zstd").parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def _lists(values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def _flat(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    values = table.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False)


def _counts(values: np.ndarray, lengths: np.ndarray | list[int]) -> dict[str, pa.ListArray]:
    """Lists of counts as single bytes, since nearly all are small; those of LARGE and more follow in ``large``."""
    large = values >= LARGE
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return {"counts": _lists(np.minimum(values, LARGE).astype(np.int8), lengths),
            "large": _lists(values[large], np.bincount(rows[large], minlength=len(lengths)))}


def _flat_counts(table: pa.Table) -> np.ndarray:
    counts = _flat(table, "counts").astype(np.int64)
    counts[counts == LARGE] = _flat(table, "large")
    return counts


def _tokens(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _flat(block, "words").view(np.uint64)[_flat(block, "tokens")]


def hashed_blocks(docs: DataFrame) -> DataFrame:
    """The tokens of all texts, a row for each block, as places in the block's list of words.

    ``block`` is the number of the first text; the others follow.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=BLOCK_BYTES):
                found = hash_words(strings(piece.column("text")))
                tokens = np.insert(np.maximum(found.hashes, WORDS), found.first[1:], END)
                words, places = np.unique(tokens, return_inverse=True)
                lengths = np.diff(found.first) + 1
                learnt = piece.column("train").fill_null(False)
                yield pa.record_batch({
                    "block": piece.column("row")[:1], "size": pa.array([len(tokens)]),
                    "learnt_texts": pa.array([learnt.true_count]), "learnt_tokens": pa.array([int(lengths[learnt.to_numpy(zero_copy_only=False)].sum())]),
                    "doc_ids": _lists(piece.column("doc_id"), [len(piece)]), "train": _lists(learnt, [len(piece)]),
                    "lengths": _lists(lengths, [len(piece)]), "words": _lists(words.view(np.int64), [len(words)]),
                    "tokens": _lists(places.astype(np.int32), [len(tokens)])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "train", F.monotonically_increasing_id().alias("row")).mapInArrow(
        split, f"block long, size long, learnt_texts long, learnt_tokens long, doc_ids array<{kind}>, train array<boolean>, "
               "lengths array<long>, words array<long>, tokens array<int>")


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the n-gram that ends at each position and of its history, for each size."""
    first = np.cumsum(lengths) - lengths
    sizes = [(tokens, np.zeros_like(tokens))]
    for n in range(2, order + 1):
        history = np.roll(sizes[-1][0], 1)
        history[first] = n
        sizes.append((mix(history * np.uint64(0x9E3779B97F4A7C15) + tokens), history))
    return sizes


def count_ngrams(blocks: DataFrame, n: int, parts: int) -> DataFrame:
    """Training counts of the distinct n-grams of each block, in the order of their hashes: ``n, block, part, counts, large, tested``.

    ``tested`` tells whether a text outside training holds the n-gram.  A row
    without a block has in ``large`` the number of distinct n-grams by count, the
    last one for all counts above RELIABLE + 1.
    """
    bounds = np.array([(1 << 64) * i // parts for i in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1)
                lengths = _flat(block, "lengths")
                keys, which = np.unique(_ngrams(_tokens(block), lengths, n)[-1][0], return_inverse=True)
                learnt = np.repeat(_flat(block, "train"), lengths)
                counts = np.bincount(which[learnt], minlength=len(keys))
                sizes = np.diff(np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]))
                yield pa.record_batch({
                    "block": pa.array(np.repeat(block.column("block").to_numpy(), parts)), "part": pa.array(np.arange(parts)),
                    "keys": _lists(keys.view(np.int64), sizes), **_counts(counts, sizes),
                    "tested": _lists(np.bincount(which[~learnt], minlength=len(keys)) > 0, sizes)})

    def count(asked: pa.Table) -> pa.Table:
        keys, which = np.unique(_flat(asked, "keys"), return_inverse=True)
        counts = np.bincount(which, _flat_counts(asked), len(keys)).astype(np.int64)
        tested = np.bincount(which, _flat(asked, "tested"), len(keys)) > 0
        kinds = np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[1:]
        sizes = asked.column("keys").combine_chunks().value_lengths().to_numpy()
        answers = pa.table({
            "n": pa.array(np.full(len(asked), n, np.int32)), "block": asked.column("block"), "part": asked.column("part"),
            **_counts(counts[which], sizes), "tested": _lists(tested[which], sizes)})
        summary = {"n": [n], "block": [None], "part": [None], "counts": [[]], "large": [kinds.tolist()], "tested": [[]]}
        return pa.concat_tables([answers, pa.table(summary, schema=answers.schema)])

    lists = "counts array<tinyint>, large array<long>, tested array<boolean>"
    return blocks.select("block", "lengths", "train", "words", "tokens").mapInArrow(
        ask, f"block long, part long, keys array<long>, {lists}").groupBy("part").applyInArrow(count, f"n int, block long, part long, {lists}")


def discounts(counts_of_counts: list[float]) -> np.ndarray:
    """The share of a count of 1 to RELIABLE that Good-Turing estimates keep, by Katz's formula.

    Where copies in the corpus leave the estimate outside 0 to 1, half a count is taken off.
    """
    n = counts_of_counts
    out = []
    for r in range(1, RELIABLE + 1):
        simple = 1 - 0.5 / r
        if not n[0] or not n[r - 1] or not n[r]:
            out.append(simple)
            continue
        tail = (RELIABLE + 1) * n[RELIABLE] / n[0]
        kept = ((r + 1) * n[r] / n[r - 1] / r - tail) / (1 - tail) if tail < 1 else 0
        out.append(kept if 0 < kept < 1 else simple)
    return np.array(out)


def _model(blocks: DataFrame, counted: DataFrame, order: int) -> Model:
    texts, tokens = (x or 0 for x in blocks.agg(F.sum("learnt_texts"), F.sum("learnt_tokens")).first())
    kinds = np.zeros((order, RELIABLE + 2))
    rows = counted.where("block is null").select("n", F.posexplode("large").alias("at", "kinds"))
    for n, at, found in rows.groupBy("n", "at").agg(F.sum("kinds")).collect():
        kinds[n - 1, at] = found
    lost = [np.array([0, *(np.arange(1, RELIABLE + 1) * (1 - discounts(x.tolist()))), 0.5]) for x in kinds]
    freed = kinds[0, :RELIABLE] @ lost[0][1:-1] + kinds[0, RELIABLE:].sum() / 2
    return Model(tokens, texts, int(kinds[0].sum()), lost, freed / tokens if tokens else 1.0)


def _levels(block: pa.Table, counted: pa.Table, model: Model) -> list[Level]:
    """The n-grams at each position of a block, by size.

    An n-gram seen in training has its discounted share of the history; any other
    has the probability of its suffix, still without the history's backoff weight.
    """
    lengths = _flat(block, "lengths")
    first = np.cumsum(lengths) - lengths
    out: list[Level] = []
    total, tested, chance = np.full(lengths.sum(), model.tokens), None, model.unknown
    for n, (keys, history) in enumerate(_ngrams(_tokens(block), lengths, len(model.lost)), 1):
        own = counted.filter(pc.equal(counted.column("n"), n)).sort_by("part")
        which = np.unique(keys, return_inverse=True)[1]
        count = _flat_counts(own)[which]
        lost = model.lost[n - 1][np.minimum(count, RELIABLE + 1)]
        chance = np.where(count > 0, (count - lost) / np.maximum(total, 1), chance)
        out.append(Level(history, count, total, lost, chance, tested))
        total, tested = np.roll(count, 1), np.roll(_flat(own, "tested")[which], 1)
        total[first], tested[first] = model.texts, True
    return out


def _backoff_sums(levels: list[Level], learnt: np.ndarray) -> pa.StructArray:
    """What a block adds to the histories that texts outside training hold.

    ``freed`` is what discounts take off their counts, ``covered`` the probability of
    the words seen after them by the shorter history.
    """
    sums = [(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))]
    for lower, level in pairwise(levels):
        use = learnt & level.tested
        known, which = np.unique(level.history[use], return_inverse=True)
        # an n-gram adds its share at each of its occurrences, so that no step needs the distinct ones
        sums.append((known, *(np.bincount(which, x[use] / level.count[use], len(known)) for x in (level.lost, lower.chance))))
    history, freed, covered = (np.concatenate(x) for x in zip(*sums, strict=True))
    return pa.StructArray.from_arrays([pa.array(history.view(np.int64)), pa.array(freed), pa.array(covered)], ["history", "freed", "covered"])


def score_blocks(blocks: DataFrame, counted: DataFrame, model: Model) -> DataFrame:
    """Score every text but for the weights of the histories in ``backed_off``.

    The first text of a block also has the block's ``sums`` for these weights.
    """
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        lengths = _flat(block, "lengths")
        first, text = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
        levels = _levels(block, answers, model)
        logs = np.log10(levels[-1].chance)
        at, histories = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for level in levels[1:]:
            unseen = np.flatnonzero((level.count == 0) & (level.total > 0))
            logs[unseen] -= np.log10(level.total[unseen])
            at.append(text[unseen])
            histories.append(level.history[unseen])
        sums = _backoff_sums(levels, np.repeat(_flat(block, "train"), lengths))
        by_text = np.argsort(np.concatenate(at), kind="stable")
        words = levels[0].count
        base = np.log10((words + 1) / (model.tokens + model.vocabulary + 1))
        return pa.table({
            "row": block.column("block")[0].as_py() + np.arange(len(lengths)), "doc_id": block.column("doc_ids").combine_chunks().flatten(),
            "n_tokens": lengths, "n_known": np.add.reduceat((words > 0).astype(np.int64), first), "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(logs, first),
            "backed_off": _lists(np.concatenate(histories)[by_text].view(np.int64), np.bincount(np.concatenate(at), minlength=len(lengths))),
            "sums": _lists(sums, [len(sums)] + [0] * (len(lengths) - 1))})

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        score, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, backed_off array<long>, "
               "sums array<struct<history: long, freed: double, covered: double>>")


def log_probabilities(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text with the model of n-grams up to ``order`` learnt from the rows marked ``train``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: the
    log10 probabilities of the text under add-one unigrams and under the model.
    """
    scratch = Scratch(docs.sparkSession)
    blocks = scratch.store("blocks", [hashed_blocks(docs)])
    parts = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // PART_TOKENS
    counted = scratch.store("counts", (count_ngrams(blocks, n, parts) for n in range(1, order + 1)))
    model = _model(blocks, counted, order)
    turn = F.pmod(F.xxhash64("block"), F.lit(PASSES))
    shares = [(blocks.select("block", "doc_ids", "train", "lengths", "words", "tokens").where(turn == i),
               counted.where(F.col("block").isNotNull() & (turn == i))) for i in range(PASSES)]
    scores = scratch.store("scores", (score_blocks(*x, model) for x in shares))
    scratch.drop("blocks", "counts")
    # log10 of the backoff weight times the history's count
    weight = F.log10(F.sum("freed") / F.greatest(1 - F.sum("covered"), F.lit(1e-12))).alias("weight")
    sums = scores.select(F.inline("sums"))
    weights = scratch.store("weights", [sums.where(half).groupBy("history").agg(weight) for half in ("history < 0", "history >= 0")])
    backed_off = scores.select("row", F.explode("backed_off").alias("history")).join(weights, "history").groupBy("row").agg(F.sum("weight").alias("weight"))
    return scores.join(backed_off, "row", "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; ``held_out`` marks the seventh that the model did not learn from."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("train", ~held_out)
    return log_probabilities(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
