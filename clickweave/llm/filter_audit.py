"""Show how text filters interact: what each removes alone, after others, and in any order.

Every document gets one bit per filter it fails.  Documents of a part of the
corpus with the same bits form one cell, so a part has at most 32 cells however
many documents it holds.  A Gray-code walk then visits all sets of filters,
turning one filter on or off at a time: each cell counts the active filters it
fails, and the running number of survivors changes by the cells whose counter
leaves or reaches zero.  The survivors of the 32 sets are kept; what a filter
removes after others is the difference of two of them.

The filters fail a text with fewer than 100 words (A), with fewer than 80
distinct words in 100 (B), with more than 10 per cent capital letters A-Z (C),
with any of ``#$%&*|`` (D), or equal to the text of a smaller ``doc_id`` (E).

A null text is empty and fails A alone, or E as well; a null part is the empty
string.  Rows that repeat a ``doc_id`` are no copies of each other.  Rows without
one come after all others.  Documents without a label are neither good nor
toxic.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.texts import pieces, strings

FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")
_CAPITALS = bytes(range(65, 91))


def failures(text: str) -> int:
    """The filters A to D that a text fails, A as the lowest bit."""
    data = text.encode()
    words = data.split()
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 10 * len(text)) << 2
            | (len(data.translate(None, b"#$%&*|")) < len(data)) << 3)


def document_failures(docs: DataFrame) -> DataFrame:
    """Every document with its filters: ``doc_id, part, failed``; ``docs`` has ``doc_id, text, part``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (x for batch in batches for x in pieces(batch)):
            texts = strings(piece.column("text"))
            yield pa.record_batch([
                piece.column("doc_id"), piece.column("part"), pa.array([failures(x) for x in texts], pa.int32()),
                pa.array([hashlib.blake2b(x.encode(), digest_size=16).digest() for x in texts], pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.coalesce("part", F.lit("")).alias("part")).mapInArrow(
        run, f"doc_id {kind}, part string, failed int, digest binary")
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "same")
    # joined by text and id together, so that thousands of copies of one text spread over all tasks
    original = (found["digest"] == first["same"]) & found["doc_id"].eqNullSafe(first["first"])
    copy = F.when(F.col("same").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return found.join(first, original, "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def survivors(failed: np.ndarray, amounts: np.ndarray, filters: int) -> np.ndarray:
    """What passes each set of filters, one row per set; cells fail the filters in ``failed`` and hold ``amounts``."""
    states = np.empty((1 << filters, amounts.shape[1]), dtype=np.int64)
    counter = np.zeros(len(failed), dtype=np.int64)
    active, alive = 0, amounts.sum(axis=0)
    states[0] = alive
    for turn in range(1, 1 << filters):
        toggled = turn & -turn
        active ^= toggled
        concerned = failed & toggled > 0
        if active & toggled:
            alive = alive - amounts[concerned & (counter == 0)].sum(axis=0)
            counter[concerned] += 1
        else:
            counter[concerned] -= 1
            alive = alive + amounts[concerned & (counter == 0)].sum(axis=0)
        states[active] = alive
    return states


def interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step in that order.

    ``cells`` has ``part``, ``failed`` and the counts ``documents, good, toxic``,
    one row per part and set of failed filters.  Per step: documents ``kept``
    after it, ``removed`` by it, ``redundant`` (failing its filter but removed
    before), ``unique_fails`` (failing its filter only), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what its filter removes
    summed over all orders.
    """
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    orders = list(permutations(range(len(filters))))

    def run(cells: pa.Table) -> pa.Table:
        failed = cells.column("failed").to_numpy()
        amounts = np.stack([cells.column(x).to_numpy() for x in MEASURES], axis=1)
        states = survivors(failed, amounts, len(filters))
        failing = [amounts[failed >> f & 1 == 1, 0].sum() for f in range(len(filters))]
        alone = [amounts[failed == 1 << f, 0].sum() for f in range(len(filters))]
        rows, shares = [], np.zeros(len(filters), dtype=np.int64)
        for order in orders:
            before = 0
            for f in order:
                after = before | 1 << f
                removed, good, toxic = states[before] - states[after]
                shares[f] += removed
                rows.append((states[after, 0], removed, failing[f] - removed, alone[f], good, toxic))
                before = after
        columns = [*np.array(rows, dtype=np.int64).T, np.concatenate([shares[[*order]] for order in orders])]
        labels = ["".join(filters[f] for f in order) for order in orders for _ in order]
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        part = cells.column("part")[0].as_py()
        return pa.table([pa.array([part] * len(labels), pa.string()), pa.array(labels), pa.array(steps), *map(pa.array, columns)],
                        ["part", "filter_order", "step", *names])

    counts = ", ".join(f"{x} long" for x in names)
    return cells.select("part", "failed", *MEASURES).groupBy("part").applyInArrow(run, f"part string, filter_order string, step int, {counts}")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the five text filters on ``docs``, with what ``labels`` (doc_id, quality, toxic) say of the losses."""
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = document_failures(docs)
    cells = found.join(known, found["doc_id"] == known["id"], "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return interactions(cells)


def language_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the filters on all documents, per language."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", F.col("lang").alias("part"))
    return audit_filters(docs, spark.read.parquet(f"{root}/labels.parquet"))
