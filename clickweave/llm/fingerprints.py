"""Document fingerprints by consistent weighted sampling.

A text is a set of words with weights: a word counts as often as it occurs,
times the square of its length, since long words tell texts apart.  For each of
SAMPLES independent draws, gamma and uniform variates derived from the word's
hash turn the weight into a value, and the word with the smallest value is the
draw's sample.  Two texts agree in a draw with a probability equal to their
generalised Jaccard similarity (the sum of the smaller weights over the sum of
the larger), so the share of equal samples estimates it.

A fingerprint is SAMPLES 16-bit samples in hexadecimal.  Equal texts have equal
fingerprints; texts without words, null among them, all have the zero one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.storage import stored
from clickweave.llm.texts import hash_words, mix, pieces, strings

SAMPLES = 48
BLOCK_BYTES = 1 << 22  # texts are fingerprinted in blocks of this size, which share their words' draws
_SALTS = mix(np.arange(1, 3 * SAMPLES + 1, dtype=np.uint64)).reshape(3, SAMPLES)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Values in (0, 1) from 32-bit integers."""
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -32)


def draws(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per weighted word and draw: the drawn value (upper half, ordered) with the sample it stands for (lower half)."""
    rate, level, last = (mix(words[:, None] ^ salts) for salts in _SALTS)
    low = np.uint64(0xFFFFFFFF)
    rate = -np.log(_uniform(rate >> np.uint64(32)) * _uniform(rate & low))
    level = -np.log(_uniform(level >> np.uint64(32)) * _uniform(level & low))
    shift = _uniform(last >> np.uint64(32))
    step = np.floor(np.log(weights.astype(np.float32))[:, None] / rate + shift)
    value = np.maximum(level * np.exp(-rate * (step - shift + 1)), np.float32(1e-37))
    sample = (last + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E37)) & np.uint64(0xFFFF)
    return (value.view(np.uint32).astype(np.uint64) << np.uint64(32)) | sample


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES 16-bit samples per text."""
    out = np.zeros((len(texts), SAMPLES), dtype=">u2")
    words = hash_words(texts)
    if not len(words.hashes):
        return out
    known, at, term = np.unique(words.hashes, return_index=True, return_inverse=True)
    lengths = (words.stop - words.start)[at]
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    cells, counts = np.unique(owner * len(known) + term, return_counts=True)
    owner, term = cells // len(known), cells % len(known)
    pairs, cell = np.unique(term * (1 << 32) + counts, return_inverse=True)
    term, counts = pairs >> 32, pairs & 0xFFFFFFFF
    table = np.concatenate([draws(known[term[i:i + 1024]], counts[i:i + 1024] * lengths[term[i:i + 1024]].astype(float) ** 2)
                            for i in range(0, len(pairs), 1024)])
    filled, start = np.unique(owner, return_index=True)
    for i, begin, end in zip(filled, start, [*start[1:], len(cell)], strict=True):
        out[i] = table[cell[begin:end]].min(axis=0) & np.uint64(0xFFFF)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples per row: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=BLOCK_BYTES):
                found = [x.tobytes().hex() for x in fingerprints(strings(piece.column("text")))]
                yield pa.record_batch([piece.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def edited(text: str, following: str) -> str:
    """The text with its last half of characters replaced by as many from the start of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result columns of documents that are given with the text that follows each."""
    changed = [edited(a, b) for a, b in zip(texts, following, strict=True)]
    found = fingerprints([*texts, *changed, following[-1]])
    own, other = found[:len(texts)], found[len(texts):-1]
    after = np.concatenate([own[1:], found[-1:]])
    return [ids, pa.array([len(x) for x in texts], pa.int64()), pa.array(changed, pa.string()),
            pa.array([x.tobytes().hex() for x in own], pa.string()), pa.array([x.tobytes().hex() for x in other], pa.string()),
            pa.array(likeness(own, other)), pa.array(likeness(own, after))]


def follow_edits(docs: DataFrame) -> DataFrame:
    """Compare each document with an edited form of itself and with its neighbour.

    Documents stand in descending order of ``doc_id`` (equal ids by text, null
    last), the first following the last.  Texts are moved once, into ranges of
    that order; only the first and last text of each range are kept to join
    the ranges afterwards.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [x.split()[0] for x in result.split(", ")]

    def digested(columns: list[pa.Array]) -> list[pa.Array]:
        columns[2] = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in columns[2].to_pylist()], pa.string())
        return columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def edge(name: str, doc: pa.Array, text: str) -> pa.RecordBatch:
            return pa.record_batch([doc, *(pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())),
                                    pa.array([part], pa.int32()), pa.array([name], pa.string()), pa.array([text], pa.string())],
                                   [*names, "part", "edge", "text"])

        ids, texts = None, []
        for batch in batches:
            for piece in pieces(batch, limit=BLOCK_BYTES):
                new = strings(piece.column("text"))
                if ids is None:
                    yield edge("first", piece.column("doc_id").slice(0, 1), new[0])
                    ids = piece.column("doc_id").slice(0, 0)
                ids, texts = pa.concat_arrays([ids, piece.column("doc_id")]), texts + new
                if len(texts) > 1:
                    done = digested(_compare(ids.slice(0, len(texts) - 1), texts[:-1], texts[1:]))
                    n = len(texts) - 1
                    yield pa.record_batch([*done, pa.array([part] * n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())],
                                          [*names, "part", "edge", "text"])
                    ids, texts = ids.slice(n), texts[-1:]
        if ids is not None:
            yield edge("last", ids, texts[0])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield pa.record_batch(digested(_compare(row.column("doc_id"), strings(row.column("text")), strings(row.column("following")))), names)

    order = [F.col("doc_id").desc_nulls_last(), F.col("text").desc_nulls_last()]
    # ranges are cut by id alone: Spark samples the sort keys on the driver, which texts would fill
    rows = stored(docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
                  .mapInArrow(run, f"{result}, part int, edge string, text string"), "fingerprints")
    firsts = rows.where("edge = 'first'").select("part", F.col("text").alias("following"))
    turn = Window.orderBy("part")  # one row per range
    parts = firsts.select("part").withColumn("next", F.coalesce(F.lead("part").over(turn), F.min("part").over(Window.partitionBy())))
    last = (rows.where("edge = 'last'").select("doc_id", "text", "part").join(parts, "part")
            .join(firsts.withColumnRenamed("part", "next"), "next").select("doc_id", "text", "following"))
    return rows.where("edge is null").select(*names).unionByName(last.mapInArrow(join_up, result))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents, their edited forms, and how alike the fingerprints are."""
    return follow_edits(spark.read.parquet(f"{root}/documents.parquet"))
