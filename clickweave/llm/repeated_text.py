"""Remove passages that occur more than once in a corpus, keeping the first occurrence.

A window is any run of MIN_WORDS consecutive words, with A-Z in lower case and
spacing and punctuation ignored.  A window that occurred before, by document id
and position, is a repeat, and exactly the words inside repeats are cut: a
repeated passage of MIN_WORDS words or more goes from its first to its last word,
wherever it starts or ends, and shorter phrases that happen to recur stay.  In
text that repeats itself within less than a window, an occurrence that overlaps
the first one is not a repeat.

Comparing all windows would take a row per word.  Each window has an anchor, the
smallest digest among its runs of ANCHOR_WORDS words, so equal windows have equal
anchors.  Up to MIN_WORDS neighbouring windows with the same anchor form a
stretch, about one per ten words.  Stretches whose anchor occurs once hold no repeat; equal stretches
repeat as a whole; only where different stretches share an anchor, at the edges
of passages, are single windows compared.

Results keep the positions of what was removed in the original text, counted in
characters.  Null and empty texts stay as they are.  Rows without a ``doc_id``
are neither searched nor changed; rows that repeat a ``doc_id`` and its text are
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.storage import stored
from clickweave.llm.texts import Words, hash_words, pieces, run_hashes, strings

MIN_WORDS = 25
ANCHOR_WORDS = 8
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
PLACE = ["doc_id", "text_hash", "start"]
RANGES = "array<struct<start:int,n:int>>"


def _owners(words: Words) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def _windows(owner: np.ndarray, length: int) -> np.ndarray:
    """The first word of every window; none crosses texts."""
    return np.flatnonzero(owner[:max(0, len(owner) - length + 1)] == owner[length - 1:])


def stretches(texts: list[str], length: int) -> tuple[np.ndarray, ...]:
    """The stretches of all texts: owner, anchor, digest, first word in the text, and number of windows."""
    words = hash_words(texts, SEPARATORS)
    owner = _owners(words)
    begin = _windows(owner, length)
    if not len(begin):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    size = min(ANCHOR_WORDS, length)
    least = run_hashes(words.hashes, np.arange(len(owner) - size + 1), np.arange(size, len(owner) + 1))
    covered = 1
    while covered < length - size + 1:
        step = min(covered, length - size + 1 - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchor = least[begin]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(begin) > 1)])
    at = np.arange(len(new))
    # an anchor that recurs at once makes a long run; cut so, its equal windows lie in different stretches or overlap
    new = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % length == 0)
    n = np.diff(np.concatenate([new, [len(begin)]]))
    start = begin[new]
    digest = run_hashes(words.hashes, start, start + n + length - 1)
    return owner[start], anchor[new].astype(np.int64), digest.astype(np.int64), start - words.first[owner[start]], n


def _in_ranges(words: Words, ranges: pa.Array) -> np.ndarray:
    """Which words start a window listed in their text's ranges."""
    sizes = pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False)
    start, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in ranges.flatten().flatten())
    start = start + np.repeat(words.first[:-1], sizes)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + n, -1)
    return np.cumsum(change[:-1]) > 0


def passages(texts: list[str], ranges: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The passages to cut, given each text's repeats: owner, and first and last position in characters."""
    words = hash_words(texts, SEPARATORS)
    owner, repeated = _owners(words), _in_ranges(words, ranges)
    begin = _windows(owner, length)
    digest = run_hashes(words.hashes, begin, begin + length)
    order = np.argsort(digest, kind="stable")
    begin, digest = begin[order], digest[order]
    # equal windows that overlap one another count from the first of them
    apart = np.concatenate([[True], (digest[1:] != digest[:-1]) | (np.diff(begin) >= length)])[:len(begin)]
    root = begin[apart][np.cumsum(apart) - 1]
    cut = begin[repeated[begin] & (repeated[root] | (begin - root >= length))]
    change = np.zeros(len(owner) + 1, np.int64)
    change[cut] += 1
    change[cut + length] -= 1
    inside = np.cumsum(change[:-1]) > 0
    edge = np.concatenate([[True], np.diff(owner) > 0, [True]])[:len(owner) + 1]
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])[:len(inside)]))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]])[:len(inside)]))
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    shift = characters[words.begin[owner[first]]]
    return owner[first], characters[words.start[first]] - shift, characters[words.stop[last]] - shift


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                owner, anchor, digest, start, n = stretches(strings(piece.column("text")), length)
                ids = piece.select(["doc_id", "text_hash"]).take(pa.array(owner))
                yield pa.record_batch([*ids.columns, pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(digest)],
                                      [*PLACE, "n", "anchor", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash long, start int, n int, anchor long, digest long")


def _single_windows(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The digests of the windows in ``ranges`` (doc_id, text_hash, ranges)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = hash_words(strings(piece.column("text")), SEPARATORS)
                begin = np.flatnonzero(_in_ranges(words, piece.column("ranges")))
                owner = _owners(words)[begin]
                ids = piece.select(["doc_id", "text_hash"]).take(pa.array(owner))
                yield pa.record_batch([*ids.columns, pa.array((begin - words.first[owner]).astype(np.int32)),
                                       pa.array(run_hashes(words.hashes, begin, begin + length).astype(np.int64))], [*PLACE, "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return texts.join(ranges, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "ranges").mapInArrow(
        run, f"doc_id {kind}, text_hash long, start int, digest long")


def _ranges(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).cast(RANGES).alias("ranges"))


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the windows that occurred before: ``doc_id, text_hash, ranges``.

    A range is the first word of a window and the number of windows from there on;
    ``text_hash`` is ``xxhash64`` of the text.
    """
    place = F.struct(*PLACE)
    found = stored(_stretches(docs, min_words), "stretches")
    # stored before they are joined, as Spark splits the partition of a common anchor only then
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("uses"), F.min("digest").alias("low"), F.max("digest").alias("high"))
                     .where("uses > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")), "shared-anchors")
    shared = stored(found.join(anchors, "anchor").drop("anchor"), "shared-stretches")
    first = stored(shared.groupBy("digest").agg(F.min(F.struct(*PLACE, "n", "differ")).alias("first")), "first-stretches")
    whole = shared.join(first, "digest").where(place != F.struct(*(F.col("first")[x].alias(x) for x in PLACE))).select(*PLACE, "n")

    edges = stored(_single_windows(docs, _ranges(first.select("first.*").where("differ")), min_words), "edge-windows")
    earliest = stored(edges.groupBy("digest").agg(F.count("*").alias("uses"), F.min(place).alias("first"))
                      .where("uses > 1").select("digest", "first"), "first-windows")
    single = edges.join(earliest, "digest").where(place != F.col("first")).select(*PLACE, F.lit(1).alias("n"))
    return _ranges(whole.union(single))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, removed_column: str = "removed") -> DataFrame:
    """All documents and columns, with repeated passages cut from ``text``.

    Adds ``removed_column``, the cut parts as character positions in the original
    text; an input column of that name is replaced.
    """
    docs = docs.drop(removed_column)
    names = docs.columns
    repeats = find_repeats(docs, min_words).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), F.col("ranges").alias("_repeats"))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts, ranges = piece.column("text").to_pylist(), piece.column("_repeats")
                removed: list[list[dict[str, int]]] = [[] for _ in texts]
                marked = np.flatnonzero(ranges.is_valid().to_numpy(zero_copy_only=False))
                for k, start, end in zip(*(x.tolist() for x in passages([texts[i] for i in marked], ranges.take(pa.array(marked)), min_words)), strict=True):
                    removed[marked[k]].append({"start": start, "end": end})
                for i in marked:
                    kept, at = [], 0
                    for cut in removed[i]:
                        kept.append(texts[i][at:cut["start"]])
                        at = cut["end"]
                    texts[i] = "".join([*kept, texts[i][at:]])
                columns = [pa.array(texts, piece.column("text").type) if name == "text" else piece.column(name) for name in names]
                yield pa.record_batch([*columns, pa.array(removed, spans)], [*names, removed_column])

    schema = docs.withColumn(removed_column, F.lit(None).cast("array<struct<start:int,end:int>>")).schema
    same = (docs["doc_id"] == repeats["_id"]) & (F.xxhash64(docs["text"]) == repeats["_text"])
    return docs.join(repeats, same, "left").select(*(docs[x] for x in names), "_repeats").mapInArrow(run, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without their repeated passages, and where those were."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    characters = F.aggregate("removed", F.lit(0), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "text", "removed", F.size("removed").alias("n_removed"), characters.alias("removed_chars"))
