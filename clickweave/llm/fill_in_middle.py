"""Rearrange texts so that a model learns to fill in their middle, and back.

A text is cut into prefix, middle and suffix.  Its training form is either
``<P>`` prefix ``<S>`` suffix ``<M>`` middle (psm) or ``<S>`` suffix ``<P>``
prefix ``<M>`` middle (spm); some texts stay plain, among them all that hold one
of the marks.  Cuts and forms come from a hash of the ``doc_id``.

Texts are moved as pieces of at most PIECE code points, keyed by document and
output position.  One shuffle brings a document's pieces together; sorted inside
their partition, they stream past in output order, so only one piece of a long
text is in memory.  The marks in the stream tell where each piece belongs, and a
second sort inside the same partition restores the original order.

Null texts are empty; empty texts stay plain.  Rows without a ``doc_id`` are
hashed like an empty one.  Exactly repeated rows travel together and are returned
as often as they came.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickweave.llm.texts import pieces, strings

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
HOME = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # where the sections lie in the original text
PIECE = 1 << 16
KEY = ["doc_id", "content"]


def layout(doc_id: object, text: str, plain: int = 10, spm: int = 20) -> tuple[str, list[tuple[str, int, int]]]:
    """The form of a text and its sections in output order: mark, start and end in code points.

    ``plain`` and ``spm`` are the percentages of texts left plain, and of the
    others in the order suffix, prefix, middle.
    """
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, keep, turn = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(mark in text for mark in HOME) or keep % 100 >= 100 - plain:
        return "plain", [("", 0, n)]
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, suffix, middle = (PREFIX, 0, a), (SUFFIX, b, n), (MIDDLE, a, b)
    return ("spm", [suffix, prefix, middle]) if turn % 100 < spm else ("psm", [prefix, suffix, middle])


def _packed(rows: Iterable[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; ``text`` is the position of the column that counts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 if text is None else 100 + len(row[text])
        if size > 1 << 20:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _documents(batches: Iterator[pa.RecordBatch], order: str) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The sorted pieces of each document: its key, and (order, form, text, copies) as they stream past."""
    rows = (row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in [*KEY, order, "form", "text", "copies"]), strict=True))
    for key, own in groupby(rows, itemgetter(0, 1)):
        yield key, (row[2:] for row in own)


def _over_pieces(frame: DataFrame, order: str, rows: Callable[[Iterator], Iterator[tuple]], schema: list[tuple[str, pa.DataType, str]],
                 text: int | None = None) -> DataFrame:
    """Apply a function of whole documents to pieces that are sorted by ``order`` inside their partition."""
    arrow = pa.schema([(name, kind) for name, kind, _ in schema])
    return frame.sortWithinPartitions(*KEY, order).mapInArrow(
        lambda batches: _packed(rows(_documents(batches, order)), arrow, text), ", ".join(f"{name} {kind}" for name, _, kind in schema))


def output_pieces(docs: DataFrame, plain: int = 10, spm: int = 20, size: int = PIECE) -> DataFrame:
    """The rearranged texts in pieces: ``doc_id, content, position, form, text, copies``.

    All pieces of a document lie in one partition.  Put together in the order of
    ``position``, they are its training text.  ``content`` tells rows with equal
    ids apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(piece: pa.RecordBatch) -> Iterator[tuple]:
            keys = zip(piece.column("doc_id").to_pylist(), piece.column("content").to_pylist(), strict=True)
            for (doc, content), text in zip(keys, strings(piece.column("text")), strict=True):
                form, sections = layout(doc, text, plain, spm)
                position = 0
                for mark, start, end in sections:
                    for at in range(start, max(end, start + 1), size):
                        yield doc, content, position, form, (mark if at == start else "") + text[at:min(at + size, end)], 1
                        position += 1

        for piece in (x for batch in batches for x in pieces(batch)):
            schema = pa.schema([piece.schema.field("doc_id"), ("content", pa.int64()), ("position", pa.int64()), ("form", pa.string()),
                                ("text", pa.string()), ("copies", pa.int64())])
            yield from _packed(rows(piece), schema, 4)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))
            .mapInArrow(run, f"doc_id {kind}, content long, position long, form string, text string, copies long")
            .repartition(*KEY))


def _once(own: Iterator[tuple]) -> Iterator[tuple]:
    """The pieces of a document without those that repeated rows add, with the number of rows."""
    for _, same in groupby(own, itemgetter(0)):
        first = next(same)
        yield (*first[:3], first[3] + sum(x[3] for x in same))


def _doc_id(docs: DataFrame) -> tuple[str, pa.DataType, str]:
    kind = docs.schema["doc_id"].dataType
    return "doc_id", to_arrow_type(kind), kind.simpleString()


def training_texts(output: DataFrame) -> DataFrame:
    """Whole training texts from ``output_pieces``: ``doc_id, form, text``."""
    def rows(documents: Iterator) -> Iterator[tuple]:
        for (doc, _), own in documents:
            own = list(_once(own))
            for _ in range(own[0][3]):
                yield doc, own[0][1], "".join(x[2] for x in own)

    return _over_pieces(output, "position", rows, [_doc_id(output), ("form", pa.string(), "string"), ("text", pa.string(), "string")], 2)


def original_pieces(output: DataFrame) -> DataFrame:
    """Send the pieces of training texts back to where they lay in the original.

    Works from form and text alone: a mark opens a section, and what follows
    belongs to it.  Returns ``doc_id, content, place, form, text, copies``; the row at
    place -1 holds the SHA-256 of the training text.  The section is ``place >> 40``.
    """
    def rows(documents: Iterator) -> Iterator[tuple]:
        for (doc, content), own in documents:
            digest, place, form, copies = hashlib.sha256(), 0, None, 0
            for _, form, text, copies in _once(own):
                digest.update(text.encode())
                if form != "plain" and text[:3] in HOME:
                    place, text = HOME[text[:3]] << 40, text[3:]
                yield doc, content, place, form, text, copies
                place += 1
            yield doc, content, -1, form, digest.hexdigest(), copies

    return _over_pieces(output, "position", rows, [
        _doc_id(output), ("content", pa.int64(), "long"), ("place", pa.int64(), "long"), ("form", pa.string(), "string"),
        ("text", pa.string(), "string"), ("copies", pa.int64(), "long")], 4)


def verify(output: DataFrame) -> DataFrame:
    """Restore every text from its training form and describe both.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256``; lengths count code points, those of sections are null for
    plain texts.
    """
    def rows(documents: Iterator) -> Iterator[tuple]:
        for (doc, _), own in documents:
            _, form, output_digest, copies = next(own)
            digest, lengths = hashlib.sha256(), [0, 0, 0]
            for place, _, text, _ in own:
                digest.update(text.encode())
                lengths[place >> 40] += len(text)
            sections = (None, None) if form == "plain" else lengths[:2]
            for _ in range(copies):
                yield doc, sum(lengths), form, *sections, output_digest, digest.hexdigest()

    return _over_pieces(original_pieces(output), "place", rows, [
        _doc_id(output), ("n", pa.int64(), "long"), ("form", pa.string(), "string"), ("prefix_chars", pa.int64(), "long"),
        ("middle_chars", pa.int64(), "long"), ("output_sha256", pa.string(), "string"), ("restored_sha256", pa.string(), "string")])


def document_rearrangements(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents and check that each can be restored."""
    return verify(output_pieces(spark.read.parquet(f"{root}/documents.parquet")))
