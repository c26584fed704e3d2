"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct runs of SHINGLE words.  Instead of
separate hash functions for every table, COLLECTIONS small groups of minhashes
are computed and each pair of groups keys one table: 12 groups of two give 66
tables of four minhashes for 24 hash computations.  At a similarity of 0.75,
two documents share a table with a probability of 0.999.

Documents with equal sets are one class from the start.  Tables only propose
candidates; links are confirmed on the full sets.  Inside a table, members are
compared with its smallest one, never all with all.  Where this leaves members
of a table in different components, a second step finds the links that remain
between them (see ``_links_between_components``).

Texts without words are linked with nothing.  Rows without a ``doc_id`` stay
outside the comparison and are kept.  Rows that repeat a ``doc_id`` are one
document and stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.components import components
from clickweave.llm.storage import stored
from clickweave.llm.texts import hash_words, mix, pieces, run_hashes, strings

SHINGLE = 5
COLLECTIONS, PER_COLLECTION = 12, 2
SIMILARITY = 75  # per cent
_SALTS = mix(np.arange(1, COLLECTIONS * PER_COLLECTION + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs of all texts, and where each text's runs begin.

    A text with fewer than SHINGLE words has its whole word sequence as one run.
    """
    words = hash_words(texts)
    counts = np.diff(words.first)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(begin[-1]) + np.repeat(words.first[:-1] - begin[:-1], runs)
    return run_hashes(words.hashes, start, np.minimum(start + SHINGLE, np.repeat(words.first[1:], runs))), begin


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found, begin = shingles(texts)
    return [np.unique(found[a:b]) for a, b in zip(begin, begin[1:], strict=False)]


def signatures(docs: DataFrame) -> DataFrame:
    """Per document the size and a 128-bit identity of its shingle set, and its minhash groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(strings(piece.column("text")))
                sizes = np.array([len(x) for x in sets])
                filled, every = sizes > 0, np.concatenate([*sets, np.zeros(0, np.uint64)])
                begin = (np.cumsum(sizes) - sizes)[filled]
                groups = np.zeros((len(sets), COLLECTIONS), dtype=np.uint64)
                identity = np.zeros((len(sets), 2), dtype=np.uint64)
                if len(every):
                    least = [np.minimum.reduceat((every ^ (salt >> np.uint64(1))) * salt, begin) for salt in _SALTS]
                    for i in range(COLLECTIONS):
                        for value in least[i * PER_COLLECTION:(i + 1) * PER_COLLECTION]:
                            groups[filled, i] = mix(groups[filled, i] + value)
                    identity[filled, 0] = np.add.reduceat(every, begin)
                    identity[filled, 1] = np.add.reduceat(mix(every), begin)
                yield pa.record_batch([
                    piece.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(identity[:, 0].astype(np.int64)),
                    pa.array(identity[:, 1].astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COLLECTIONS), pa.array(groups.ravel().astype(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_a long, set_b long, groups array<long>")


def _table_keys(groups: Column) -> Column:
    """One key per pair of minhash groups."""
    return F.array(*[F.xxhash64(F.lit(i * COLLECTIONS + j), groups[i], groups[j]) for i, j in combinations(range(COLLECTIONS), 2)])


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the listed documents: ``doc_id, shingles`` as packed 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = [x.tobytes() for x in shingle_sets(strings(piece.column("text")))]
                yield pa.record_batch([piece.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(run, f"doc_id {kind}, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= SIMILARITY * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(run, f"a {kind}, b {kind}")


def _similar_size(n: Column, m: Column) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)


def _differences(spokes: DataFrame, sets: DataFrame) -> DataFrame:
    """For pairs of a reference and a document, the shingles that only one of them has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)]))
                alone = np.concatenate([[True], both[1:] != both[:-1], [True]])
                found.append(both[alone[1:] & alone[:-1]].astype(np.int64))
            yield pa.record_batch([batch.column("reference"), batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["reference", "id", "difference"])

    kind = spokes.schema["id"].dataType.simpleString()
    joined = (spokes.join(sets.select(F.col("doc_id").alias("reference"), F.col("shingles").alias("set_a")), "reference")
              .join(sets.select(F.col("doc_id").alias("id"), F.col("shingles").alias("set_b")), "id"))
    return joined.select("reference", "id", "set_a", "set_b").mapInArrow(run, f"reference {kind}, id {kind}, difference array<long>")


def _links_between_components(members: DataFrame, links: DataFrame, reached: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents that share a table but lie in different components so far.

    Such tables mostly hold many edited copies of one text.  Comparing each with
    all others would grow with the square of their number, so every document is
    described by its difference from the best-linked document of the table's
    largest component.  Two similar documents that are not both linked to that
    reference must share part of their differences; they are found by joining
    on the rarest shingles there, as many as a similar pair cannot avoid.
    """
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).groupBy("id").agg(F.count("*").alias("links"))
    heads = (reached.join(ends, reached["node"] == ends["id"]).groupBy("component")
             .agg(F.max_by("node", F.struct("links", "node")).alias("head")))
    placed = members.join(reached, members["id"] == reached["node"], "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component"))
    tables = (placed.groupBy("key", "component").agg(F.count("*").alias("size"), F.min("id").alias("one")).groupBy("key")
              .agg(F.max_by(F.struct("component", "one"), F.struct("size", "component")).alias("main"),
                   F.count("*").alias("parts"), F.sum("size").alias("size"))
              .where("parts > 1 and size > 2")  # of two members, both were compared
              .select("key", F.col("main.component").alias("main"), F.col("main.one").alias("one")))
    tables = tables.join(heads, tables["main"] == heads["component"], "left").select("key", "main", F.coalesce("head", "one").alias("reference"))
    spokes = stored(placed.join(tables, "key").groupBy("reference", "id").agg(
        F.any_value("n").alias("n"), F.any_value("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside")), "spokes")

    apart = stored(_differences(spokes.select("reference", "id"), sets), "differences")
    cells = apart.select("reference", "id", F.explode("difference").alias("shingle"))
    uses = cells.groupBy("reference", "shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = stored(cells.join(uses, ["reference", "shingle"]), "shared-differences")
    most = F.floor(F.col("n") * (100 - SIMILARITY) / SIMILARITY)  # how far a set can differ from one that is similar to it
    rarest_first = Window.partitionBy("reference", "id").orderBy(F.col("uses").desc(), "shingle")
    sizes = apart.select("reference", "id", F.size("difference").alias("d"))
    prefix = (shared.withColumn("after", F.row_number().over(rarest_first)).join(sizes, ["reference", "id"]).join(spokes, ["reference", "id"])
              .where(F.col("after") >= F.col("d") - most).select("reference", "shingle", "id", "n", "d", "after", "component", "outside"))
    prefix = stored(prefix, "difference-prefixes")
    other = prefix.select("reference", "shingle", F.col("id").alias("id_b"), F.col("n").alias("n_b"), F.col("d").alias("d_b"), F.col("after").alias("after_b"), F.col("component").alias("component_b"))
    reach = (F.col("n") + F.col("n_b")) * (100 - SIMILARITY) / (100 + SIMILARITY)
    # two differences can only share what comes after their first common shingle
    enough = 2 * F.least("after", "after_b") >= F.col("d") + F.col("d_b") - reach
    near = prefix.where("outside").join(other, ["reference", "shingle"]).where(
        (F.col("component") != F.col("component_b")) & _similar_size(F.col("n"), F.col("n_b")) & enough)
    direct = spokes.where("outside and id <> reference").select("id", F.col("reference").alias("id_b"))
    pairs = near.select("id", "id_b").union(direct).select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()
    return stored(_confirmed(pairs, sets), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its component: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    signed = stored(signatures(docs), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy(*same_set)
                     .agg(F.min("doc_id").alias("id"), F.any_value("groups").alias("groups")), "classes")
    keyed = classes.select("id", F.col("n_shingles").alias("n"), F.explode(_table_keys(F.col("groups"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min(F.struct("id", "n")).alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = stored(keyed.join(shared, "key").select("key", "id", "n", "hub"), "table-members")
    sets = stored(_sets(docs, members.select(F.col("id").alias("doc_id")).distinct()).dropDuplicates(["doc_id"]), "shingle-sets")
    first = members.where((F.col("id") != F.col("hub.id")) & _similar_size(F.col("n"), F.col("hub.n")))
    links = stored(_confirmed(first.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), sets), "links")
    reached = components(links)

    late = _links_between_components(members, links, reached, sets)
    reached = components(links.union(late))

    named = classes.join(reached, classes["id"] == reached["node"], "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    found = signed.drop("groups").join(named, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    gone = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
