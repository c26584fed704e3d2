"""Find passages of benchmark items in documents with a prefix-filtered set join.

An item's windows are its runs of ``WINDOW`` consecutive words (a shorter item
is one window).  A window can only occur where all of its words do, so one word
is enough to find it: words are ordered by how often the corpus uses them and
each window is joined on its rarest one.  A match on that word is kept if the
document is long enough on both sides of it (positional and length bounds) and
is then compared word by word with the whole window.

Documents are read once to count the benchmark's words and once to look for
windows; only rows around a rarest word leave the scan.  A bit table of fixed
size, set from the benchmark's words, picks those rows; the join that follows is
exact.  Only DataFrame functions run here.

Texts without words have no hits.  Items without words are ignored, a repeated
item counts once, and an item without an id marks words but is not listed.  A
document row that repeats another exactly is reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.storage import stored

WINDOW = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())  # ASCII characters that end a word
BITS = 1 << 19


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters (A-Z in lower case), digits and characters beyond ASCII."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def _slot(word: Column) -> Column:
    """The bit of a word in the bit table."""
    return F.pmod(F.xxhash64(word), F.lit(BITS))


def bit_table(frame: DataFrame, word: str) -> Column:
    """A bit table of BITS bits with the words of a column set, as a constant array of 64-bit numbers."""
    slot = _slot(F.col(word))
    rows = frame.groupBy(F.floor(slot / 64).alias("i")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))).alias("bits")).collect()
    table = [0] * (BITS // 64)
    for row in rows:
        table[row.i] = row.bits
    return F.from_json(F.lit(str(table)), "array<bigint>")


def _may_be_in(table: Column, word: Column) -> Column:
    slot = _slot(word)
    return F.getbit(F.get(table, F.floor(slot / 64).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1


def windows(benchmark: DataFrame, docs: DataFrame) -> DataFrame:
    """Every window of every item with its rarest word: ``item_id, window, rare, before``.

    ``before`` is the number of the window's words in front of the rare one.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    found = items.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    table = bit_table(found.select("word").distinct(), "word")
    used = (docs.select(F.explode(words(F.col("text"))).alias("word")).where(_may_be_in(table, F.col("word")))
            .groupBy("word").agg(F.count("*").alias("uses")))
    counted = found.join(used, "word", "left").groupBy("item_id", "words").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("uses", F.lit(0)).alias("uses"), "word"))).alias("known"))
    cut = counted.select("item_id", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))).alias("start"), "known")
    run = F.slice("known", F.col("start") + 1, F.lit(WINDOW))
    rarest = F.array_min(F.transform(run, lambda x: F.struct(x.uses.alias("uses"), x.at.alias("at"), x.word.alias("word"))))
    return cut.select("item_id", F.transform(run, lambda x: x.word).alias("window"), rarest.word.alias("rare"),
                      (rarest["at"] - F.col("start")).alias("before"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its word count, the count of words inside benchmark windows, and the items found.

    Returns ``doc_id, text_hash, n_words, n_hit, items`` with the item ids as
    sorted strings.  ``text_hash`` is ``xxhash64`` of the text: rows that share an
    id, or have none, are told apart by it.
    """
    wanted = stored(windows(benchmark, docs), "benchmark-windows")
    table = bit_table(wanted.select("rare").distinct(), "rare")
    split = docs.select("doc_id", F.xxhash64("text").alias("_text"), words(F.col("text")).alias("_words"))
    near = F.array_compact(F.transform("_words", lambda w, i: F.when(_may_be_in(table, w), i)))
    around = F.transform(near, lambda i: F.struct(
        i.alias("at"), F.least(i, F.lit(WINDOW - 1)).alias("left"),
        F.slice("_words", F.greatest(i - (WINDOW - 2), F.lit(1)), F.least(i, F.lit(WINDOW - 1)) + WINDOW).alias("context")))
    places = split.select("doc_id", "_text", F.size("_words").alias("n_words"), F.explode_outer(around).alias("_place"))
    places = places.select("doc_id", "_text", "n_words", F.col("_place.at").alias("at"), F.col("_place.left").alias("left"),
                           F.col("_place.context").alias("context"), F.get("_place.context", F.col("_place.left")).alias("rare"))
    length = F.size("window")
    fits = (F.col("left") >= F.col("before")) & (F.size("context") - F.col("left") >= length - F.col("before"))
    same = F.slice("context", F.greatest(F.col("left") - F.col("before"), F.lit(0)) + 1, length) == F.col("window")
    matched = places.join(wanted, (places["rare"] == wanted["rare"]) & fits & same, "left")
    start = F.col("at") - F.col("before")
    found = matched.groupBy("doc_id", "_text", "n_words").agg(
        F.array_sort(F.collect_set(F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + length).alias("end"))))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("window").isNotNull(), F.col("item_id").cast("string")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, x: F.struct(
        (seen.n + F.greatest(x["end"] - F.greatest(x.start, seen["end"]), F.lit(0))).alias("n"),
        F.greatest(x["end"], seen["end"]).alias("end")))
    return found.select("doc_id", F.col("_text").alias("text_hash"), F.col("n_words").cast("long").alias("n_words"), covered.n.cast("long").alias("n_hit"), "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a document's words, and one at all, lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns; rows without an id are judged too."""
    hits = benchmark_hits(docs, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    found = hits.select(F.col("doc_id").alias("_hit"), F.col("text_hash").alias("_text"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_hit"]) & (F.xxhash64(docs["text"]) == found["_text"]), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents against all benchmark items."""
    hits = benchmark_hits(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
