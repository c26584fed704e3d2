"""Cut a corpus into shards that all have the corpus's mixture of sources.

Rows of each source are put into a seeded random order and ranked.  A row's
rank divided by its source's size says how far through the source it stands;
sorting all rows by that fraction interleaves the sources in proportion, and
equal cuts of the sorted order give shards that match the mixture and differ by
one row at most.

Ranks are taken in two steps so that no window holds a whole source: rows fall
into ranges of their random key (then of their fraction), the ranges are
counted, and a row's rank is the count of the ranges before it plus its place
inside its own range.  A range holds about ``range_rows`` rows whatever the
size of the largest source.  Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.storage import stored


def _rank(rows: DataFrame, groups: list[str], part: Column, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 in ``order``; ``part`` must rise with that order."""
    rows = rows.withColumn("_part", part)
    sizes = rows.groupBy(*groups, "_part").count()
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, [*groups, "_part"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_start", "_place"))


def interleave(docs: DataFrame, shards: int, seed: int = 0, range_rows: int = 10_000) -> DataFrame:
    """Give every document a ``shard`` (0 to shards - 1) and a gapless ``slot`` inside it.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A null source is a
    source of its own; null texts have size 8 and the checksum of an empty
    text; repeated rows are all placed.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"),
        (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
    ).withColumn("_random", F.xxhash64("doc_id", "text_crc32", F.lit(seed))), "interleave-rows")
    total = rows.count()
    ranges = max(1, -(-total // range_rows))
    key = F.pmod(F.shiftrightunsigned("_random", 16), F.lit(1 << 40))
    rows = rows.withColumn("_key", key)
    group = ["_source", "_none"]
    rows = _rank(rows, group, F.floor(F.col("_key") * ranges / F.lit(float(1 << 40))), [F.col("_key"), F.col("_random"), F.col("doc_id"), F.col("text_crc32")], "_rank")
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_n"))
    rows = stored(rows.join(sizes, group).withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_n")), "interleave-fractions")
    rows = rows.withColumn("_all", F.lit(0))
    rows = _rank(rows, ["_all"], F.floor(F.col("_fraction") * ranges), [F.col("_fraction"), F.col("_random"), F.col("_source"), F.col("_none"), F.col("_rank")], "_position")
    shard = F.floor(F.col("_position") * shards / F.lit(float(max(total, 1)))).cast("int")
    first = F.ceil(shard * F.lit(float(total)) / shards)
    return rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("_position") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Place all documents in shards of equal row counts (the law ``rows``)."""
    placed = interleave(spark.read.parquet(f"{root}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
