"""Find licence texts in documents by the Dice coefficient over word bigrams.

Each line of a document is compared with licence templates: full paragraphs of
common licences and the one-line notices that refer to them.  Two texts with a
and b distinct bigrams, c of them shared, have a coefficient of 2c / (a + b), so
templates whose size alone rules out THRESHOLD are never compared (a line
between t / (2 - t) and (2 - t) / t times the template's size can match).  A
line that can match must also take most of its words from the templates'
vocabulary, which drops ordinary prose before any bigram is formed.

Licence text is often wrapped, or part of a longer line.  So runs of words as
long as a template are compared as well, wherever they lie.  Each template has
anchors, its longest words, that touch so many of its bigrams that no match can
do without all of those; a run is compared where an anchor and a word beside it
occur as in the template.  Of runs that share lines the best is kept, and lines
that match alone go first.

The templates are part of the library, so their table has a fixed size and is
sent to every executor.  Only DataFrame functions run here.  Null and empty
texts hold no licence; of equally good templates the first by name is reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.decontamination import words
from clickweave.llm.license_templates import TEMPLATES

THRESHOLD = 0.8
BLOCK = 1000  # words of a text whose runs are compared at a time


def bigrams(tokens: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word is a pair with nothing."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1))), lambda i: F.concat_ws(" ", F.slice(tokens, i, 2)))
    return F.array_distinct(F.when(F.size(tokens) > 0, pairs).otherwise(F.array().cast("array<string>")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed once; Spark may copy a plain column into every place that uses it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def template_bigrams(spark: SparkSession) -> DataFrame:
    """The templates' bigrams: ``license, template, size, bigram``."""
    rows = [(name, i, text) for name, texts in sorted(TEMPLATES.items()) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "license string, template int, text string")
    return (table.select("license", "template", words(F.col("text")).alias("words"))
            .select("license", "template", bigrams(F.col("words")).alias("pairs"))
            .select("license", "template", F.size("pairs").alias("size"), F.explode("pairs").alias("bigram")))


def anchors(threshold: float) -> list[tuple[str, str, int, int, str | None, str | None, list[str]]]:
    """Where each template has its anchors: word, license, words before it, length, the words beside it, and all words."""
    found = []
    for name, texts in sorted(TEMPLATES.items()):
        for text in texts:
            own = "".join(c.lower() if c.isalnum() else " " for c in text).split()
            pairs, chosen = set(zip(own, own[1:], strict=False)), set()
            for word in sorted(set(own), key=lambda w: (-len(w), w)):
                if sum(bool(chosen & {*p}) for p in pairs) > (1 - threshold / (2 - threshold)) * len(pairs):
                    break
                chosen.add(word)
            found += [(w, name, i, len(own), own[i - 1] if i else None, own[i + 1] if i + 1 < len(own) else None, own)
                      for i, w in enumerate(own) if w in chosen]
    return found


def _blocks(docs: DataFrame, reach: int) -> DataFrame:
    """Texts as blocks of words with their lines, each with ``reach`` words around it: ``cells``, the block's own from ``lead`` on.

    However long a text and however many anchors it holds, only one block's runs are in memory at a time.
    """
    cells = F.flatten(F.transform(F.split("text", "\n"), lambda x, i: F.transform(words(x), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    blocks = lambda every: F.transform(F.sequence(F.lit(0), F.greatest(F.size(every) - 1, F.lit(0)), F.lit(BLOCK)), lambda b: F.struct(
        F.least(b, F.lit(reach)).alias("lead"),
        F.slice(every, F.greatest(b - reach, F.lit(0)) + 1, F.least(b, F.lit(reach)) + BLOCK + reach).alias("cells")))
    return docs.select("doc_id", F.xxhash64("text").alias("_text"), F.explode(_once(cells, blocks)).alias("_block")).select(
        "doc_id", "_text", "_block.*").where(F.size("cells") > 0)


def license_runs(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Runs of words that match a template: ``doc_id, _text, line, last, license, score`` with their first and last line."""
    rows = anchors(threshold)
    reach = max(row[3] for row in rows)
    table = docs.sparkSession.createDataFrame(rows, "word string, license string, before int, length int, left_word string, right_word string, words array<string>")
    table = table.select("*", bigrams(F.col("words")).alias("pairs")).drop("words")
    # an anchor counts only beside a word that a template has beside it
    beside = sorted({f"{row[4]} {row[0]}" for row in rows if row[4]} | {f"{row[0]} {row[5]}" for row in rows if row[5]})
    pair = lambda i: F.concat_ws(" ", F.get("cells", i).word, F.get("cells", i + 1).word).isin(beside)
    own = F.sequence(F.col("lead"), F.least(F.size("cells"), F.col("lead") + BLOCK) - 1)
    at_anchor = lambda i: F.get("cells", i).word.isin(sorted({row[0] for row in rows})) & (pair(i) | pair(i - 1))
    around = F.transform(F.filter(own, at_anchor), lambda i: F.struct(F.least(i, F.lit(reach)).alias("at"), F.slice(
        "cells", F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach).alias("context")))
    places = _blocks(docs, reach).select("doc_id", "_text", F.explode(around).alias("_place")).select("doc_id", "_text", "_place.at", "_place.context")
    places = places.withColumn("word", F.get("context", F.col("at")).word)
    fits = (F.get("context", F.col("at") - 1).word == F.col("left_word")) | (F.get("context", F.col("at") + 1).word == F.col("right_word"))
    run = F.slice("context", F.greatest(F.col("at") - F.col("before"), F.lit(0)) + 1, F.col("length"))
    dice = lambda own: 2 * F.size(F.array_intersect(own, "pairs")) / (F.size(own) + F.size("pairs"))
    runs = places.join(F.broadcast(table), "word").where(fits).select(
        "doc_id", "_text", "license", _once(run, lambda r: F.struct(
            F.get(r, F.lit(0)).line.alias("line"), F.element_at(r, -1).line.alias("last"), _once(_once(r.word, bigrams), dice).alias("score"))).alias("match"))
    return runs.select("doc_id", "_text", "match.line", "match.last", "license", "match.score").where(F.col("score") >= threshold).distinct()


def license_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every line that matches a template: ``doc_id, line, license, score``, best template only; lines count from 0."""
    spark = docs.sparkSession
    vocabulary = sorted({row.word for row in spark.createDataFrame([(t,) for texts in TEMPLATES.values() for t in texts], "text string")
                         .select(F.explode(words(F.col("text"))).alias("word")).distinct().collect()})
    least = threshold / (2 - threshold)
    lines = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.posexplode(F.split("text", "\n")).alias("line", "_line"))
    # each word outside the vocabulary spoils a bigram at least every other word
    likely = lambda own: F.when(F.size(F.filter(own, lambda w: w.isin(vocabulary))) >= F.size(own) * least, bigrams(own))
    sized = lambda pairs: F.transform(pairs, lambda x: F.struct(F.size(pairs).alias("_size"), x.alias("bigram")))
    cells = lines.select("doc_id", "_text", "line", F.explode(_once(_once(words(F.col("_line")), likely), sized)).alias("_cell")).select(
        "doc_id", "_text", "line", "_cell.*")
    near = (F.col("_size") >= least * F.col("size")) & (F.col("size") >= least * F.col("_size"))
    shared = (cells.join(F.broadcast(template_bigrams(spark)), "bigram").where(near)
              .groupBy("doc_id", "_text", "line", "license", "template", "_size", "size").agg(F.count_distinct("bigram").alias("common")))
    scored = shared.withColumn("score", 2 * F.col("common") / (F.col("_size") + F.col("size"))).where(F.col("score") >= threshold)
    best = F.min(F.struct((-F.col("score")).alias("worse"), "license")).alias("best")
    return scored.groupBy("doc_id", "_text", "line").agg(best).select("doc_id", "_text", "line", F.col("best.license").alias("license"), (-F.col("best.worse")).alias("score"))


def scan_licenses(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every document with its licences in order: ``doc_id, licenses`` (first line, license, score)."""
    alone = license_lines(docs, threshold).withColumn("last", F.col("line")).withColumn("rank", F.lit(0))
    runs = license_runs(docs, threshold).withColumn("rank", F.lit(1))
    match = F.struct("rank", (-F.col("score")).alias("worse"), "line", "last", "license", "score")
    matches = alone.unionByName(runs).groupBy("doc_id", "_text").agg(F.array_sort(F.collect_list(match)).alias("all"))
    first = F.filter("all", lambda x: x["rank"] == 0)
    apart = F.aggregate(F.filter("all", lambda x: x["rank"] == 1), first, lambda kept, x: F.when(
        F.exists(kept, lambda y: (y.line <= x["last"]) & (x.line <= y["last"])), kept).otherwise(F.concat(kept, F.array(x))))
    found = matches.select("doc_id", "_text", F.array_sort(F.transform(apart, lambda x: F.struct(
        x.line.alias("line"), x.license.alias("license"), x.score.alias("score")))).alias("licenses"))
    ids = docs.select("doc_id", F.xxhash64("text").alias("_text"))
    same = ids["doc_id"].eqNullSafe(found["doc_id"]) & (ids["_text"] == found["_text"])
    nothing = F.array().cast(found.schema["licenses"].dataType)
    return ids.join(found, same, "left").select(ids["doc_id"], F.coalesce("licenses", nothing).alias("licenses"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Scan all documents; ``license`` is the first one found."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.get("licenses", F.lit(0)).license.alias("license"), F.size("licenses").alias("n_lines"), "licenses")
