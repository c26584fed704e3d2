"""Prepare a text corpus for language-model training, from raw documents to token files.

The stages run in the order of STAGES.  Each takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``,
and returns the documents it keeps with all their columns; the last returns
tokens.  ``run`` writes every stage's result to the shared folder before the
next one reads it, so a failed job can be taken up from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import byte_bpe, decontamination, near_duplicates, quality, repeated_text
from clickweave.llm.storage import stored

GOOD = 0.7  # a document below this probability of being good is rejected


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_from_tables(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir)
    return quality.keep_good(docs, model, GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.remove_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = repeated_text.remove_repeats(docs, removed_column="_cut_parts")
    emptied = (F.size("_cut_parts") > 0) & ~F.col("text").rlike(r"[\p{L}\p{N}]")
    cut = cut.where(~emptied)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document as packed 32-bit integers, with their number and a digest of the text they decode to."""
    path = byte_bpe.vocabulary_path()
    return byte_bpe.decode(stored(byte_bpe.encode(docs, path), "tokens"), path).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
