"""Outside-model prediction records: parsing and scoring.

A prediction line is a JSON object with a numeric ``label`` of 0 or 1 and a
``probabilities.values`` list of at least two numbers; the score is the
probability of class 1 (the second value).  Other lines are bad and are
counted, never scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators import metrics
from clickweave.sources import files

PREDICTION_SCHEMA = T.StructType([
    T.StructField("label", T.DoubleType()),
    T.StructField("probabilities", T.StructType([T.StructField("values", T.ArrayType(T.DoubleType()))])),
])


def with_parsed(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``good``, ``label`` and ``score`` to each prediction line."""
    p = F.from_json(F.col(column), PREDICTION_SCHEMA)
    values = p["probabilities"]["values"]
    good = (p.isNotNull() & p["label"].isin(0.0, 1.0) & values.isNotNull() & (F.size(values) >= 2)
            & F.forall(values, lambda v: v.isNotNull()))
    return lines.select("*", F.coalesce(good, F.lit(False)).alias("good"), p["label"].alias("label"),
                        F.try_element_at(values, F.lit(2)).alias("score"))


def parse_predictions(lines: DataFrame, column: str = "line") -> DataFrame:
    """(label, score) of every good prediction line, repeats included."""
    return with_parsed(lines, column).where("good").select("label", "score")


def prediction_auc(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines, bad lines, positives, negatives and ROC AUC (ties half) of a prediction file."""
    parsed = with_parsed(lines, column)
    counts = parsed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("good")).alias("bad_lines"))
    auc = metrics.roc_auc(parsed.where("good").select("label", "score"))
    one = F.lit(1).alias("one")
    return counts.select("*", one).join(auc.select("*", one), "one").select("lines", "bad_lines", "positives", "negatives", "auc")


def prediction_rmse(lines: DataFrame, column: str = "line") -> DataFrame:
    """Good lines and the root mean squared error of their scores against labels."""
    return metrics.rmse(parse_predictions(lines, column))


GOOD_SCHEMA = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("score", T.DoubleType()),
                            T.StructField("kind", T.StringType())])


def sort_lines(lines: DataFrame, folder: str, column: str = "line") -> None:
    """Write good lines as JSON records of label and score under ``kind=good``, bad ones unchanged under ``kind=bad``.

    Each line is parsed once, and one pass writes both.
    """
    record = F.to_json(F.struct("label", "score"))
    parsed = with_parsed(lines, column).select(F.when(F.col("good"), record).otherwise(F.col(column)).alias("value"),
                                               F.when(F.col("good"), "good").otherwise("bad").alias("kind"))
    files.write_text(parsed, folder, by="kind")


def good_records(spark: SparkSession, folder: str) -> DataFrame:
    """The (label, score) records that ``sort_lines`` wrote."""
    return files.read_json(spark, folder, GOOD_SCHEMA).where("kind = 'good'").select("label", "score")


def bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The bad lines that ``sort_lines`` set aside, column ``value``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("kind", T.StringType())])
    return files.read_text(spark, folder, schema).where("kind = 'bad'").select("value")


def calibration(records: DataFrame) -> DataFrame:
    """Predicted against observed click rates in ten equal score bins, empty ones included.

    Bins are closed on the left, the last on both sides; scores outside 0 to 1 fall in none.
    """
    score = F.col("score")
    number = sum(((score >= i / 10).cast("int") for i in range(1, 10)), F.lit(0))
    found = records.where(score.between(0, 1)).groupBy(number.alias("bin")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("clicks"), F.avg("score").alias("mean_score"))
    bins = records.sparkSession.range(10).select(F.col("id").cast("int").alias("bin"))
    none = F.lit(0).cast("long")
    return bins.join(found, "bin", "left").select(
        "bin", F.coalesce("rows", none).alias("rows"), F.coalesce("clicks", none).alias("clicks"), "mean_score",
        (F.col("clicks") / F.col("rows")).alias("click_rate"))
