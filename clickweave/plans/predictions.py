"""Prediction-file jobs: parse, score and round-trip an outside model's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import predictions
from clickweave.session import run_dir
from clickweave.sources import files, tables


def parse_predictions(spark: SparkSession, root: str) -> DataFrame:
    """(label, score) of every good JSON prediction line."""
    return predictions.parse_predictions(tables.load(spark, root, "prediction_lines"))


def prediction_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the prediction file, with counts of all and bad lines."""
    return predictions.prediction_auc(tables.load(spark, root, "prediction_lines"))


def prediction_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of predicted click probabilities against labels."""
    return predictions.prediction_rmse(tables.load(spark, root, "prediction_lines"))


def score_pairs_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write (label, score) pairs as 'label score' text lines and read them back."""
    folder = folder or run_dir(spark, "score_pairs")
    files.write_score_pairs(parse_predictions(spark, root), folder)
    return files.read_score_pairs(spark, folder)


def prediction_calibration(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Predicted against observed click rates per score bin; bad prediction lines are set aside in a folder of their own."""
    folder = folder or run_dir(spark, "prediction_lines")
    predictions.sort_lines(tables.load(spark, root, "prediction_lines"), folder)
    return predictions.calibration(predictions.good_records(spark, folder))
