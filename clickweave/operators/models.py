"""Click models: training frames, estimators, scoring, persistence and run logs.

Training uses Spark ML's distributed estimators over a hash-split frame;
scores are read from the probability vector inside the JVM
(``vector_to_array``), never through a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.sampling import SAMPLE_KEY, split_column
from clickweave.session import materialize

MODEL_FEATURES = ("quality_score", "title_length", "cover_pics", "account_score", "hour", "age")
TREE_TASK_BYTES = 32 << 20  # of training rows that one task reads while trees grow
TREE_FEATURE_BYTES = 16  # measured for each feature of a row, also where it is zero
KIND_NUMBER = {"gbt": 1, "linear": 2, "logistic": 3}


def best_item_rows(item_features: DataFrame, day: int | None, keys: Sequence[str] = ("item_id",)) -> DataFrame:
    """One snapshot row per key of a day (or of all days): largest quality score, then account score."""
    rows = item_features if day is None else item_features.where(F.col("day") == int(day))
    best = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]),
                    F.struct(F.coalesce("quality_score", F.lit(float("-inf"))),
                             F.coalesce("account_score", F.lit(float("-inf")))))
    return rows.groupBy(*keys).agg(best.alias("r")).select(*keys, "r.*")


def _features() -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES]


def training_frame(samples: DataFrame, item_features: DataFrame, day: int | None) -> DataFrame:
    """Samples with the six model features (nulls as 0) from the item's snapshot of the day.

    Without ``day``, samples of several days carry a ``day`` column and each takes the snapshot of its own day.
    """
    keys = ["item_id"] if day is not None else ["day", "item_id"]
    items = materialize(best_item_rows(item_features, day, keys).select(
        *keys, "quality_score", "title_length", "cover_pics", "account_score"), "item-scores")
    joined = samples.join(items, keys, "inner").withColumn("hour", (F.col("hour_key") % 100).cast("double"))
    return joined.select(*keys[:-1], "user_id", "item_id", "hour_key", "action", F.col("label").cast("double").alias("label"), *_features())


def serving_frame(served: DataFrame, readers: DataFrame, item_features: DataFrame, day: int) -> DataFrame:
    """The articles served to each reader on a day, with the six model features: one row per reader and content id.

    ``hour`` is the first hour in which the article was served, ``age`` the smallest
    among the reader's rows.  Unknown readers and articles without a snapshot of the day are left out.
    """
    items = materialize(best_item_rows(item_features, day, ("content_id",)).select(
        "content_id", "quality_score", "title_length", "cover_pics", "account_score"), "content-scores")
    ages = materialize(readers.groupBy("user_id").agg(F.min("age").alias("age")), "reader-ages")
    pairs = served.groupBy("user_id", "content_id").agg((F.min("hour_key") % 100).alias("hour"))
    return pairs.join(items, "content_id").join(ages, "user_id").select("user_id", "content_id", *_features())


def split_frame(df: DataFrame, seed: int = 11, weights=(0.7, 0.3), keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Add a label-independent train/test split by key hash."""
    return df.withColumn("split", split_column(keys, weights, ("train", "test"), seed, salt="model-split"))


def estimator(kind: str, **params):
    """The estimator of a model kind with the workflow's default parameters."""
    if kind == "logistic":
        p = dict(maxIter=10, regParam=0.01, elasticNetParam=1.0) | params
        return LogisticRegression(featuresCol="features", labelCol="label", **p)
    if kind == "linear":
        p = dict(maxIter=10, regParam=0.01, elasticNetParam=1.0) | params
        return LinearRegression(featuresCol="features", labelCol="label", **p)
    if kind == "gbt":
        p = dict(maxIter=30, maxDepth=3, stepSize=0.05, minInfoGain=1e-5, subsamplingRate=1.0, seed=7) | params
        return GBTRegressor(featuresCol="features", labelCol="label", **p)
    raise ValueError(f"unknown model kind {kind!r}")


def spread_for_trees(train: DataFrame, width: int) -> DataFrame:
    """Training rows in enough partitions for boosted trees, whose tasks hold every feature of their rows, zeros too.

    Files of sparse vectors are small against that, so the parts in which Spark reads them may be far too large.
    """
    parts = math.ceil(train.count() * width * TREE_FEATURE_BYTES / TREE_TASK_BYTES)
    return train.repartition(parts) if parts > train.rdd.getNumPartitions() else train


def fit(train: DataFrame, kind: str, features: Sequence[str] | None = MODEL_FEATURES, **params) -> PipelineModel:
    """Assemble the features and fit one model kind; without ``features`` the frame holds ready vectors."""
    if kind == "gbt":
        first = None if features else train.select("features").first()
        train = spread_for_trees(train, len(features) if features else first[0].size if first else 0)
    assembler = [VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")] if features else []
    return Pipeline(stages=[*assembler, estimator(kind, **params)]).fit(train)


def score(model: PipelineModel, df: DataFrame, kind: str,
          keep: Sequence[str] = ("user_id", "item_id", "label")) -> DataFrame:
    """Batch prediction: click probability for logistic models, the raw prediction otherwise."""
    out = model.transform(df)
    s = vector_to_array("probability")[1] if kind == "logistic" else F.col("prediction")
    kept = [F.col(c).cast("int").alias(c) if c == "label" else F.col(c) for c in keep]
    return out.select(*kept, s.cast("double").alias("score"))


def model_name(kind: str, when: _dt.datetime | None = None) -> str:
    """``<kind>_model_<yyyy-MM-dd_HH_mm_ss>``."""
    when = when or _dt.datetime.now(_dt.timezone.utc)
    return f"{kind}_model_{when.strftime('%Y-%m-%d_%H_%M_%S')}"


def save_model(model: PipelineModel, root: str, kind: str, suffix: str = "") -> str:
    """Save under ``<root>/<kind>_model_<timestamp><suffix>`` and return the path."""
    path = f"{root.rstrip('/')}/{model_name(kind)}{suffix}"
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved model."""
    return PipelineModel.load(path)


def importances(model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    """Shares of the split gain (tree models) or coefficients (linear models) by feature name."""
    last = model.stages[-1]
    values = last.featureImportances if hasattr(last, "featureImportances") else last.coefficients
    return list(zip(features, values.toArray().tolist(), strict=True))


def run_row(kind: str, day: int, name: str, rmse: float | None, auc: float | None, params: dict,
            imps: list[tuple[str, float]]) -> tuple:
    """One run-log row: kind number, day, model name, RMSE, AUC, parameters, and the importances that are not 0."""
    return (KIND_NUMBER[kind], str(day), name, rmse, auc, json.dumps(params, sort_keys=True),
            json.dumps({k: v for k, v in imps if v}, sort_keys=True))


RUN_LOG_SCHEMA = "kind int, day string, model_name string, rmse double, auc double, params string, importances string"
