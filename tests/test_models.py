import json
import os
import tempfile

from pyspark.sql import functions as F

from clickweave.operators import metrics, models


def _planted(spark, n=4000):
    # Made-up samples whose click chance rises with item quality.
    df = spark.range(n).select(
        F.col("id").alias("user_id"), (F.col("id") % 50).alias("item_id"), F.lit(2024031510).alias("hour_key"),
        F.lit("0X8A05").alias("action"), (F.col("id") % 17).cast("double").alias("quality_score"),
        (F.col("id") % 7).cast("double").alias("title_length"), F.lit(1.0).alias("cover_pics"),
        F.lit(0.5).alias("account_score"), (F.col("id") % 24).cast("double").alias("hour"),
        F.lit(30.0).alias("age"))
    u = F.rand(9)
    return df.withColumn("label", F.when(u < F.col("quality_score") / 20.0, 1.0).otherwise(0.0))


def test_logistic_learns_quality_and_survives_save(spark):
    frame = models.split_frame(_planted(spark))
    train, test = frame.where("split = 'train'"), frame.where("split = 'test'")
    model = models.fit(train, "logistic")
    folder = tempfile.mkdtemp(prefix="model-test-")
    path = models.save_model(model, folder, "logistic")
    a = models.score(model, test, "logistic").orderBy("user_id").collect()
    b = models.score(models.load_model(path), test, "logistic").orderBy("user_id").collect()
    assert [r.score for r in a] == [r.score for r in b]
    assert all(0 <= r.score <= 1 for r in a)
    assert metrics.roc_auc(models.score(model, test, "logistic")).first()["auc"] > 0.6


def test_gbt_importances_sum_to_one(spark):
    frame = models.split_frame(_planted(spark, 3000))
    model = models.fit(frame.where("split = 'train'"), "gbt", maxIter=5)
    imps = dict(models.importances(model))
    assert abs(sum(imps.values()) - 1) < 1e-6
    assert max(imps, key=imps.get) == "quality_score"


def test_tree_rows_are_spread_by_their_size(spark, monkeypatch):
    rows = _planted(spark, 3000).coalesce(1)
    monkeypatch.setattr(models, "TREE_TASK_BYTES", models.TREE_FEATURE_BYTES * 6 * 500)  # 500 rows of six features
    spread = models.spread_for_trees(rows, 6)
    assert spread.rdd.getNumPartitions() == 6 and max(spread.rdd.mapPartitions(lambda x: [sum(1 for _ in x)]).collect()) <= 600
    assert models.spread_for_trees(rows.limit(400), 6).rdd.getNumPartitions() == 1
    assert models.fit(rows, "gbt", maxIter=2).stages[-1].numFeatures == 6
