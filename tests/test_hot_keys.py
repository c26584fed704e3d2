"""A dominant article must not keep its rows in one task.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators import joins, models

SPLITTING = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def small_partitions(spark):
    """Make partitions of a few kilobytes count as large, and no side small enough to broadcast."""
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def splits(frame):
    total = frame.select(F.sum(F.hash(*frame.columns)))
    total.collect()
    return "skew=true" in total._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def samples(spark):
    return spark.range(0, 200_000, 1, 8).select(
        F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 3000).alias("item_id"),
        F.lit(2024031510).alias("hour_key"), F.lit("0X8A02").alias("action"), F.lit(1).alias("label"), F.lit(30).alias("age"), F.sha2(F.col("id").cast("string"), 256).alias("ext_info"))


@pytest.fixture
def items(spark):
    return spark.range(6000).select(
        (F.col("id") % 3000).alias("item_id"), F.lit(20240315).alias("day"), F.lit(0.5).alias("completion"), F.col("id").alias("stay_time"),
        F.lit(1.0).alias("quality_score"), F.lit(5).alias("title_length"), F.lit(1).alias("cover_pics"), F.lit(0.1).alias("account_score"))


def test_item_metrics(small_partitions, samples, items):
    joined = joins.fill_item_defaults(samples, items, 20240315)
    assert splits(joined)
    assert joined.where("item_id = 7 and read_time = 3007").count() > 100_000


def test_training_frame(small_partitions, samples, items):
    assert splits(models.training_frame(samples, items, 20240315))
