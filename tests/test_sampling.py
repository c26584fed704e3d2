from pyspark.sql import functions as F

from clickweave.operators import sampling


def _samples(spark, n=6000, pos_every=11):
    return spark.range(n).select(F.col("id").alias("user_id"), (F.col("id") % 97).alias("item_id"),
                                 F.lit(2024031510).alias("hour_key"), F.lit("0X8A05").alias("action"),
                                 F.when(F.col("id") % pos_every == 0, 1).otherwise(0).alias("label"))


def test_split_is_disjoint_exhaustive_and_partition_free(spark):
    df = _samples(spark)
    a = {(r.user_id, r.split) for r in sampling.split_train_test(df, seed=3).collect()}
    b = {(r.user_id, r.split) for r in sampling.split_train_test(df.repartition(7), seed=3).collect()}
    assert a == b and len(a) == 6000
    train = sum(1 for _, s in a if s == "train") / 6000
    assert abs(train - 0.7) < 0.02


def test_identical_rows_share_outcome(spark):
    df = _samples(spark, 200)
    doubled = df.unionByName(df)
    kept = sampling.sample_fraction(doubled, fraction=0.5, seed=1).groupBy("user_id").count().collect()
    assert all(r["count"] == 2 for r in kept)


def test_downsample_negatives_probability(spark):
    df = _samples(spark, 6000, pos_every=11)
    out = sampling.downsample_negatives(df, ratio=2.0, seed=5)
    p = df.where("label = 1").count()
    n = df.where("label = 0").count()
    kept_neg = out.where("label = 0").count()
    assert out.where("label = 1").count() == p
    assert abs(kept_neg - 2 * p) < 0.05 * 2 * p + 1 or n < 2 * p


def test_ladder_samples_are_independent(spark):
    df = _samples(spark, 8000)
    lad = sampling.sample_ladder(df, fractions=(0.2, 0.4, 1.0), seed=2)
    s2 = {r.user_id for r in lad.where("fraction = 0.2").collect()}
    s4 = {r.user_id for r in lad.where("fraction = 0.4").collect()}
    assert lad.where("fraction = 1.0").count() == 8000
    assert abs(len(s2 & s4) / 8000 - 0.08) < 0.02


def test_sample_to_size(spark):
    df = _samples(spark, 6000)
    out = sampling.sample_to_size(df, target=1500, seed=4)
    train = out.where("split = 'train'").count()
    assert abs(train - 1500) < 0.05 * 1500
    assert sampling.sample_to_size(df, target=10_000).where("split = 'test'").count() == 0
