import random

from clickweave.operators import metrics


def test_auc_hand_case(spark):
    rows = [(1, 0.9, 1), (1, 0.9, 0), (1, 0.1, 0), (2, 0.4, 1), (2, 0.6, 0)]
    df = spark.createDataFrame(rows, "user_id long, score double, label int")
    assert abs(metrics.roc_auc(df).first()["auc"] - 3.5 / 6) < 1e-12
    w = metrics.within_user_auc(df).first()
    assert w["pairs"] == 3 and abs(w["auc"] - 1 / 3) < 1e-12


def test_auc_without_pairs_is_null(spark):
    df = spark.createDataFrame([(1, 0.5, 1), (2, 0.4, 0)], "user_id long, score double, label int")
    w = metrics.within_user_auc(df).first()
    assert w["pairs"] == 0 and w["auc"] is None
    only_pos = spark.createDataFrame([(1, 0.5, 1)], "user_id long, score double, label int")
    assert metrics.roc_auc(only_pos).first()["auc"] is None


def test_auc_matches_brute_force_across_ranges(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 6), round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "user_id long, score double, label int")
    pos = [r for r in rows if r[2] == 1]
    neg = [r for r in rows if r[2] == 0]
    wins = sum(1.0 if p[1] > n[1] else 0.5 if p[1] == n[1] else 0.0 for p in pos for n in neg)
    for ranges in (1, 4, 16):
        assert abs(metrics.roc_auc(df, ranges=ranges).first()["auc"] - wins / (len(pos) * len(neg))) < 1e-9
    pairs = [(p, n) for p in pos for n in neg if p[0] == n[0]]
    strict = sum(1 for p, n in pairs if p[1] > n[1]) / len(pairs)
    for ranges in (1, 5):
        w = metrics.within_user_auc(df, ranges=ranges).first()
        assert w["pairs"] == len(pairs) and abs(w["auc"] - strict) < 1e-9


def test_rmse(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.5, 0.0)], "score double, label double")
    r = metrics.rmse(df).first()
    assert r["rows"] == 2 and abs(r["rmse"] - 0.5) < 1e-12
