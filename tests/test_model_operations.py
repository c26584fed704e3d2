"""Backtests, reranking and reader clusters."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from clickweave.operators import clusters, models
from clickweave.plans import models as jobs
from clickweave.plans import samples
from clickweave.sources import storage, tables


def test_backtest_trains_on_earlier_days_only(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    got = jobs.backtest_click_model(spark, sf001, 20240314, 20240316, folder=str(tmp_path / "models"), log=log).orderBy("day").collect()
    items = tables.load(spark, sf001, "item_features")
    sizes = [models.training_frame(samples.labelled(spark, sf001, d), items, d).count() for d in (20240314, 20240315, 20240316)]
    assert [(r.day, r.train_rows, r.test_rows) for r in got] == [(20240315, sizes[0], sizes[1]), (20240316, sizes[0] + sizes[1], sizes[2])]
    assert all(r.rmse > 0 and r.base_rmse > 0 for r in got)
    assert storage.read_table(spark, log).count() == 2
    assert len(list((tmp_path / "models").iterdir())) == 2


def test_reranked_lists_are_ordered_and_complete(spark, sf001):
    rows = jobs.rerank_served_articles(spark, sf001).collect()
    lists = defaultdict(list)
    for r in rows:
        lists[r.user_id].append(r)
    assert rows
    for own in lists.values():
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [(-r.score, r.content_id.encode()) for r in own] == sorted((-r.score, r.content_id.encode()) for r in own)


def test_served_articles_take_the_first_hour_and_best_snapshot(spark):
    served = spark.createDataFrame([(1, "a", 2024031609), (1, "a", 2024031607), (1, "b", 2024031601), (2, "a", 2024031601)], "user_id long, content_id string, hour_key long")
    users = spark.createDataFrame([(1, 30), (1, 20)], "user_id long, age long")
    items = spark.createDataFrame([(20240316, "a", 1.0, 5, 1, 0.5), (20240316, "a", 2.0, 6, 3, None), (20240315, "b", 1.0, 5, 1, 0.5)],
                                  "day long, content_id string, quality_score double, title_length int, cover_pics int, account_score double")
    got = models.serving_frame(served, users, items, 20240316).collect()
    assert [tuple(r) for r in got] == [(1, "a", 2.0, 6.0, 3.0, 0.0, 7.0, 20.0)]


def test_clusters_hold_their_nearest_readers(spark):
    # Made-up interests around four well separated points; every tenth reader has none.
    weights = [[0.0] * 5 if i % 10 == 0 else [float(10 * (j == i % 4)) + (i % 3) / 10 for j in range(5)] for i in range(600)]
    made = spark.createDataFrame(list(enumerate(weights)), "user_id long, weights array<double>").cache()
    got = {r.user_id: r.cluster for r in clusters.cluster_readers(made, 5).collect()}
    assert set(got) == set(range(600)) and set(got.values()) <= set(range(5))
    members, by_weights = defaultdict(list), defaultdict(set)
    for i, w in enumerate(weights):
        members[got[i]].append(w)
        by_weights[tuple(w)].add(got[i])
    assert all(len(x) == 1 for x in by_weights.values())
    means = {c: [sum(x) / len(own) for x in zip(*own, strict=True)] for c, own in members.items()}
    near = sum(math.dist(w, means[got[i]]) <= min(math.dist(w, m) for m in means.values()) + 1e-9 for i, w in enumerate(weights))
    assert near >= 570
    assert clusters.cluster_readers(made.where(F.lit(False))).count() == 0
